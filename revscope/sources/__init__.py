"""Declared schemas, table readers, CSV export parsing and file writers.

* ``schemas``    -- nine-column review and catalogue schemas, export lines.
* ``tables``     -- Parquet readers for a tables folder.
* ``csv_io``     -- a CSV dialect that round-trips every value.
* ``csv_export`` -- RFC 4180 parsing of exports stored one line per row.
"""
