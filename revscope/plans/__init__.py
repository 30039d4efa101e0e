"""End-to-end jobs, each a function ``(spark, tables_dir) -> DataFrame``.

* ``reviewers``     -- reviewer profiles, summary and reviewer-level reports.
* ``reviews``       -- per-product statistics, time series, validation reports.
* ``catalogue``     -- prices, super-categories, related lists, integrity.
* ``report``        -- the seven-answer quality report and JSON documents.
* ``exports``       -- loads of the raw CSV export files.
* ``extracts``      -- subsets, samples and CSV round trips.
* ``related_graph`` -- components and PageRank of the related-products graph.
* ``approximate``   -- sketches and co-reviewed product pairs.
* ``models``        -- rating from text and ALS recommendations.

Jobs with an exactly stated result carry a DuckDB SQL text (``*_SQL``) that
the tests compare with; ``duckdb_sql`` holds the shared fragments.
"""
