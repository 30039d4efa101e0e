"""revscope: review analytics and table profiling on Spark DataFrames.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's built-in functions, so the same code runs on a laptop or a cluster.

Sub-packages:

* ``sources``   -- declared schemas, table readers, CSV export parsing, sinks.
* ``functions`` -- column builders: missing-value tests, year rules, decoders
  for the Python-literal text columns (vote pairs, categories, related lists).
* ``operators`` -- reusable table operators: profiling, integrity checks,
  subsets, duplicate detection, graph algorithms, approximate sketches.
* ``plans``     -- the end-to-end jobs, each a function of
  ``(spark, tables_dir)`` that reads the tables and returns a DataFrame.
* ``streaming`` -- incremental versions of the reviewer and daily jobs.
"""

__version__ = "0.1.0"
