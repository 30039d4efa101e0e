"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames plus
a job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
``text`` and ``bloom`` hold the vectorised word hashing and the fixed-size
membership filter that several operators share.
"""
