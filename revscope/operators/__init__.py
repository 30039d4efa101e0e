"""Reusable table operators: profiling, integrity, ranking, subsets, graphs.

* ``profiling`` -- numeric descriptions with exact or approximate quartiles,
  missing-value counts and percentages, correlation from moments.
* ``integrity`` -- dangling references between and inside tables.
* ``ranking``   -- global ranks and positions without a one-task window.
* ``subsets``   -- reproducible MD5-bucket subsets and ordered heads.
* ``graph``     -- connected components and PageRank over edge tables.
"""
