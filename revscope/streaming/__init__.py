"""Incremental jobs over review files as they arrive.

* ``incremental`` -- reviewer profiles and daily counts from a review stream.
"""
