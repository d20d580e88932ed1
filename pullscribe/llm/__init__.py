"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames, reads only the columns it specifies and ignores the
rest. Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
executor reruns only that executor's tasks. Nothing else in the library depends on this package.
"""
