"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory holds the tables in :data:`pullscribe.schemas.TABLES` as ``NAME.parquet`` and is
treated as read-only. Queries that run a job write to fresh output locations in scratch space.

Each module has a companion ``_sql`` module with equivalent DuckDB queries, used by the tests.
"""
