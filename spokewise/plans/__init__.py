"""Sales analyses and jobs.

Every function whose first arguments are ``(spark, data_dir)`` is a plan: it reads the input tables
under ``data_dir`` and returns a result table. Plans that write tables also take an ``output_dir``,
which defaults to scratch storage. The other public functions operate directly on DataFrames.

Monetary values stay decimal, including in saved tables, and are cast to double only in a plan's
result. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching module.
"""
