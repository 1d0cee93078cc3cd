"""Job entry points that run one or more pipeline stages and return the resulting table or report.

Each takes `(spark, data_dir)`, where `data_dir` is a folder of raw Parquet exports or the root of a lake. Tables
are written to the lake at `lake_dir`; see `tillhouse.Lake` for the default location.
"""
