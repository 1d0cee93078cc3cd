"""Data quality checks and cross-layer reconciliation.

Each check takes `(spark, data_dir)`, where `data_dir` is a directory of raw Parquet exports or a lake root.
"""
