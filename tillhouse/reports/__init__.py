"""Reports for dashboards and analysts.

Each report takes `(spark, data_dir)`, where `data_dir` is a directory of raw Parquet exports or a lake root.
Revenue is the sum of item prices, excluding freight, across all order statuses. Window functions run only on
aggregates whose size is bounded by the date range; larger datasets are ordered with `tillhouse.operators.ordered`.
"""
