"""Structured Streaming jobs that incrementally update lake tables as rows arrive.

Each `start_*` function takes streaming DataFrames and returns the running query. With a trigger `interval` such as
'15 minutes' it runs until stopped; without one it processes all available data and terminates. Checkpoints are
stored in the lake, so a restarted job resumes where it left off. Corrections can arrive months late, so no job
sets a watermark or drops late data, and results do not depend on micro-batch boundaries or input order.

Each table supports one writer at a time. `start_live_flow`, `start_gold_summaries` and the `start_live_ingest` /
`start_live_merge` pair all write the fact tables, so run only one of the three; other jobs write their own tables.

The `stream_*` functions run these jobs over a directory of raw Parquet exports and return the output table.
"""
