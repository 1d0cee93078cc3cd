"""Data sources and sinks: CSV landing directories, Parquet exports and lake tables."""
