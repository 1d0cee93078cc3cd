"""Lake pipeline stages: Bronze ingestion, Silver build, streaming merge, Gold build and maintenance."""
