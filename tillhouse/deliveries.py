"""Batch identifiers and ingestion metadata columns."""

BATCHES = ("batch_1", "batch_2", "batch_3", "batch_4")
FIRST_BATCH = BATCHES[0]
LIVE_BATCH_ID = "live_stream"

# Batch ids sort lexicographically in delivery order.
ALL_BATCH_IDS = (*BATCHES, LIVE_BATCH_ID)

# A record's position across all batches. Rows with the same position are duplicates caused by retries.
POSITION_COLUMNS = ("batch_id", "line_no")

# Added to each record when its file lands.
LANDING_COLUMNS = {"line_no": "bigint", "arrived_at": "timestamp"}

# The raw text of a CSV record that does not match the schema; null for valid records.
MALFORMED_RECORD = "malformed_record"

MERGED_AT = "cdc_merge_timestamp"

METADATA_COLUMNS = (
    *LANDING_COLUMNS,
    "ingestion_timestamp",
    "source_file",
    MALFORMED_RECORD,
    MERGED_AT,
)


def resolve_batch_id(batch: str | int) -> str:
    """Return the batch_id for a user-facing batch name: 1, 2, 3, 4 or 'live'."""
    batch_id = LIVE_BATCH_ID if batch == "live" else f"batch_{batch}"
    if batch_id not in ALL_BATCH_IDS:
        raise ValueError(
            f"Unknown batch {batch!r}: expected 1 to {len(BATCHES)} or 'live'"
        )
    return batch_id
