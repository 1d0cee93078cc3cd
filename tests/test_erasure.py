"""Tests for erasing inactive customers. All customers, addresses and comments are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tillhouse import Lake
from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.plans.erasure import erase_inactive_customers

CUTOFF_DATE = date(2023, 1, 1)

# This marker appears in every value that must be erased, and in no other value.
ERASED_CUSTOMER = "dormant"

ORDERS = [
    ("old", ERASED_CUSTOMER, "2022-12-31 23:59:59", "batch_1"),
    (None, ERASED_CUSTOMER, "2022-01-01", "batch_1"),
    ("corrected", ERASED_CUSTOMER, "2023-06-01", "batch_1"),
    ("corrected", "loyal", "2023-01-01 00:00:00", "batch_2"),
    ("early", "loyal", "2022-01-01", "batch_1"),
    ("undated", "timeless", "yesterday", "batch_1"),
    ("anonymous", None, "2022-01-01", "batch_1"),
    ("first", "returning", "2022-01-01", "batch_1"),
    ("second", "returning", "2023-12-01", LIVE_BATCH_ID),
]


def find_files_containing(word, lake):
    def read_contents(file):
        return (
            str(pq.ParquetFile(file).read().to_pylist())
            if file.suffix == ".parquet"
            else file.read_text("latin-1")
        )

    files = (
        path
        for path in Path(lake.root.removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return [file for file in files if word in read_contents(file).lower()]


@pytest.mark.parametrize("place", ["lake", "lake/next", ""])
def test_rejects_target_lake_overlapping_source(spark, lake, tmp_path, place):
    with pytest.raises(ValueError, match="apart"):
        erase_inactive_customers(lake, Lake(spark, str(tmp_path / place)), CUTOFF_DATE)
