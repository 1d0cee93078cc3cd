"""Tests for shuffling documents into shards. All texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, size

from tests.llm.corpus import collect_by_id, create_documents_df, read_sample_texts
from tests.support import get_executed_plan, collect_sorted_rows
from tillhouse.llm.queries import shuffled_shards
from tillhouse.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def reference_shuffle_positions(swap_indices):
    order = []
    for i, j in enumerate(swap_indices):
        order.append(i)
        order[i], order[j] = order[j], order[i]
    return [order.index(i) for i in range(len(swap_indices))]


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        sizes.keys() == set(range(num_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_fisher_yates_matches_swap_based_reference(spark):
    rng = random.Random(9)
    cases = [list(draws) for draws in product(*(range(step + 1) for step in range(4)))]
    cases += [
        [rng.randint(0, step) for step in range(count)]
        for count in (1, 2, 3, 64, 65, 700)
    ]
    cases += [[0] * 33, list(range(33)), [0, *range(32)]]
    cases_df = spark.createDataFrame(enumerate(cases), "case int, draws array<int>")
    positions_df = cases_df.select(
        "case", fisher_yates(size("draws"), lambda step: col("draws")[step])
    )
    actual = [positions for _, positions in sorted(positions_df.collect())]
    assert actual == [reference_shuffle_positions(draws) for draws in cases]
    assert set(map(tuple, actual[:24])) == set(permutations(range(4)))


def test_shard_files_contain_each_document_once_in_slot_order(
    spark, sample_dir, tmp_path
):
    texts = read_sample_texts(sample_dir)
    rows_by_id = collect_by_id(
        shuffled_shards(spark, sample_dir, str(tmp_path / "shards"))
    )
    assert_shards_balanced_and_contiguous(rows_by_id.values(), 16)
    assert {
        doc_id: (row.size, row.text_crc32, row.law, row.grown_shard)
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
    files = sorted(
        Path(tmp_path).glob("shards/shard=5/*/*.parquet"),
        key=lambda path: int(path.parent.name.split("=")[1]),
    )
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [rows_by_id[row["doc_id"]].slot for row in stored_rows] == list(
        range(len(stored_rows))
    )
    assert stored_rows and all(
        row["text"] == texts[row["doc_id"]] for row in stored_rows
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def collect_slots(num_partitions, seed):
        docs_df = create_documents_df(
            spark, [(doc_id, "same text") for doc_id in range(3000)], num_partitions
        )
        return [
            slot
            for _, slot in collect_sorted_rows(
                shuffle_into_shards(docs_df, 1, seed), "doc_id", "slot"
            )
        ]

    baseline = collect_slots(1, 0)
    assert collect_slots(7, 0) == baseline
    for other in (range(3000), np.roll(baseline, 1), collect_slots(1, 1)):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.06


def test_plan_shuffles_records_once_with_sort_merge_join_and_no_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(
        shuffle_into_shards(spark.read.parquet(f"{sample_dir}/documents.parquet"), 16)
    )
    records_plan = plan[: plan.index("FileScan")]
    assert (
        records_plan.count("Exchange") == 1
        and "SortMergeJoin" in records_plan
        and "Python" not in plan
    )


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    docs_df = create_documents_df(
        spark, [(i if i % 3 else None, "text") for i in range(6000)]
    )
    rows = shuffle_into_shards(docs_df, 7, bucket_bytes=20_000).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    assert Counter(row.doc_id for row in rows)[None] == 2000 and len(rows) == 6000
    assert max(Counter(row.bucket for row in rows).values()) < 150


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []), str(tmp_path / "shards"), 4
        ).collect()
        == []
    )
