"""Tests for source mixing. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.corpus import create_documents_df, write_corpus
from tests.support import collect_sorted_rows
from tillhouse.llm.mixing import plan_mix, materialise_mix
from tillhouse.llm.queries import mix_in_turn, source_mix


def expected_capped_targets(sizes):
    """Cap each target at three times its source size, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(3)
    counts = {
        "web": 900,
        "Books": 200,
        "é": 110,
        "\U0001f600": 60,
        "ｚ": 2,
        None: 150,
        "": 20,
        "code": 35,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (i, "w " * rng.randrange(200), source) for i, source in enumerate(sources)
    ] + [(-1, None, "silent")]


def test_each_source_is_within_half_a_document_of_capped_target(
    spark, tmp_path, uneven_rows
):
    by_source = defaultdict(list)
    for row in source_mix(spark, write_corpus(tmp_path, uneven_rows)).collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = expected_capped_targets(sizes)
    assert sum(targets[source] == 3 * size > 0 for source, size in sizes.items()) >= 3
    for source, rows in by_source.items():
        min_copies = targets[source] // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            min_copies <= row.copies <= min(min_copies + 1, 3)
            and row.taken == row.size * row.copies
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 100


def test_mix_is_independent_of_partitioning(spark, uneven_rows):
    single_partition_df, multi_partition_df = (
        mix_in_turn(create_documents_df(spark, uneven_rows, n)) for n in (1, 7)
    )
    planned_copies = collect_sorted_rows(single_partition_df, "doc_id", "copies")
    assert collect_sorted_rows(
        materialise_mix(multi_partition_df), "doc_id", "copy"
    ) == [(doc_id, i) for doc_id, copies in planned_copies for i in range(copies)]


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = create_documents_df(
        spark, [(i, "w", "web" if i < 8000 else "unlisted") for i in range(10_000)]
    )
    weights_df = spark.createDataFrame(
        [("web", 1), ("absent", 5)], "source string, weight int"
    )
    priority = array(*map(lit, (None, 1, 3, 50)))[(col("doc_id") % 4).cast("int")]
    sampled_ids = [
        row.doc_id
        for row in materialise_mix(
            plan_mix(docs, weights_df, share=0.36, priority=priority)
        ).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 3600 and max(sampled_ids) < 8000
    by_priority = Counter(doc_id % 4 for doc_id in sampled_ids)
    assert [by_priority[i] / 2000 for i in range(4)] == pytest.approx(
        [0, 0.2, 0.6, 1], abs=0.03
    )
