"""Tests for exact deduplication and the underlying value id assignment. All texts are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.llm.corpus import collect_by_id, create_documents_df, words
from tests.support import assert_results_equal, settings, run_reference_query
from tillhouse.llm.exact_dedup import mark_exact_duplicates
from tillhouse.llm.naming import assign_value_ids
from tillhouse.llm.queries import exact_dedup


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        exact_dedup(spark, sample_dir), run_reference_query(sample_dir, "exact_dedup")
    )


def test_multilevel_value_ids_group_only_exact_duplicates(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(14))) for _ in range(400)]
    texts += (
        ["a" * length for length in range(40)]
        + ["ab" * 8] * 200
        + ["a b", "a\x1cb", "A b", "a\x0b\x0cb"]
    )
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(words(text))].append((-len(text), doc_id))

    actual = collect_by_id(
        mark_exact_duplicates(
            create_documents_df(spark, enumerate(texts)), block_bytes=3
        )
    )
    for group in groups.values():
        keep_id = min(group)[1]
        assert [actual[doc_id][-3:] for _, doc_id in group] == [
            (keep_id, len(group), member_id == keep_id) for _, member_id in group
        ]


def test_hot_value_is_sorted_across_tasks_and_gets_single_id(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id AS key", "0 AS position", "if(id % 3 = 0, 0, id) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        value_ids_df = assign_value_ids(skewed_df)
    assert value_ids_df.filter("key % 3 = 0").select("name").distinct().count() == 1
    assert value_ids_df.select("name").distinct().count() == 6001
    rows_per_file_df = (
        spark.read.parquet(*value_ids_df.inputFiles())
        .groupBy(input_file_name())
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2000
