"""Tests for the quality classifier and quality rules. All texts, labels and votes are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, median

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    runs,
    words,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.classifier import fit_quality_model, isotonic_fit, score_quality
from tillhouse.llm.quality_rules import (
    fit_label_model,
    judge_by_rules,
    standard_rules,
    vote,
)
from tillhouse.llm.queries import quality_classifier, quality_rules


def mixed_quality_rows(count):
    """Return (doc_id, text) rows in which every fifth text is low quality."""
    return [
        (
            i,
            (
                generate_prose(i, 60 + i)
                if i % 5
                else generate_low_quality_text(i // 5, 60 + i)
            ),
        )
        for i in range(count)
    ]


def expected_basic_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = runs(tokens, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def labelled_dir(sample_root):
    return str(sample_root / "sf0.01")


def test_classifier_is_accurate_on_held_out_documents(spark, labelled_dir):
    labels_df = spark.read.parquet(f"{labelled_dir}/labels.parquet")
    held_out_rows = (
        quality_classifier(spark, labelled_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            >= 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.03


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    rows = mixed_quality_rows(200)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        (doc_id, int((doc_id % 5 > 0) != (doc_id in held_out_ids)))
        for doc_id, _ in rows
    ]
    predictions = collect_by_id(
        quality_classifier(spark, write_corpus(tmp_path, rows, corrupted_labels))
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert all(row.predicted == (doc_id % 5 > 0) for doc_id, row in predictions.items())

    train_labels_df = spark.createDataFrame(
        [label for label in corrupted_labels if label[0] not in held_out_ids],
        "doc_id long, quality int",
    )
    rescored = collect_sorted_rows(
        score_quality(create_documents_df(spark, rows, 7), train_labels_df),
        "doc_id",
        "score",
    )
    assert rescored == sorted(
        (doc_id, row.score) for doc_id, row in predictions.items()
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    scored_df = score_quality(
        create_documents_df(spark, mixed_quality_rows(10)),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    assert collect_sorted_rows(scored_df, "score") == [(score,)] * 10


def test_kernel_model_learns_nonlinear_boundary_with_calibrated_scores(spark):
    rng = np.random.default_rng(0)
    features = np.pad(rng.uniform(-1, 1, (8000, 2)), ((0, 0), (0, 13)))
    probabilities = np.where(features[:, 0] * features[:, 1] > 0, 0.9, 0.2)
    labels = (rng.random(8000) < probabilities).astype(float)
    table = pa.table(
        {"statistics": list(features), "label": labels, "chance": probabilities}
    )
    model = fit_quality_model(spark.createDataFrame(table[:6000]).repartition(4))
    scored_df = spark.createDataFrame(table[6000:]).select(
        "chance", model.score(col("statistics")).alias("score")
    )
    medians = scored_df.groupBy("chance").agg(median("score")).collect()
    assert all(abs(probability - score) < 0.06 for probability, score in medians)


def test_isotonic_regression_pools_non_monotonic_bins():
    knots, rates = isotonic_fit(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 2, 1, 4]), np.array([5.0, 2, 6, 4])
    )
    assert (knots.tolist(), rates.tolist()) == ([0, 1.75, 3], [0, 0.375, 1])


def test_basic_counts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<\U0001f600>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(200)]
    texts += [
        f"a b c d e {' '.join(map(str, range(filler_count)))} a b c d e"
        for filler_count in (39, 40)
    ]
    texts += [text for _, text, _ in edge_case_rows()]
    rows_by_id = collect_by_id(
        quality_rules(spark, write_corpus(tmp_path, enumerate(texts)))
    )
    assert [rows_by_id[doc_id][1:7] for doc_id in range(len(texts))] == [
        expected_basic_counts(text) for text in texts
    ]
    assert (rows_by_id[400].base_failed, rows_by_id[401].base_failed) == (True, False)
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)


def test_rules_agree_with_unseen_labels(spark, labelled_dir):
    labels_df = spark.read.parquet(f"{labelled_dir}/labels.parquet")
    base_passed_rows = (
        quality_rules(spark, labelled_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == quality
                    for row in base_passed_rows
                    if row.quality == quality
                ]
            )
            >= 0.95
        )


def test_label_model_recovers_rule_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = [0.99, 0.9, 0.7, 0.95, 0.8]
    accuracy_on_bad = [0.5, 0.9, 0.8, 0.7, 0.6]
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((40_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = fit_label_model(
        spark.createDataFrame(pa.table(list(votes.T), list("abcde")))
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [
        *model.right_on_good.values(),
        *model.right_on_bad.values(),
    ] == pytest.approx(accuracy_on_good + accuracy_on_bad, abs=0.02)


def test_uninformative_rule_alone_rejects_no_documents(spark):
    is_even = col("word_chars") % 2 == 0
    rules = standard_rules() | {"even": vote(is_even, ~is_even)}
    rows = judge_by_rules(
        create_documents_df(spark, mixed_quality_rows(300)), rules
    ).collect()
    assert all(row.kept == (row.doc_id % 5 > 0) for row in rows)
    assert sum(row.kept and row.votes.even < 0 for row in rows) > 80


def test_rules_keep_all_documents_in_clean_corpus(spark):
    assert (
        judge_by_rules(
            create_documents_df(
                spark, [(i, generate_prose(i, 10 + i)) for i in range(200)]
            )
        )
        .filter("NOT kept")
        .isEmpty()
    )
