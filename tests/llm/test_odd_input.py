"""Edge-case tests for every operator: nulls, blank and very long texts, duplicates, name collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    words,
)
from tillhouse.llm.classifier import score_quality
from tillhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tillhouse.llm.paragraph_dedup import remove_repeated_paragraphs
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.queries import mix_in_turn
from tillhouse.llm.sharding import shuffle_into_shards

ROWS = edge_case_rows()
LONG_TEXT = ROWS[12][1]


def score_with_odd_labels(docs):
    labels = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (4, 0),
        (4, 1),
        (6, 0),
        (7, 5),
        (99, 1),
        (-8, 1),
    ]
    return score_quality(
        docs, docs.sparkSession.createDataFrame(labels, "doc_id long, quality int")
    )


def exact_findings(rows):
    assert [row.keep_id for row in rows] == [
        1,
        1,
        1,
        1,
        1,
        None,
        5,
        5,
        5,
        5,
        6,
        7,
        -8,
        2**62,
    ]
    assert [row.group_size for row in rows] == [
        4,
        4,
        1,
        4,
        4,
        1,
        4,
        4,
        4,
        4,
        1,
        1,
        1,
        1,
    ]
    assert [i for i, row in enumerate(rows) if not row.kept] == [3, 4, 6, 7, 8]


def near_findings(rows):
    assert [row.component_id for row in rows] == [
        1,
        1,
        1,
        1,
        1,
        None,
        None,
        3,
        4,
        5,
        6,
        7,
        -8,
        -8,
    ]
    assert [i for i, row in enumerate(rows) if not row.kept] == [3, 4, 13]
    assert [row.n_shingles for row in rows[6:11]] == [0, 0, 0, 0, 1]


def removal_findings(rows):
    changed_texts = {
        i: row.text for i, row in enumerate(rows) if row.text != ROWS[i][1]
    }
    assert changed_texts.keys() == {3, 4, 13}
    assert (
        changed_texts[3] == changed_texts[4] == ""
        and len(changed_texts[13]) < len(LONG_TEXT) / 100
    )


def mix_findings(rows):
    assert [row.size for row in rows] == [len(words(text)) for _, text, _ in ROWS]
    assert rows[3].source_size == 240 + 70 and rows[9].target == 0
    assert all(0 <= row.copies <= 3 for row in rows)


def score_findings(rows):
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        len({rows[i].score for i in (0, 1, 3, 4)})
        == len({row.score for row in rows[6:10]})
        == 1
    )


def licence_findings(rows):
    assert {(len(row.notices), row.expression, row.restriction) for row in rows} == {
        (0, None, 0)
    }
    assert [row.n_words for row in rows[6:]] == [0, 0, 0, 0, 1, 5, 60_000, 60_001]


def rule_findings(rows):
    assert [row.n_words for row in rows] == [len(words(text)) for _, text, _ in ROWS]
    assert (
        [row.kept for row in rows]
        == [not row.base_failed for row in rows]
        == [True] * 6 + [False] * 6 + [True] * 2
    )


def shard_findings(rows):
    sizes = (4, 3, 4, 3)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (i, slot) for i in range(4) for slot in range(sizes[i])
    ]


# Maps each name to (operator, one of its added columns, assertions on its output for the edge-case rows).
OPERATORS = {
    "exact_dedup": (mark_exact_duplicates, "kept", exact_findings),
    "line_dedup": (remove_repeated_lines, "removed_chunks", removal_findings),
    "mixing": (mix_in_turn, "copies", mix_findings),
    "classifier": (score_with_odd_labels, "score", score_findings),
    "licenses": (scan_licenses, "notices", licence_findings),
    "quality_rules": (judge_by_rules, "n_words", rule_findings),
    "paragraph_dedup": (remove_repeated_paragraphs, "removed_spans", removal_findings),
    "near_dedup": (mark_near_duplicates, "component_id", near_findings),
    "sharding": (lambda docs: shuffle_into_shards(docs, 4), "slot", shard_findings),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_other_columns(spark, name):
    operator, added_column, check_output = OPERATORS[name]
    indexed_rows = [
        (doc_id, text, source, i) for i, (doc_id, text, source) in enumerate(ROWS)
    ]
    docs = spark.createDataFrame(
        indexed_rows, "doc_id long, text string, source string, row int"
    )
    result = operator(
        with_conflicting_columns(docs).withColumn(added_column.upper(), lit("old"))
    )
    rows = sorted(result.collect(), key=lambda row: row.row)

    assert [(row.doc_id, row.source) for row in rows] == [
        (doc_id, source) for doc_id, _, source in ROWS
    ]
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert [column for column in result.columns if column.lower() == added_column] == [
        added_column
    ]
    check_output(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_empty_output(spark, name):
    operator, added_column, _ = OPERATORS[name]
    result = operator(create_documents_df(spark, []))
    assert added_column in result.columns and result.collect() == []


@pytest.mark.parametrize(
    "drop, gone",
    [
        (drop_exact_duplicates, {1, 3, 4, 6, 7, 8}),
        (drop_near_duplicates, {1, 3, 4, 13}),
    ],
)
def test_deduplication_keeps_one_unchanged_row_per_group(spark, drop, gone):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS)).withColumn(
        "kept", lit("old")
    )
    deduped_df = drop(docs)
    assert deduped_df.columns == docs.columns
    expected = [(*row, "old") for i, row in enumerate(ROWS) if i not in gone]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text", "source", "kept").collect()),
        key=repr,
    ) == sorted(expected, key=repr)
