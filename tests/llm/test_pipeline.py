"""Tests for each stage of the corpus pipeline. All texts and labels are synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    replace_words,
    create_documents_df,
    generate_low_quality_text,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillhouse.session import materialize

FOOTER = generate_prose("footer", 120, line_words=4)
CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id, 80 + doc_id), "abc"[doc_id % 3])
    for doc_id in range(100, 220)
]
LOW_QUALITY_ROWS = [
    (doc_id, generate_low_quality_text(doc_id), "a") for doc_id in range(300, 340)
]
INJECTED_ROWS = [
    (400, f"{generate_prose(400, 300)}\n{FOOTER}", "a"),
    (401, f"{generate_prose(401, 300)}\n{FOOTER}", "b"),
    (402, CLEAN_ROWS[0][1], "c"),
    (403, generate_prose(403, 200, line_words=200), "a"),
    (404, replace_words(generate_prose(403, 200, line_words=200), [50]), "b"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = [(doc_id, 1) for doc_id, *_ in CLEAN_ROWS[:90]] + [
        (doc_id, 0) for doc_id, *_ in LOW_QUALITY_ROWS[:32]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS,
        labels,
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    filtered, line_deduped, near_deduped = (
        {row.doc_id: row for row in df.collect()} for df in results[1:4]
    )
    mixed = results[4].collect()
    packed = results[5].collect()

    assert filtered.keys() == {doc_id for doc_id, *_ in CLEAN_ROWS + INJECTED_ROWS}
    assert line_deduped.keys() == filtered.keys() - {402} and [
        doc_id for doc_id in line_deduped if line_deduped[doc_id] != filtered[doc_id]
    ] == [401]
    assert (
        line_deduped[401].n_chars
        == len(line_deduped[401].text)
        < filtered[401].n_chars - len(FOOTER) / 2
    )
    assert near_deduped == {
        doc_id: row for doc_id, row in line_deduped.items() if doc_id != 404
    }

    assert all(row == near_deduped[row.doc_id] for row in mixed)
    total_words = sum(len(words(row.text)) for row in near_deduped.values())
    words_per_source = [
        sum(len(words(row.text)) for row in mixed if row.source == source)
        for source in "abc"
    ]
    assert words_per_source == pytest.approx(
        [total_words / 6, total_words / 3, total_words / 2], abs=210
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(results[-1])


def test_run_deletes_intermediate_outputs_once_consumed(spark, data_dir, monkeypatch):
    input_files, exists_by_stage = [], []

    def record_input(spark, docs, data_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", record_input)] * 4)
    assert corpus_pipeline.run(spark, data_dir).count() == len(
        CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
    )
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    result_df = stage(
        spark,
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        data_dir,
    )
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts and id_counts.keys() <= {doc_id for doc_id, *_ in edge_case_rows()}
    assert result_df.columns == SCHEMA.names or name == "sequence_packing"
    expected = {
        "line_dedup": (3, 0, 2, 1),
        "near_dedup": (2, 0, 2, 1),
        "sequence_packing": (3, 1, 3, 1),
    }
    assert (id_counts[1], id_counts[2], id_counts[None], id_counts[3]) == expected.get(
        name, (id_counts[1], id_counts[2], id_counts[None], id_counts[3])
    )

    empty_df = stage(spark, create_documents_df(spark, []), data_dir)
    assert empty_df.columns == result_df.columns and empty_df.collect() == []
