"""Tests for deduplicating runs of lines. All texts are synthetic."""

import random

import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, runs, read_sample_texts
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import line_dedup


def lines(prefix, count):
    return [f"{prefix} line {i}" for i in range(count)]


def assert_only_later_duplicates_removed(texts, actual):
    """Assert that each removed chunk has multiple lines and an earlier kept copy, and that other lines are intact."""
    kept_docs = []
    for doc_id in sorted(texts):
        input_lines, kept_lines, row, position = (
            texts[doc_id].split("\n"),
            [],
            actual[doc_id],
            0,
        )
        kept_docs.append(kept_lines)
        for start, end in row.removed_chunks:
            kept_lines += input_lines[position:start]
            assert end - start > 1 and any(
                tuple(input_lines[start:end]) in runs(doc, end - start)
                for doc in kept_docs
            )
            position = end
        kept_lines += input_lines[position:]
        assert row.text == "\n".join(kept_lines) and row.removed_lines == len(
            input_lines
        ) - len(kept_lines)


def test_query_removes_only_later_duplicates(spark, sample_dir):
    actual = collect_by_id(line_dedup(spark, sample_dir))
    assert_only_later_duplicates_removed(read_sample_texts(sample_dir), actual)
    assert any(row.removed_lines for row in actual.values())


def test_passage_chunking_is_shift_invariant(spark):
    passage = lines("shared", 40)
    texts = {
        i: "\n".join([*lines(f"before {i}", i % 17), *passage, *lines(f"after {i}", 3)])
        for i in range(150)
    }
    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts.items()))
    )
    assert_only_later_duplicates_removed(texts, actual)
    assert actual[0].text == texts[0]
    remaining_lines = {
        line for i in range(1, 150) for line in actual[i].text.split("\n")
    }
    assert len(set(passage) - remaining_lines) >= 28


@pytest.mark.parametrize("min_lines, window", [(2, 1), (3, 4)])
def test_removes_only_duplicates_from_random_lines(spark, min_lines, window):
    rng = random.Random(window)
    texts = {
        i: "\n".join(rng.choices(["a", "b", "c", "", "a "], k=rng.randrange(30)))
        for i in range(150)
    }
    actual = collect_by_id(
        remove_repeated_lines(
            create_documents_df(spark, texts.items()), min_lines, window
        )
    )
    assert_only_later_duplicates_removed(texts, actual)
    assert (
        min(end - start for row in actual.values() for start, end in row.removed_chunks)
        == min_lines
    )


def test_keeps_single_blank_and_similar_lines_but_deduplicates_within_document(spark):
    texts = [
        "menu",
        "menu",
        "menu\n\n",
        "menu\n\n",
        "a\nb",
        "a\nb ",
        "a\r\nb",
        "A\nb",
        "\n".join(lines("own", 9) * 20),
    ]
    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    )
    assert [actual[i].text for i in range(8)] == texts[:8]
    assert actual[8].removed_lines > 150 and set(actual[8].text.split("\n")) == set(
        lines("own", 9)
    )


def test_keeps_only_start_of_first_run_of_identical_lines(spark):
    lengths = [300, 181, 2, 5, 444]
    texts = {
        i: "\n".join([f"head {i}", *["again"] * length, f"foot {i}"])
        for i, length in enumerate(lengths)
    }
    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts.items()))
    )
    assert_only_later_duplicates_removed(texts, actual)
    assert [actual[i].text.count("again") for i in texts] == [2, 0, 0, 0, 0]


@pytest.mark.parametrize("window", [1, 2])
def test_fully_removes_short_duplicate_passage_regardless_of_context(spark, window):
    passages = [
        *(lines(f"shared {count}", count) for count in range(2, 8)),
        ["above", "", " ", "below"],
    ]
    contexts = {
        i: (lines(f"before {i}", i % 4), lines(f"after {i}", i % 3)) for i in range(70)
    }
    texts = {
        i: "\n".join(before + passages[i % 7] + after)
        for i, (before, after) in contexts.items()
    }
    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts.items()), window=window)
    )
    assert_only_later_duplicates_removed(texts, actual)
    for i, (before, after) in list(contexts.items())[7:]:
        assert (
            actual[i].text == "\n".join(before + after)
            and len(actual[i].removed_chunks) == 1
        )
