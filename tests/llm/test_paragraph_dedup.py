"""Tests for paragraph and passage deduplication. All texts are synthetic."""

import pytest

from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    collect_by_id,
    replace_words,
    brute_force_components,
    create_documents_df,
    generate_prose,
    runs,
    read_sample_texts,
    words,
)
from tillhouse.llm.paragraph_dedup import (
    PARAGRAPH_WORDS,
    PASSAGE_WORDS,
    remove_repeated_paragraphs,
    tune_bands,
)
from tillhouse.llm.queries import substring_dedup


def generate_paragraph(seed, word_count):
    return generate_prose(seed, word_count, line_words=word_count)


def repeated_windows(texts):
    seen, duplicate_starts = set(), {}
    for doc_id in sorted(texts):
        windows = runs(
            words(texts[doc_id].translate(ASCII_LOWERCASE_MAP)), PASSAGE_WORDS
        )
        duplicate_starts[doc_id] = [
            i for i, window in enumerate(windows) if window in seen
        ]
        seen.update(windows)
    return duplicate_starts


def test_query_removes_all_long_duplicates_and_reports_removed_spans(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    actual = collect_by_id(substring_dedup(spark, sample_dir))
    assert any(repeated_windows(texts).values())
    assert not any(
        repeated_windows({doc_id: row.text for doc_id, row in actual.items()}).values()
    )
    for doc_id, row in actual.items():
        removed_offsets = {
            i for start, end in row.removed_spans for i in range(start, end)
        }
        assert row.text == "".join(
            char for i, char in enumerate(texts[doc_id]) if i not in removed_offsets
        )
        assert row.removed_chars == len(removed_offsets) and (
            row.has_repeats or not removed_offsets
        )


def test_duplicate_paragraphs_and_passages_match_brute_force(spark):
    common = generate_paragraph("common", 80)
    passage = generate_paragraph("passage", 50)
    texts = [
        f"Menu\n{generate_paragraph(i, 35)}\n{replace_words(common, range(i % 9, 80, 25 + i), i)}"
        for i in range(60)
    ]
    texts += [
        f"{generate_paragraph(-i, 90 + i)} x{i} {passage} y{i} {generate_paragraph(i / 7, 60)}"
        for i in range(1, 31)
    ]
    texts += [
        " ".join(f"w{j}" for j in range(4 * step, 4 * step + 40))
        for step in (3, 0, 4, 1, 2)
    ]
    actual = collect_by_id(
        remove_repeated_paragraphs(create_documents_df(spark, enumerate(texts)))
    )

    lines = [
        (i, line_no, line)
        for i, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    paragraphs = [line for line in lines if len(words(line[2])) >= PARAGRAPH_WORDS]
    duplicates = [
        paragraphs[i][:2]
        for i, root in enumerate(
            brute_force_components([line for *_, line in paragraphs])
        )
        if root != i
    ]
    assert (
        sorted(
            (i, line) for i, row in actual.items() for line in row.repeated_paragraphs
        )
        == duplicates
    )
    assert {i: row.repeated_windows for i, row in actual.items()} == repeated_windows(
        dict(enumerate(texts))
    )
    assert (
        20 < len(duplicates) < 60
        and sum(passage in row.text for row in actual.values()) == 1
    )


def test_removes_only_duplicate_spans(spark):
    shared = generate_paragraph("shared", 48)
    passage = generate_paragraph("passage", 50)
    short = generate_paragraph("short", 29)
    wrapped = passage.replace(" ", "\n", 30)
    truncated = passage.rpartition(" ")[0]
    cases = [
        (f"{short}\n{shared}\n{generate_paragraph(1, 200)} {passage}", None),
        (
            f"\U0001f600 title\n{replace_words(shared, [20])}\n{short}",
            f"\U0001f600 title\n{short}",
        ),
        (f"é before {wrapped} after\nlast", "é before after\nlast"),
        (f"{generate_paragraph(2, 200)} {truncated}", None),
        (
            f"{generate_paragraph(3, 30)}\n{generate_paragraph(3, 30)}\nend",
            f"{generate_paragraph(3, 30)}\nend",
        ),
    ]
    actual = collect_by_id(
        remove_repeated_paragraphs(
            create_documents_df(spark, enumerate(text for text, _ in cases))
        )
    )
    assert [actual[i].text for i in range(5)] == [
        cleaned or text for text, cleaned in cases
    ]
    assert [actual[i].has_repeats for i in range(5)] == [True, True, True, False, True]


def test_removes_near_duplicate_wrapped_into_short_lines(spark):
    def make_wrapped_variant(width):
        return replace_words(
            generate_prose("wrapped", 196, line_words=width),
            range(45, 196, 48),
            f"edit{width}x",
        )

    cases = [
        (generate_paragraph("wrapped", 196), generate_paragraph("wrapped", 196)),
        (make_wrapped_variant(8), ""),
        (
            f"{generate_paragraph(1, 40)}\n{make_wrapped_variant(29)}\n{generate_paragraph(2, 40)}",
            f"{generate_paragraph(1, 40)}\n{generate_paragraph(2, 40)}",
        ),
        (
            f"Title\nby someone\n\n{make_wrapped_variant(1)}\n\nTitle\nby someone",
            "Title\nby someone\n\n\nTitle\nby someone",
        ),
    ]
    actual = collect_by_id(
        remove_repeated_paragraphs(
            create_documents_df(spark, enumerate(text for text, _ in cases))
        )
    )
    assert not any(row.repeated_windows for row in actual.values())
    assert [actual[i].text for i in range(4)] == [cleaned for _, cleaned in cases]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_tune_bands_picks_longest_bands_meeting_recall_target(threshold):
    bands = tune_bands(threshold, 0.999, 96)
    assert 1 - (1 - threshold**bands.rows) ** (bands.coordinates // bands.rows) >= 0.999
    assert 1 - (1 - threshold ** (bands.rows + 1)) ** (96 // (bands.rows + 1)) < 0.999
