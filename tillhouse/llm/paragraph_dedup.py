"""Deduplicate paragraphs using MinHash LSH banding.

Each paragraph's signature is split into bands, tuned so that a pair at the threshold collides with high probability
(Leskovec, Rajaraman and Ullman, 2014). Colliding paragraphs are verified by their exact Jaccard similarity and
clustered into connected components. Only the first paragraph of each component is kept.

A passage copied into a long paragraph does not make the whole paragraph similar. `passages` handles that case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    let,
    with_struct_fields,
    join_document_results,
)
from tillhouse.llm.linking import group_similar
from tillhouse.llm.minhash import SIMILARITY_THRESHOLD, MinHash
from tillhouse.llm.passages import find_shared_passages
from tillhouse.llm.words import as_bytes, make_text_udf
from tillhouse.session import materialize

PARAGRAPH_WORDS = 30
PASSAGE_WORDS = 50

TARGET_RECALL = 0.999
MAX_SIGNATURE_LENGTH = 96

_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_REMOVAL_RESULT_DDL = "text string, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    paragraph_words: int = PARAGRAPH_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs, and passages found in an earlier document, from `text`.

    A paragraph has at least `paragraph_words` words, either on one line or across a run of consecutive shorter,
    non-blank lines. Anything shorter, such as a heading, is ignored because it can recur by chance. A passage has at
    least `passage_words` words. Adds `has_repeats` (also true for documents that keep the first occurrence),
    `repeated_paragraphs` (zero-based line indices of the removed paragraphs), `repeated_windows` (zero-based word
    offsets of duplicate windows) and `removed_spans` (code point ranges in the original text, `end` exclusive). A
    text without duplicates, including null, is returned unchanged; a text with only duplicates becomes empty.
    """
    paragraphs = _find_duplicate_paragraphs(
        docs, tune_bands(threshold), paragraph_words
    )
    duplicates = paragraphs.join(
        find_shared_passages(docs, passage_words), "key", "full"
    )
    empty_array = F.array().cast("array<int>")
    annotated = join_document_results(
        docs, duplicates.withColumn("has_repeats", lit(True))
    ).withColumns(
        {
            "has_repeats": col("has_repeats").isNotNull(),
            "repeated_paragraphs": coalesce(
                sort_array("repeated_paragraphs"), empty_array
            ),
            "repeated_windows": coalesce(sort_array("repeated_windows"), empty_array),
        }
    )

    def remove_duplicates(
        texts: pa.Array, lines: pa.Array, windows: pa.Array
    ) -> pa.Array:
        rows = zip(
            as_bytes(texts),
            *(array.to_numpy(zero_copy_only=False) for array in (lines, windows)),
        )
        return pa.array(
            [
                _remove_spans(*row, passage_words) if row[0] else (None, [])
                for row in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    affected_text = when(
        size("repeated_paragraphs") + size("repeated_windows") > 0, col("text")
    )
    result = make_text_udf(remove_duplicates, _REMOVAL_RESULT_DDL)(
        affected_text, "repeated_paragraphs", "repeated_windows"
    )
    return with_struct_fields(
        annotated,
        result.withField("text", coalesce(result["text"], "text")),
        _REMOVAL_RESULT_TYPE.names,
    )


def tune_bands(
    threshold: float,
    recall: float = TARGET_RECALL,
    max_coordinates: int = MAX_SIGNATURE_LENGTH,
) -> MinHash:
    """Return the most selective banding in which a pair at the threshold collides with probability >= `recall`."""
    for rows in range(max_coordinates, 0, -1):
        for bands in range(1, max_coordinates // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return MinHash(bands * rows, rows, threshold)
    raise ValueError(
        f"{max_coordinates} coordinates cannot find a similarity of {threshold} with recall {recall}"
    )


def _find_duplicate_paragraphs(
    docs: DataFrame, minhash: MinHash, paragraph_words: int
) -> DataFrame:
    """Return the `key` and `repeated_paragraphs` of each document that has a paragraph similar to another."""
    paragraph_array = let(
        split("text", "\n"),
        lambda lines: _split_into_paragraphs(lines, paragraph_words),
    )
    exploded = docs.select(document_key().alias("document"), "text").select(
        "document", inline(paragraph_array)
    )
    paragraphs = exploded.select(
        struct("document", "line", "last").alias("key"), "text"
    )
    similar = group_similar(
        paragraphs, minhash, post=lambda band_tokens: band_tokens
    ).filter("members > 1")
    duplicate_lines = flatten(
        collect_list(when(col("key") != col("first"), sequence("key.line", "key.last")))
    )
    return materialize(
        similar.groupBy(col("key.document").alias("key")).agg(
            duplicate_lines.alias("repeated_paragraphs")
        )
    )


def _split_into_paragraphs(lines: Column, paragraph_words: int) -> Column:
    """Group lines into paragraphs, each a struct of its first `line` index, `last` line index and `text`."""
    min_words_pattern = rf"^\s*+(?:\S++\s*+){{{paragraph_words}}}+"

    def build_paragraph(first: Column, last: Column) -> Column:
        text = array_join(transform(sequence(first, last), lambda i: lines[i]), "\n")
        return struct(first.alias("line"), last.alias("last"), text.alias("text"))

    def group_lines(long_flags: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def is_boundary(is_long: Column, i: Column) -> Column:
                return is_long | (
                    ~is_long & coalesce(get(long_flags, i + step), lit(True))
                )

            return array_compact(
                transform(
                    long_flags, lambda is_long, i: when(is_boundary(is_long, i), i)
                )
            )

        def has_min_words(paragraph: Column) -> Column:
            return when(
                paragraph["line"] == paragraph["last"], long_flags[paragraph["line"]]
            ).otherwise(paragraph["text"].rlike(min_words_pattern))

        return F.filter(
            zip_with(find_boundaries(-1), find_boundaries(1), build_paragraph),
            has_min_words,
        )

    # Blank lines get a null flag, so they count as neither long nor short.
    return let(
        transform(
            lines,
            lambda line: when(line.rlike(WORD_PATTERN), line.rlike(min_words_pattern)),
        ),
        group_lines,
    )


def _remove_spans(
    text: bytes, lines: np.ndarray, windows: np.ndarray, window_words: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the given lines and word windows, returning the remaining text and the removed spans."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    is_newline = code_points == ord("\n")
    word_starts, word_ends = _find_true_runs(
        (code_points != ord(" "))
        & ((code_points < ord("\t")) | (code_points > ord("\r")))
    )
    coverage_deltas = np.zeros(len(code_points) + 1, int)
    coverage_deltas[word_starts[windows]] += 1
    coverage_deltas[word_ends[windows + window_words - 1]] -= 1
    is_removed = (np.cumsum(coverage_deltas)[:-1] > 0) | (
        np.isin(np.cumsum(is_newline), lines) & ~is_newline
    )

    # Remove one separator with each span to avoid leaving a double space or an empty line.
    for start, end in zip(*_find_true_runs(is_removed)):
        if end < len(code_points) and (
            not is_newline[end]
            or not start
            or is_newline[start - 1]
            or is_removed[start - 1]
        ):
            is_removed[end] = True
    spans = list(
        zip(*(boundaries.tolist() for boundaries in _find_true_runs(is_removed)))
    )
    return code_points[~is_removed].tobytes().decode("utf-32-le"), spans


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
