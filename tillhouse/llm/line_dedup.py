"""Deduplicate runs of lines using overlapping chunks at content-defined anchors, with only built-in functions.

A rolling hash is computed over the line hashes, and a chunk starts wherever its value recurs in the corpus. This
depends only on the chunk's own lines, so every copy of a passage yields the same chunks, regardless of its length,
repetitiveness or context. Chunks are compared byte for byte, and contiguous matches are merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from tillhouse.llm.naming import assign_value_ids
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize, temporary_copy

LINE_RANGES_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove runs of lines from `text` that occur earlier in the corpus, in the same or another document.

    A chunk is any `min_lines` consecutive non-blank lines plus the blank lines between them, so single repeated lines
    are kept. The first occurrence of a duplicate chunk is kept intact, and later ones are removed unless they share a
    line with any such first occurrence. The rolling hash covers up to `window` lines of a chunk; this affects how
    many chunks are compared, but not the result.

    Adds `removed_chunks` (zero-based line ranges, `end` exclusive) and the `removed_lines` count. Each range has an
    intact earlier copy; ranges whose copies are in different locations may overlap. Lines are split on line feeds.
    Null texts and texts without duplicates are returned unchanged; a text with only duplicates becomes empty.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("A chunk needs at least 2 lines, and the window from 1 to 64")
    texts = docs.select("doc_id", "text")
    # Use shuffle hash joins: results grow with the corpus, ruling out a broadcast, but per task are tiny next to the texts.
    anchored = join_document_results(
        texts, _find_anchors(texts, min_lines, window).hint("shuffle_hash")
    ).dropna(subset="anchors")
    chunks = let(
        _split_lines(),
        lambda lines: transform(
            "anchors", lambda anchor: _with_chunk_value(anchor, lines)
        ),
    )
    with temporary_copy(
        anchored.withColumn("key", document_key()).select("key", inline(chunks))
    ) as candidates:
        chunk_ids = assign_value_ids(candidates)
    removals = materialize(
        _merge_adjacent_ranges(_find_duplicate_chunks(chunk_ids, min_lines))
    )
    docs_with_removals = join_document_results(docs, removals.hint("shuffle_hash"))

    ranges = coalesce("removed_chunks", array().cast(LINE_RANGES_TYPE))
    deduped_text = let(_split_lines(), lambda lines: _remove_line_ranges(lines, ranges))
    removed_counts = transform(
        ranges,
        lambda span, index: span["end"]
        - greatest(span["start"], get(ranges, index - 1)["end"]),
    )
    return docs_with_removals.withColumns(
        {
            "text": when(size(ranges) > 0, deduped_text).otherwise(col("text")),
            "removed_chunks": ranges,
            "removed_lines": aggregate(
                removed_counts, lit(0), lambda acc, count: acc + count
            ),
        }
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_anchors(texts: DataFrame, min_lines: int, window: int) -> DataFrame:
    """Find chunks whose rolling hash recurs, and collect their line ranges as `anchors` per document `key`."""
    chunks = let(
        _split_lines(), lambda lines: _split_into_chunks(lines, min_lines, window)
    )
    with temporary_copy(
        texts.select(document_key().alias("key"), chunks.alias("chunks"))
    ) as doc_chunks:
        chunk_hashes = doc_chunks.select("key", inline("chunks"))
        candidates = skew_aware_join(
            chunk_hashes,
            chunk_hashes.groupBy("hash").count().filter("count > 1"),
            "hash",
            "inner",
        )
        return materialize(
            candidates.groupBy("key").agg(
                collect_set(struct("position", "end")).alias("anchors")
            )
        )


def _split_into_chunks(lines: Column, min_lines: int, window: int) -> Column:
    """Return every chunk of a text, with its start line `position`, its `end` and its rolling `hash`."""

    def build_chunks(nonblank_lines: Column) -> Column:
        def build_chunk(line: Column, index: Column) -> Column:
            end = get(nonblank_lines, index + (min_lines - 1))["position"] + 1
            chunk_hash = _rolling_hash(nonblank_lines, index, min(window, min_lines))
            return struct(
                line["position"].alias("position"),
                end.alias("end"),
                chunk_hash.alias("hash"),
            )

        return F.filter(
            transform(nonblank_lines, build_chunk),
            lambda chunk: chunk["end"].isNotNull(),
        )

    def hash_if_nonblank(line: Column, index: Column) -> Column:
        return when(
            line.rlike(WORD_PATTERN),
            struct(index.alias("position"), xxhash64(line).alias("hash")),
        )

    return let(array_compact(transform(lines, hash_if_nonblank)), build_chunks)


def _rolling_hash(lines: Column, start: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) over the `hash` of `window` lines, beginning at `start`."""

    def rotate_hash(offset: int) -> Column:
        line_hash = get(lines, start + offset)["hash"]
        return shiftleft(line_hash, offset).bitwiseOR(
            shiftrightunsigned(line_hash, 64 - offset)
        )

    return reduce(Column.bitwiseXOR, map(rotate_hash, range(window)))


def _with_chunk_value(chunk: Column, lines: Column) -> Column:
    chunk_lines = _slice_lines(lines, chunk["position"], chunk["end"])
    return chunk.withField("value", array_join(chunk_lines, "\n").cast("binary"))


def _find_duplicate_chunks(chunk_ids: DataFrame, min_lines: int) -> DataFrame:
    """Return the chunks to remove, each with the location of its `first` occurrence. None overlaps any first occurrence."""
    location = struct("key", "position")
    chunks = materialize(chunk_ids.distinct())
    first_occurrences = (
        chunks.groupBy("name")
        .agg(F.min(location).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_first = location == col("first")
    doc_window = Window.partitionBy("key").orderBy("position")
    prev_kept_end = F.max(when(is_first, col("end"))).over(
        doc_window.rowsBetween(1 - min_lines, 0)
    )
    next_kept_start = F.min(when(is_first, col("position"))).over(
        doc_window.rowsBetween(0, min_lines - 1)
    )
    overlaps_first = (
        (prev_kept_end > col("position")) | (next_kept_start < col("end"))
    ).eqNullSafe(True)
    return (
        skew_aware_join(chunks, first_occurrences, "name", "inner")
        .withColumn("stays", overlaps_first)
        .filter("NOT stays")
    )


def _merge_adjacent_ranges(duplicates: DataFrame) -> DataFrame:
    """Build `removed_chunks` per `key`, merging adjacent or overlapping chunks with the same source document and offset."""
    doc_window = Window.partitionBy("key").orderBy("position")
    source = struct(
        "first.key", (col("position") - col("first.position")).alias("shift")
    )
    extends_previous = (lag(source).over(doc_window) == source) & (
        lag("end").over(doc_window) >= col("position")
    )
    with_run_starts = duplicates.withColumn("opens", ~extends_previous.eqNullSafe(True))
    with_run_ids = with_run_starts.withColumn("run", count_if("opens").over(doc_window))
    ranges = with_run_ids.groupBy("key", "run").agg(
        F.min("position").alias("start"), F.max("end").alias("end")
    )
    return ranges.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_chunks")
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    """Rebuild the text from the lines outside `ranges`."""

    def slice_gap(index: Column) -> Column:
        start = zeroifnull(get(ranges, index - 1)["end"])
        end = coalesce(get(ranges, index)["start"], size(lines))
        return when(start < end, _slice_lines(lines, start, end))

    return array_join(
        flatten(array_compact(transform(sequence(lit(0), size(ranges)), slice_gap))),
        "\n",
    )


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    # Avoid `slice`: inside a lambda, it copies the whole array on every call.
    return transform(sequence(start, end - 1), lambda index: lines[index])
