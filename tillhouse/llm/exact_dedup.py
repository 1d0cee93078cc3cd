"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only built-in functions.

Each text is split into fixed-size blocks, and a sort assigns equal blocks the same integer id (`name`). Adjacent ids
are paired and the pairs get new ids, halving each text until one id remains. Two texts end with the same id at the
same level if and only if they are equal. The comparison does not rely on hashes, and no sort key exceeds one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.documents import (
    WHITESPACE_PATTERN,
    document_key,
    let,
    select_one_row_per_key,
    text_or_empty,
    join_document_results,
)
from tillhouse.llm.naming import assign_value_ids
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

BLOCK_BYTES = 4096


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`. Texts are compared ignoring ASCII whitespace.

    Each duplicate group keeps the text with the most characters, breaking ties by smallest id. Null, empty and
    blank texts are all equal. Repeated rows each count towards `group_size` and get the same result.
    """
    return join_document_results(docs, _compute_dedup_results(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, unchanged. Repeated rows are returned only once."""
    return select_one_row_per_key(
        docs, _compute_dedup_results(docs, block_bytes).filter("kept")
    )


def text_without_whitespace() -> Column:
    """Return the document text with whitespace removed for comparison."""
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _compute_dedup_results(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = materialize(_assign_content_ids(docs, block_bytes))
    canonical_key = F.min(struct(-col("characters"), "key"))["key"]
    groups = content_ids.groupBy("level", "name").agg(
        canonical_key.alias("keeper"), F.sum("rows").alias("group_size")
    )
    return skew_aware_join(content_ids, groups, ["level", "name"]).selectExpr(
        "key", "keeper.doc_id AS keep_id", "group_size", "key = keeper AS kept"
    )


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's `key`, its `characters` and `rows` counts, and its final content id (`level`, `name`)."""
    blocks = let(
        text_without_whitespace().cast("binary"),
        lambda text: _split_into_blocks(text, block_bytes),
    )
    keyed_docs = docs.select(
        document_key().alias("key"), length(text_or_empty()).alias("characters"), "text"
    )
    block_ids = assign_value_ids(keyed_docs.select("key", "characters", inline(blocks)))
    doc_counts = (
        block_ids.filter("position = 0")
        .groupBy("key", "characters")
        .agg(count("*").alias("rows"))
    )

    levels = [block_ids]
    for _ in range((block_ids.agg(F.max("last")).first()[0] or 0).bit_length()):
        levels.append(
            assign_value_ids(_pair_adjacent_ids(levels[-1].filter("last > 0")))
        )
    final_ids = (
        df.filter("last = 0").select("key", lit(level).alias("level"), "name")
        for level, df in enumerate(levels)
    )
    return doc_counts.join(union_by_name(final_ids).dropDuplicates(["key"]), "key")


def _split_into_blocks(text: Column, block_bytes: int) -> Column:
    """Split text into blocks, each with its `position`, the `last` position and a `value`. Empty text gives one empty block."""
    last_position = greatest(ceil(length(text) / block_bytes).cast("int") - 1, lit(0))

    def build_block(position: Column) -> Column:
        value = substring(text, position * block_bytes + 1, block_bytes)
        return struct(
            position.alias("position"),
            last_position.alias("last"),
            value.alias("value"),
        )

    return transform(sequence(lit(0), last_position), build_block)


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's `value`. A leftover trailing id is paired with null."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_positions = (
        shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    return block_ids.groupBy("key", *parent_positions).agg(
        struct(left.alias("left"), right.alias("right")).alias("value")
    )
