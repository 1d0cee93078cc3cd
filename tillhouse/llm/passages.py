"""Find passages shared by multiple documents, regardless of paragraph boundaries.

Each sliding window of a text is treated as a paragraph with a single MinHash band, over shingles of half its length.
Adjacent windows usually have the same minimum, so a text has few distinct minima (winnowing: Schleimer, Wilkerson
and Aiken, 2003), and identical windows always collide. Only windows whose minimum also occurs in another document
are then compared, using a 64-bit hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    when,
    xxhash64,
)

from tillhouse.llm.documents import document_key_from_parts, join_document_results
from tillhouse.llm.words import (
    lists_by_text,
    counts_to_offsets,
    rolling_reduce,
    make_text_udf,
    concat_ranges,
    ngram_hashes,
    split_words,
    to_struct_array,
    sums_by_text,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize, temporary_copy


def find_shared_passages(docs: DataFrame, window_words: int) -> DataFrame:
    """Return the `key` of each document that shares `window_words` consecutive words with one of a different ID.

    `repeated_windows` lists the zero-based word offsets of windows that also occur in an earlier document. It is
    empty if the document has the first occurrence of every window it shares. Matching ignores ASCII case.
    """
    texts = docs.select("doc_id", "text")
    minima_udf = make_text_udf(
        lambda batch: _distinct_minima(batch, window_words), "array<long>"
    )
    with temporary_copy(
        texts.select(*_key_parts(), minima_udf("text").alias("minima"))
    ) as staged:
        postings = staged.select("doc_id", "text_hash", explode("minima").alias("hash"))
        shared_minima = materialize(
            _aggregate_by_document(
                _filter_shared_hashes(postings), collect_list("hash").alias("minima")
            )
        )

    windows_udf = make_text_udf(
        lambda batch, minima: _find_windows_by_minima(batch, minima, window_words),
        "array<struct<word: int, hash: long>>",
    )
    candidates = join_document_results(texts, shared_minima).dropna(subset="minima")
    with temporary_copy(
        candidates.select(*_key_parts(), windows_udf("text", "minima").alias("windows"))
    ) as staged:
        postings = staged.select("doc_id", "text_hash", inline("windows"))
        repeated_windows = collect_list(
            when(_doc_id_sort_key() > col("first"), col("word"))
        ).alias("repeated_windows")
        return materialize(
            _aggregate_by_document(_filter_shared_hashes(postings), repeated_windows)
        )


def _key_parts() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def _doc_id_sort_key() -> Column:
    return coalesce("doc_id", lit(2**63 - 1))


def _filter_shared_hashes(postings: DataFrame) -> DataFrame:
    """Keep rows whose `hash` occurs under multiple document IDs, adding the lowest of those IDs as `first`."""
    id_ranges = postings.groupBy("hash").agg(
        F.min(_doc_id_sort_key()).alias("first"),
        F.max(_doc_id_sort_key()).alias("last"),
    )
    return skew_aware_join(
        postings, id_ranges.filter("first < last").drop("last"), "hash", "inner"
    )


def _aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    aggregated = df.groupBy("doc_id", "text_hash").agg(agg_expr)
    return aggregated.withColumn(
        "key", document_key_from_parts(col("doc_id"), col("text_hash"))
    ).drop("doc_id", "text_hash")


def _compute_windows(texts: pa.Array, window_words: int) -> tuple[np.ndarray, ...]:
    """Return all word hashes, the window offsets into them, the window minima, and the window count per text."""
    words = split_words(pc.ascii_lower(texts))
    shingle_words = (window_words + 1) // 2
    counts = np.maximum(words.counts - window_words + 1, 0)
    hashes = words.hashes()
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    minima = rolling_reduce(
        ngram_hashes(hashes, shingle_words),
        window_words - shingle_words + 1,
        np.minimum,
    )
    return hashes, starts, minima[starts].view(np.int64), counts


def _distinct_minima(texts: pa.Array, window_words: int) -> pa.Array:
    _, _, minima, counts = _compute_windows(texts, window_words)
    is_new = minima != np.roll(minima, 1)
    is_new[counts_to_offsets(counts)[:-1][counts > 0]] = True
    return lists_by_text(minima[is_new], sums_by_text(is_new, counts))


def _find_windows_by_minima(
    texts: pa.Array, target_minima: pa.Array, window_words: int
) -> pa.Array:
    hashes, starts, minima, counts = _compute_windows(texts, window_words)
    is_match = pc.is_in(minima, target_minima.flatten()).to_numpy(zero_copy_only=False)
    windows = to_struct_array(
        word=concat_ranges(np.zeros_like(counts), counts)[is_match].astype(np.int32),
        hash=ngram_hashes(hashes, window_words)[starts[is_match]].view(np.int64),
    )
    return lists_by_text(windows, sums_by_text(is_match, counts))
