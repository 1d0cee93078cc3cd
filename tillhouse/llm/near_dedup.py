"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

Each document is indexed under every (coordinate, value) pair of its signature. Similar documents collide in at least
T posting lists, where T is the match threshold. A document's T - 1 longest lists can therefore be skipped: anything
that collides with it T times must appear in the prefix of its rarest lists (Li, Lu and Lu, 2008). Only those are
merged. Collisions between candidates are counted from their signatures, and pairs that reach T are verified on the
full shingle sets. As a result, lists inflated by boilerplate are rarely read, and a mostly unique document is in none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, size

from tillhouse.llm.documents import (
    document_key,
    select_one_row_per_key,
    join_document_results,
)
from tillhouse.llm.linking import group_similar
from tillhouse.llm.minhash import MinHash

DEFAULT_MINHASH = MinHash(coordinates=128)


def mark_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the ID of the first document in the connected component) and a `kept` flag.

    Documents are connected if their shingle sets are similar; `minhash` defines both shingling and similarity. The
    first document in each component is kept, and duplicate rows get the same result. A text without words, such as
    a null or empty one, matches nothing and is kept.
    """
    return join_document_results(docs, _compute_dedup_results(docs, minhash))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, unchanged. Duplicate rows are returned only once."""
    return select_one_row_per_key(
        docs, _compute_dedup_results(docs, minhash).filter("kept")
    )


def _compute_dedup_results(docs: DataFrame, minhash: MinHash) -> DataFrame:
    if minhash.rows != 1:
        raise ValueError("Documents are posted under single coordinates")
    keyed_texts = docs.select(document_key().alias("key"), "text")
    components = group_similar(
        keyed_texts,
        minhash,
        lambda tokens: _prefix_tokens(tokens, minhash.least_matches),
    )
    return components.selectExpr(
        "key",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key = first AS kept",
    )


def _prefix_tokens(tokens_rarest_first: Column, min_matches: int) -> Column:
    """Drop the most frequent of a document's shared tokens. Its unshared tokens are rarer still, but match nothing."""
    return F.slice(
        tokens_rarest_first,
        1,
        greatest(size(tokens_rarest_first) - (min_matches - 1), lit(0)),
    )
