"""Cluster similar texts that share a posting list in an inverted index, without generating all pairs in each list.

Only the connected components are needed, so already connected texts need no comparison. Each text is first compared
with the list leader it collides with most often, which resolves most lists regardless of length. Lists that still
span multiple groups are then merged exhaustively. Every edge is verified on the full sets, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import configure_corpus_session
from tillhouse.llm.list_merging import links_within
from tillhouse.llm.minhash import MinHash
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    temporary_copy,
)

# Selects the tokens to index a text under, given the array of tokens it shares with other texts, rarest first.
PostingFunction = Callable[[Column], Column]

# A posting list is flagged `crowded` if merging it would take more than this many comparisons per member, which is
# roughly the cost of reindexing a member by its shingles.
CROWD = 1024
# Maximum ratio between set sizes within one size class.
SIZE_CLASS_RATIO = 1.05
# Keeps floating-point error from excluding a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


def group_similar(
    items: DataFrame, minhash: MinHash, post: PostingFunction
) -> DataFrame:
    """Cluster (key, text) items. Return each `key` with its set `size` and its group's `first` key and `members` count."""
    configure_corpus_session(items.sparkSession)
    nodes, indexed_nodes = _build_index(items, minhash, post)
    representatives = (
        nodes.filter("number = node")
        .join(indexed_nodes, "node", "left_semi")
        .select("key", "node")
    )
    texts = skew_aware_join(items, representatives, "key", "inner").dropDuplicates(
        ["key"]
    )
    with temporary_copy(
        texts.select("node", minhash.evidence("text").alias("set")).select(
            "node", "set.*"
        )
    ) as sets:
        groups = _find_connected_components(indexed_nodes, sets, minhash)

    grouped = materialize(_with_group(nodes, groups).select("key", "size", "group"))
    group_stats = grouped.groupBy("group").agg(
        F.min("key").alias("first"), count("*").alias("members")
    )
    return skew_aware_join(grouped, group_stats.filter("members > 1"), "group").select(
        "key",
        "size",
        coalesce("first", "key").alias("first"),
        coalesce("members", lit(1)).alias("members"),
    )


def _build_index(
    items: DataFrame, minhash: MinHash, post: PostingFunction
) -> tuple[DataFrame, DataFrame]:
    """Return the node mapping (key, size, number, node) and the indexed nodes. Identical sets share one `node`."""
    tokenized = items.select("key", minhash.tokens("text").alias("set")).select(
        "key", "set.*"
    )
    with temporary_copy(
        tokenized.withColumn("number", monotonically_increasing_id())
    ) as signatures:
        keys = signatures.groupBy("key", "size", "digest").agg(
            F.min("number").alias("number")
        )
        nodes_by_digest = (
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("number").alias("node"))
        )
        node = coalesce("node", "number").alias("node")
        nodes = materialize(
            skew_aware_join(keys, nodes_by_digest, "digest").select(
                "key", "size", "number", node
            )
        )

        representatives = signatures.join(
            nodes.filter("number = node"), "number", "left_semi"
        )
        node_tokens = representatives.select(
            col("number").alias("node"), explode("tokens").alias("token")
        )
        shared_tokens = (
            node_tokens.groupBy("token")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        rarest_first = sort_array(collect_list(struct("holders", "token")))["token"]
        # A posting list's leader is the member that overlaps most with other texts. Among edited copies, that is the original.
        leader_priority = struct(F.sum("holders").alias("popularity"), "node").alias(
            "standing"
        )
        by_node = (
            skew_aware_join(node_tokens, shared_tokens, "token", "inner")
            .groupBy("node")
            .agg(leader_priority, rarest_first.alias("tokens"))
        )
        return nodes, materialize(
            by_node.withColumn("tokens", post(col("tokens"))).filter("size(tokens) > 0")
        )


def _find_connected_components(
    indexed_nodes: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each non-root `node` to the root of its connected component, as `group`."""
    postings = indexed_nodes.select(
        "node", "standing", explode("tokens").alias("token")
    )
    groups = _find_roots(
        _verify_candidate_pairs(_pair_with_leaders(postings), sets, minhash)
    )

    sizes = sets.select("node", F.size("shingles").alias("size"))
    unresolved = skew_aware_join(
        _find_unresolved_members(_with_group(postings, groups)), sizes, "node", "inner"
    )
    members, crowded_count = materialize_and_aggregate(unresolved, count_if("crowded"))
    if crowded_count:
        reindexed = _find_unresolved_members(
            _index_by_rare_shingles(members.filter("crowded"), sets, minhash.threshold)
        )
        combined = members.filter("NOT crowded").unionByName(
            skew_aware_join(reindexed, sizes, "node", "inner")
        )
        members = materialize(combined.drop("crowded").distinct())
    return _merge_linked_groups(
        groups, links_within(members.drop("crowded"), sets, minhash)
    )


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each node `a` with the leader `b` that leads the most of its posting lists."""
    leaders = postings.groupBy("token").agg(F.max("standing").alias("leader"))
    collisions = (
        skew_aware_join(postings, leaders, "token", "inner")
        .filter("node <> leader.node")
        .groupBy("node", "leader")
        .count()
    )
    return collisions.groupBy(col("node").alias("a")).agg(
        F.max(struct("count", "leader"))["leader"]["node"].alias("b")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the pairs (a, b) that meet both the sketch match threshold and the exact Jaccard similarity threshold."""
    for side in "ab":
        pairs = skew_aware_join(
            pairs, sets.toDF(side, f"{side}_shingles", f"{side}_sketch"), side, "inner"
        )
    matches = F.size(
        F.filter(
            zip_with("a_sketch", "b_sketch", lambda a, b: a == b),
            lambda is_match: is_match,
        )
    )
    overlap = F.size(array_intersect("a_shingles", "b_shingles"))
    jaccard = overlap / (F.size("a_shingles") + F.size("b_shingles") - overlap)
    return pairs.filter(
        (matches >= minhash.least_matches) & (jaccard >= minhash.threshold)
    ).select("a", "b")


def _find_unresolved_members(postings: DataFrame) -> DataFrame:
    """Return the members (node, group) of posting lists that span multiple groups, with a `merge` id and `crowded` flag.

    Lists with the same leader largely overlap, so they are merged together to limit repeated comparisons of a pair.
    """
    group_stats = postings.groupBy("token", "group").agg(
        count("*").alias("length"), F.max("standing").alias("best")
    )
    list_length = F.sum("length")
    comparisons = (F.pow(list_length, 2) - F.sum(F.pow("length", 2))) / 2
    list_stats = group_stats.groupBy("token").agg(
        count("*").alias("groups"),
        F.max("best")["node"].alias("merge"),
        (comparisons > CROWD * list_length).alias("crowded"),
    )
    members = skew_aware_join(
        postings, list_stats.filter("groups > 1"), "token", "inner"
    )
    return members.select("merge", "node", "group", "crowded").distinct()


def _index_by_rare_shingles(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Build postings that retain all similar pairs but prune most pairs that only share boilerplate.

    Two sets collide on their rarest shared shingle, in the smaller set's size class. Only shingles from that position
    on can overlap, which gives an upper bound (`room`) on the other set's size (positional filtering, Xiao et al., 2008).
    """
    node_shingles = sets.join(
        members.select("node", "group", "size").distinct(), "node"
    ).select("node", "group", "size", explode("shingles").alias("shingle"))
    shared_shingles = skew_aware_join(
        node_shingles,
        node_shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    max_match_size = floor(
        suffix_length * (1 + threshold) / threshold + ROUNDING_TOLERANCE
    ) - col("size")
    min_match_size = ceil(col("size") * threshold - ROUNDING_TOLERANCE)
    size_classes = sequence(
        *(
            floor(log(SIZE_CLASS_RATIO, size))
            for size in (min_match_size, least("size", "room"))
        )
    )
    postings = (
        shared_shingles.withColumn("room", max_match_size)
        .filter(col("room") >= min_match_size)
        .withColumn("size_class", explode(size_classes))
        .select(
            "node",
            "group",
            "size",
            "room",
            xxhash64("shingle", "size_class").alias("token"),
        )
    )
    # In a similar pair, the smaller set's upper bound (`room`) is at least its own size.
    smaller_sets = postings.filter("room >= size")
    size_bounds = smaller_sets.groupBy("token").agg(
        F.min("size").alias("low"), F.max("room").alias("high")
    )
    candidates = skew_aware_join(postings, size_bounds, "token", "inner").filter(
        "room >= low AND size <= high"
    )
    return candidates.select("node", "group", "token", struct("node").alias("standing"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return skew_aware_join(rows, groups, "node").withColumn(
        "group", coalesce("group", "node")
    )


def _replace_with_parents(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = skew_aware_join(rows, parents.toDF(column, "parent"), column)
    return joined.withColumn(column, coalesce("parent", column)).select(*rows.columns)


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each `node` in a forest of (child, parent) rows to its root, as `group`, using pointer jumping."""
    groups, jump_count = materialize_and_count(parents.toDF("node", "group"))
    while jump_count:
        with_grandparents = skew_aware_join(
            groups, groups.toDF("group", "onward"), "group"
        )
        with_grandparents, jump_count = materialize_and_aggregate(
            with_grandparents, count("onward")
        )
        groups = with_grandparents.select(
            "node", coalesce("onward", "group").alias("group")
        )
    return groups


def _merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by `edges` (a, b). Each merges into its lowest-numbered neighbour until no edges remain."""
    while True:
        directed_edges = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, edge_count = materialize_and_count(directed_edges)
        if not edge_count:
            return groups
        new_roots = _find_roots(edges.groupBy("a").agg(F.min("b")))
        groups = materialize(
            _replace_with_parents(groups, "group", new_roots).unionByName(new_roots)
        )
        edges = _replace_with_parents(
            _replace_with_parents(edges, "a", new_roots), "b", new_roots
        )
