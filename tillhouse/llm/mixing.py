"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.4 times its word count contributes two guaranteed copies of every document, plus a sample for
the remaining 0.4. Each document has its own inclusion probability. Documents are ranked by random odds divided by
their inclusion odds, and selected in rank order until the sample reaches its fixed size. Targets and sample sizes
are measured in words, so a source misses its target by at most half a document.

Both sources and documents are ranked in range partitions, so any number of sources of any size is supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_document_results,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordered import running_totals
from tillhouse.session import materialize

MAX_COPIES = 3


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its number of `copies`.

    A budget of `share` times the total word count is allocated by each `source`'s `weight` in `weights`. Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. A null source is treated
    like any other, and a source without a positive weight contributes nothing. Within a source, the probability of an
    extra copy is proportional to `priority`, capped at 1; documents without a positive priority rank last. The
    default priority is the bit length of the size, so fragments are repeated less often than full texts. A document
    without words gets only the guaranteed copies. Duplicate rows are all counted, and are sampled together.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    explicit_priority = lit(None) if priority is None else priority
    key = document_key("source")
    rows = docs.select(
        key.alias("key"),
        "source",
        size.alias("size"),
        explicit_priority.cast("double").alias("priority"),
    )
    effective_priority = (
        floor(log2("size")) + 1.0
        if priority is None
        else nanvl(F.max("priority"), lit(0.0))
    )
    sizes = materialize(
        rows.groupBy("key", "source", "size").agg(
            F.sum("size").alias("words"), effective_priority.alias("priority")
        )
    )

    targets = materialize(_compute_source_targets(sizes, weights, share, max_copies))
    marked = _mark_sampled_documents(
        null_safe_join(sizes, targets, ["source"], "inner"), seed
    )
    copies = (col("certain") + col("drawn").cast("int")).alias("copies")
    return join_document_results(
        docs, marked.select("key", "size", "source_size", "target", copies), key
    )


def materialise_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result `copies` times, adding a zero-based `copy` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weights`, round-robin in code point order with nulls last."""
    ranked = running_totals(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"rank": lit(1)},
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each `source`'s `source_size`, `target`, guaranteed (`certain`) copies and `quota` of words to sample."""
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(null_safe_join(totals, source_weights, ["source"], "left"))
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0

    limit = col("source_size") * max_copies
    level = (
        _compute_water_filling_level(
            sources, [], lit(share * total_words), col("weight"), limit
        ).first()["level"]
        or 0.0
    )
    target = least(limit.cast("double"), zeroifnull("weight") * level)
    guaranteed_copies = zeroifnull(floor(try_divide(target, col("source_size")))).cast(
        "int"
    )
    quota = target - guaranteed_copies * col("source_size")
    return sources.withColumns(
        {"target": target, "certain": guaranteed_copies, "quota": quota}
    ).drop("weight")


def _mark_sampled_documents(sizes: DataFrame, seed: int) -> DataFrame:
    """Add a `drawn` flag indicating whether each document is in its source's sample."""
    words = col("words")
    priority = col("priority")
    levels = materialize(
        _compute_water_filling_level(
            sizes, ["source"], col("quota"), words * priority, words
        )
    )
    inclusion_prob = when(priority > 0, least(zeroifnull("level") * priority, lit(1.0)))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    rank = uniform / (1 - uniform) * try_divide(1 - inclusion_prob, inclusion_prob)

    ranked = null_safe_join(sizes, levels, ["source"], "left").withColumn("rank", rank)
    cumulative = running_totals(
        ranked, ["source"], [asc_nulls_last("rank"), "key"], {"so_far": words}
    )
    return cumulative.withColumn(
        "drawn", (words > 0) & (col("so_far") - words / 2 <= col("quota"))
    )


def _compute_water_filling_level(
    df: DataFrame,
    group_cols: Sequence[str],
    amount: Column,
    weight: Column,
    limit: Column,
) -> DataFrame:
    """Return the `level` for each group at which min(level × weight, limit) sums to `amount` over its rows.

    Rows saturate in order of limit ÷ weight. Assuming too few or too many saturated rows underestimates the
    level, so the correct level is the maximum over all candidates.
    """
    breakpoints = (
        df.filter(weight > 0)
        .groupBy(
            *group_cols,
            amount.alias("amount"),
            try_divide(limit, weight).alias("full_at"),
        )
        .agg(F.sum(limit).alias("limit"), F.sum(weight).alias("weight"))
    )
    cumulative = running_totals(
        breakpoints,
        group_cols,
        ["full_at"],
        {"limits": col("limit"), "weights": col("weight")},
    )
    level = expr(
        "try_divide(amount - (limits - limit), weights_total - weights + weight)"
    )
    return cumulative.groupBy(*group_cols).agg(F.max(level).alias("level"))
