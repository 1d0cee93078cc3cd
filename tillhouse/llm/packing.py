"""Pack document chunks into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared chunk lengths).
Chunks are placed longest first, each in the sequence where it fits all three limits and leaves the smallest weighted
norm of residual capacity. Chunks are hash-partitioned into pools that are packed in parallel. Each pool therefore
has the length distribution of the corpus, and partitioning wastes about half a sequence per pool.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.changes import repeat_rows
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

PIECES_PER_POOL = 8192

# Columns that identify a chunk.
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence. `attention` is a fraction of the cost of a single full-length chunk.

    `weights` sets the relative importance of unused tokens, documents and attention when comparing sequences.
    """

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def plan_sequences(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack `tokens.tokenize_into_chunks` output, returning `PIECE_COLUMNS`, `sequence_id`, `offset` and `copy`.

    Offsets are contiguous from 0. Each duplicate of a chunk is placed separately, with a zero-based `copy` index.
    A chunk that exceeds a limit by itself gets its own sequence. Ties are broken by ID and by the earliest opened
    sequence, so the plan does not depend on input partitioning. No token data is shuffled.
    """
    chunk_counts = materialize(chunks.groupBy(*PIECE_COLUMNS).count())
    num_pools = math.ceil(
        (chunk_counts.agg(F.sum("count")).first()[0] or 1) / pool_pieces
    )
    copies = repeat_rows(chunk_counts, col("count"), "copy").select(
        *PIECE_COLUMNS, (col("copy") - 1).alias("copy")
    )
    pooled = copies.withColumn(
        "pool", pmod(xxhash64(*PIECE_COLUMNS, "copy"), lit(num_pools))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in (*PIECE_COLUMNS, "copy")),
            ]
        )
        sequences, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        with_sequence_ids = pool.append_column(
            "sequence_id", pa.array(sequences * num_pools + pool["pool"].to_numpy())
        )
        return with_sequence_ids.append_column("offset", pa.array(offsets))

    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{pooled.schema.toDDL()}, sequence_id long, offset long"
    )
    return packed.select(*PIECE_COLUMNS, "sequence_id", "offset", "copy")


def assemble_sequences(chunks: DataFrame, plan: DataFrame) -> DataFrame:
    """Build each planned sequence: its `sequence_id`, token `ids`, and the `doc_ids` and `offsets` of its chunks."""
    join_key = struct(*PIECE_COLUMNS).alias("identity")
    chunk_tokens = chunks.select(join_key, "ids").dropDuplicates(["identity"])
    joined = skew_aware_join(
        plan.select(join_key, "doc_id", "sequence_id", "offset"),
        chunk_tokens,
        "identity",
        "inner",
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        joined.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id AS doc_ids"),
            expr("parts.offset AS offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks of the given lengths in order, returning each chunk's zero-based sequence index and offset."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    residuals = np.tile(limits[:, None], len(lengths))
    num_sequences = 0
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= length)
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            chosen = candidates[np.where(fits, weights @ remaining**2, np.inf).argmin()]
        else:
            chosen = num_sequences
            num_sequences = num_sequences + 1
        sequences[i], offsets[i] = chosen, capacity.tokens - residuals[0, chosen]
        residuals[:, chosen] -= demand
    return sequences, offsets
