"""Word shingle sets and their MinHash signatures (Broder, 1997)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from tillhouse.llm.words import (
    lists_by_text,
    counts_to_offsets,
    make_text_udf,
    concat_ranges,
    ngram_hashes,
    mix_hashes,
    split_words,
    to_struct_array,
    sums_by_text,
)

SIMILARITY_THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Probability that a pair exactly at the threshold matches on too few coordinates. It drops steeply above the threshold.
FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of length `coordinates`, for finding sets with a Jaccard similarity of at least `threshold`.

    A text's shingle set holds the 64-bit hashes of its n-grams of `shingle_words` words, after ASCII lowercasing. A
    shorter text is a single shingle, and a text without words has none. Each band of `rows` coordinates is hashed
    into one token, which two texts share only if they have the same values at those coordinates.
    """

    coordinates: int
    rows: int = 1
    threshold: float = SIMILARITY_THRESHOLD
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not self.least_matches:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find a similarity of {self.threshold}"
            )

    @property
    def least_matches(self) -> int:
        """The match threshold: the fewest coordinates on which similar sets agree, subject to `FALSE_NEGATIVE_RATE`."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))

    def tokens(self, text: Column) -> Column:
        """Return a struct of the shingle set's `size`, 128-bit `digest` and band `tokens`."""

        def compute_tokens(texts: pa.Array) -> pa.Array:
            shingles, sizes = self._sets(texts)
            digests = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(counts_to_offsets(sizes).tolist())
            ]
            signatures = self._signatures(shingles, sizes)
            num_bands = self.coordinates // self.rows
            rows = (signatures[:, row :: self.rows] for row in range(self.rows))
            tokens = reduce(
                lambda acc, row: mix_hashes(acc + row),
                rows,
                mix_hashes(np.arange(num_bands, dtype=np.uint64)),
            )
            token_lists = lists_by_text(
                tokens.ravel().view(np.int64), np.where(sizes, num_bands, 0)
            )
            return to_struct_array(
                size=sizes, digest=pa.array(digests), tokens=token_lists
            )

        return make_text_udf(
            compute_tokens, "size long, digest binary, tokens array<long>"
        )(text)

    def evidence(self, text: Column) -> Column:
        """Return the full set of `shingles` and a `sketch` of one byte per coordinate, which never loses a match."""

        def compute_shingles_and_sketches(texts: pa.Array) -> pa.Array:
            shingles, sizes = self._sets(texts)
            sketches = mix_hashes(self._signatures(shingles, sizes)).astype(np.int8)
            return to_struct_array(
                shingles=lists_by_text(shingles.view(np.int64), sizes),
                sketch=lists_by_text(
                    sketches.ravel(), np.where(sizes, self.coordinates, 0)
                ),
            )

        return make_text_udf(
            compute_shingles_and_sketches, "shingles array<long>, sketch array<tinyint>"
        )(text)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' sorted shingle sets as one flat array, along with the size of each set."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        starts = counts_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = ngram_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]

        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], sums_by_text(is_new, counts)

    def _signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature row per non-empty set. Multiplying by an odd number permutes the hashes."""
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = mix_hashes(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        return np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
