"""Bloom filtering to exclude, without a shuffle, the rows that a keyed operation cannot affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.session import broadcasts_allowed

# A filter has at most 2**WORD_BITS (word index, bitmask) rows, regardless of how many keys it holds.
WORD_BITS = 20
BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the `keys` columns, stored as a table of 64-bit `words` always small enough to broadcast.

    There are no false negatives, and null is treated as a regular key value. The false positive rate is about 1% at
    five million keys and grows beyond that. False positives add work but never lose rows, because rows with equal
    keys always get the same result. All rows pass if their key types differ from `types` or broadcasts are disabled.
    """

    keys: Sequence[str]
    types: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys of `rows`."""
        return cls(keys, _key_types(rows, keys), _words(rows, xxhash64(*keys)))

    @classmethod
    def of_groups(
        cls, rows: DataFrame, keys: Sequence[str], having: Column
    ) -> BloomFilter:
        """Build a filter from the keys whose group satisfies `having`. Keys with the same 64-bit hash share a group."""
        groups = rows.groupBy(xxhash64(*keys).alias("hash")).agg(having.alias("wanted"))
        return cls(
            keys, _key_types(rows, keys), _words(groups.filter("wanted"), col("hash"))
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(rows, "left_semi") if self._applies_to(rows) else rows

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `passing` excludes, whose keys are definitely not in the filter."""
        return (
            self._probe(rows, "left_anti") if self._applies_to(rows) else rows.limit(0)
        )

    def _applies_to(self, rows: DataFrame) -> bool:
        return (
            broadcasts_allowed(rows.sparkSession)
            and _key_types(rows, self.keys) == self.types
        )

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(xxhash64(*self.keys))
        might_contain = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return rows.join(broadcast(self.words), might_contain, how)


def _key_types(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [data_type for _, data_type in rows.select(*keys).dtypes]


def _words(rows: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _word_index_and_mask(key_hash)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the high bits of the hash and the bitmask from its low bits."""
    offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return shiftrightunsigned(key_hash, 64 - WORD_BITS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
