"""Vectorized word-level operations on batches of texts, run in Spark's Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

# Pickle this package's functions by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Process texts in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**19
ROW_BYTES = 128


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: `vocabulary` indices in text order, and word counts per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )[self.ids]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` to slices of texts and any extra columns. Null texts become empty."""

    def apply_in_slices(texts, *args):
        texts = texts.fill_null("")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES)
        bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1),
            len(texts),
        ]
        return pa.concat_arrays(
            [
                func(*(arr[start:end] for arr in (texts, *args)))
                for start, end in pairwise(bounds)
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    counts = np.diff(word_lists.offsets.to_numpy()).astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    non_empty = ids != encoded.dictionary.index("").as_py()
    return Words(ids[non_empty], encoded.dictionary, sums_by_text(non_empty, counts))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-text counts to start offsets into a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum a flat array of values per text."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def lists_by_text(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group a flat array into one list per text."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def rolling_reduce(
    values: np.ndarray,
    window: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of size `window` by combining two smaller, possibly overlapping, windows."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` words."""
    return rolling_reduce(
        word_hashes,
        ngram_size,
        lambda left, right: mix_hashes(left * np.uint64(3) + right),
    )
