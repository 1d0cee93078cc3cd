"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)
from tokenizers import Tokenizer

from tillhouse.llm.documents import let
from tillhouse.llm.words import as_bytes, lists_by_text, make_text_udf, split_words

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Token cache limits in each Python worker: the maximum number of words, and the maximum bytes per word.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32
# Larger slices need fewer lookups, because each distinct word is looked up once per slice.
SLICE_BYTES = 4 * 2**20

# Most words are "plain": Latin-1 letters only, optionally followed by one punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PUNCTUATION = ".,;:?!"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PUNCTUATED_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]$"


class WordTokenCache:
    """Bounded cache of token ids per word, with no eviction. Two Arrow arrays use far less memory than a dict."""

    def __init__(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the token ids of each word, calling `encode` once per distinct uncached word."""
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        # Build the hash table from the batch's words, which are far fewer than the cached ones.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0

        new_words = distinct_words.filter(is_new)
        new_ids = pa.array(
            map(encode, as_bytes(new_words)), pa.binary(), size=len(new_words)
        )
        cached_ids = self._ids.take(pa.array(cache_indices, mask=is_new))
        self._remember(new_words, new_ids)
        return pc.replace_with_mask(cached_ids, is_new, new_ids).take(words.indices)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        to_cache = cacheable[: max(REMEMBERED_WORDS - len(self._words), 0)]
        if len(to_cache):
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    A tokenizer that drops whitespace and splits on punctuation encodes a word the same way in any context. In that
    case results are cached per word, and plain words go directly to the tokenizer's model. A probe string checks
    whether this fast path applies; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._stems = WordTokenCache()
        self._marks = WordTokenCache()
        self._spelling = [
            self._as_model_sees(chr(code_point)) for code_point in range(0x100)
        ]
        probe = f" It's  a\tPROBE ,\r\n of 12 3\x0b{_LETTERS}\x0c\n\n" + " ".join(
            f"Word{mark}" for mark in _PUNCTUATION
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_ok = self._encode_by_word(pa.array([probe]))[
            0
        ].as_py() == self._encode_whole(probe)
        self._by_word = probe_ok and not any(
            _PLAIN_WORD.fullmatch(token.rstrip(_PUNCTUATION)) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(
            [
                self._encode_whole(text.decode(errors="replace"))
                for text in as_bytes(texts)
            ],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        stems, marks = _split_punctuation(words.vocabulary)
        parts = self._stems.ids_of(stems, self._encode_word), self._marks.ids_of(
            marks, self._encode_word
        )
        encoded = pc.binary_join_element_wise(*parts, b"")
        return pc.binary_join(lists_by_text(encoded.take(words.ids), words.counts), b"")

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(text):
            return self._encode_whole(text)
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(text.translate(self._spelling))]
        )

    def _encode_whole(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, eod_token_id: int, chunk_tokens: int
) -> DataFrame:
    """Return one row per chunk: `doc_id`, zero-based `piece`, token offset `start`, `length`, `ids`, `ids_crc32`.

    `eod_token_id` is appended to every document; a null or empty text yields only that token. Documents longer
    than `chunk_tokens` are split, and only the last chunk may be shorter. Duplicate rows yield duplicate chunks.
    `tokenizer_file` uses the `tokenizers` library format and only needs to exist on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        ids = tokenizer_bc.value["encoder"].encode(texts)
        # An idle worker would otherwise hold on to the memory allocated for its last batch.
        pa.default_memory_pool().release_unused()
        return ids

    encoded = docs.select(
        "doc_id", make_text_udf(encode, "binary", SLICE_BYTES)("text").alias("ids")
    )
    ids_with_eod = concat("ids", lit(_pack_token_ids([eod_token_id])))
    chunks = posexplode(
        let(ids_with_eod, lambda ids: _chunk_ids(ids, chunk_tokens))
    ).alias("piece", "ids")
    return encoded.select("doc_id", chunks).selectExpr(
        "doc_id",
        "piece",
        f"piece * {chunk_tokens}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
        "crc32(ids) AS ids_crc32",
    )


def _split_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into binary (stem, trailing punctuation) arrays. Only plain words have punctuation split off."""
    is_punctuated = pc.match_substring_regex(words, _PUNCTUATED_WORD)
    word_bytes = words.cast(pa.binary())
    stems = pc.if_else(is_punctuated, pc.binary_slice(word_bytes, 0, -1), word_bytes)
    return stems, pc.if_else(
        is_punctuated, pc.binary_slice(pc.binary_reverse(word_bytes), 0, 1), b""
    )


def _chunk_ids(ids: Column, chunk_tokens: int) -> Column:
    size = chunk_tokens * ID_BYTES
    return transform(
        sequence(lit(1), length(ids), lit(size)),
        lambda start: substring(ids, start, size),
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
