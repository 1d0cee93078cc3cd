"""Language-agnostic text statistics shared by the quality rules and the classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillhouse.llm.documents import document_key
from tillhouse.llm.words import (
    Words,
    as_bytes,
    rolling_reduce,
    make_text_udf,
    split_words,
    to_struct_array,
    sums_by_text,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SHORT_WORD_CHARS = 3

COUNTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_digits": "ASCII digits",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_stops": "full stops, question marks and exclamation marks",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
    "n_short_words": f"words of at most {SHORT_WORD_CHARS} characters with a letter, as most function words are",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words whose ASCII letters are all capitals",
    "n_doubled_words": "words that equal the word before",
    "n_repeat_words": f"words in a run of {REPEAT_WINDOW} that the text has more than once, the first time included",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and the text statistics listed in `COUNTS`."""
    counts_udf = make_text_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )
    return (
        docs.select(document_key().alias("key"), counts_udf("text").alias("counts"))
        .select("key", "counts.*")
        .distinct()
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide one count column by another, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return col(numerator) / greatest(col(denominator), lit(1))


def _compute_counts(texts: pa.Array) -> pa.Array:
    utf8_texts = as_bytes(texts)
    counts = (
        _character_counts(utf8_texts)
        | _line_counts(utf8_texts)
        | _word_counts(split_words(texts))
    )
    return to_struct_array(**{name: counts[name] for name in COUNTS})


def _character_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    # In UTF-8, each non-ASCII character has exactly one byte >= 0xC0: its lead byte.
    lead_bytes = bytes(range(0xC0, 0x100))
    char_classes = {
        "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
        + lead_bytes,
        "n_letters": string.ascii_letters.encode() + lead_bytes,
        "n_digits": string.digits.encode(),
        "n_symbols": SYMBOLS.encode(),
        "n_stops": b".?!",
    }
    return {
        name: byte_counts[:, list(byte_values)].sum(axis=1)
        for name, byte_values in char_classes.items()
    }


def _line_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    # One id per (text, word) pair: ids are never shared between texts and increase from one text to the next.
    term_ids = _factorize_pairs(text_indices, words.ids)
    term_to_text = np.zeros(term_ids.max(initial=-1) + 1, np.int64)
    term_to_text[term_ids] = text_indices
    top_word_counts = np.zeros_like(words.counts)
    np.maximum.at(top_word_counts, term_to_text, np.bincount(term_ids))

    def count_matching(vocab_mask: pa.Array) -> np.ndarray:
        return sums_by_text(
            vocab_mask.to_numpy(zero_copy_only=False)[words.ids], words.counts
        )

    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    is_short = pc.less_equal(pc.utf8_length(words.vocabulary), SHORT_WORD_CHARS)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(term_to_text, minlength=len(words.counts)),
        "n_top_word": top_word_counts,
        "n_short_words": count_matching(pc.and_(has_letter, is_short)),
        "n_letterless_words": count_matching(pc.invert(has_letter)),
        "n_capital_words": count_matching(pc.ascii_is_upper(words.vocabulary)),
        "n_doubled_words": sums_by_text(
            np.diff(term_ids, prepend=-1) == 0, words.counts
        ),
        "n_repeat_words": sums_by_text(_in_repeated_ngram(term_ids), words.counts),
    }


def _in_repeated_ngram(term_ids: np.ndarray) -> np.ndarray:
    """Flag the words in a repeated n-gram. Term ids are per text, so n-grams that span two texts never repeat."""
    ngram_ids = rolling_reduce(term_ids, REPEAT_WINDOW, _factorize_pairs)
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    word_mask = np.zeros(len(term_ids), bool)
    for offset in range(REPEAT_WINDOW):
        word_mask[offset : offset + len(ngram_ids)] |= is_repeated
    return word_mask


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct pair of 32-bit integers, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
