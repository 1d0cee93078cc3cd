"""Tests for tokenization and sequence packing. All texts are synthetic."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import tokens
from tillhouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    plan_sequences,
)
from tillhouse.llm.queries import TOKENIZER_NAME, pack_documents, sequence_packing
from tillhouse.llm.tokens import Encoder, WordTokenCache, tokenize_into_chunks


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, Encoder(tokenizer.to_str())


def expected_pieces(tokenizer_file, rows, chunk_size):
    """Encode each text in full and yield (doc_id, piece, start, token ids as bytes) for each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield from (
            (doc_id, i // chunk_size, i, ids[i : i + chunk_size].tobytes())
            for i in range(0, len(ids), chunk_size)
        )


def sequence_lengths(plan):
    """Return the chunk lengths of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def random_pieces(spark, count, max_length, num_partitions=3):
    rng = random.Random(count)
    rows = [
        (i, 0, 0, min(int(rng.lognormvariate(4, 1.2)) + 1, max_length), 0)
        for i in range(count)
    ]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return spark.createDataFrame(rows + rows[:1] * (count // 2), schema).repartition(
        num_partitions
    )


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "́", "'s", "Σ", "İ", "12", "<|endoftext|>", "word"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | EDGE_CASE_FRAGMENTS).map("".join), min_size=1
    )
)
def test_word_cache_preserves_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_on_trailing_punctuation(encoders):
    tokenizer, encoder = encoders
    texts = [
        "",
        " ",
        "word word. Word, café! ß? ÿ;",
        ". .. a.. a?! 1. it's: λόγος. ×. a.b",
    ]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_reencodes_only_words_that_exceed_cache_limits(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    cache = WordTokenCache()
    encode_calls = []
    long_word = b"x" * (tokens.MAX_CACHED_WORD_BYTES + 1)

    def encode(word):
        encode_calls.append(word)
        return word.upper()

    for words in (
        [long_word, b"a", b"a"],
        [],
        [b"b", b"c", b"a"],
        [b"c", b"b", long_word, b"a"],
    ):
        assert cache.ids_of(pa.array(words, pa.binary()), encode).to_pylist() == [
            word.upper() for word in words
        ]
    assert encode_calls == [long_word, b"a", b"b", b"c", b"c", long_word]


def test_full_word_cache_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 0)
    tokenizer, encoder = encoders
    text = " ".join(f"word{i}" for i in range(1000))
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == np.array(tokenizer.encode(text).ids, "<u4").tobytes()
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer_file
):
    plan = sequence_packing(spark, sample_dir).collect()
    chunks = expected_pieces(
        tokenizer_file, read_sample_texts(sample_dir).items(), 4096
    )
    assert sorted(row[:5] for row in plan) == sorted(
        (*key, len(ids) // 4, zlib.crc32(ids)) for *key, ids in chunks
    )
    token_counts = [sum(lengths) for lengths in sequence_lengths(plan)]
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file):
    rows = [*edge_case_rows(), (10, "a " * 63, None), (11, "a " * 64, None)]
    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_file,
        1,
        64,
    )
    actual = Counter()
    for row in assemble_sequences(
        chunks_df, plan_sequences(chunks_df, SequenceCapacity(tokens=64))
    ).collect():
        assert len(row.ids) <= 4 * 64
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (part.tobytes() for part in parts)))
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, _, ids in expected_pieces(tokenizer_file, rows, 64)
    )


def test_respects_token_document_and_attention_limits(spark):
    plan = plan_sequences(
        random_pieces(spark, 2000, 512),
        SequenceCapacity(512, documents=6, attention=0.3),
    ).collect()
    sequences = sequence_lengths(plan)
    max_attention = 0.3 * 512**2
    assert (
        len(plan) == 3000
        and max(map(sum, sequences)) == 512
        and max(map(len, sequences)) == 6
    )
    assert all(
        sum(length**2 for length in lengths) <= max_attention or len(lengths) == 1
        for lengths in sequences
    )


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        plan_sequences(
            random_pieces(spark, 6000, 512, n), SequenceCapacity(512), pool_pieces=1000
        )
        for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    token_counts = [
        sum(lengths) for lengths in sequence_lengths(single_partition_df.collect())
    ]
    assert len(token_counts) <= sum(token_counts) / 512 * 1.01


@pytest.mark.parametrize(
    "weights, chosen", [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_weights_determine_best_fit_sequence(weights, chosen):
    assert pack_best_fit(
        np.array([70, 45, 40, 10]), SequenceCapacity(100, weights=weights)
    )[0].tolist() == [0, 1, 1, chosen]


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
