"""Tests for near-duplicate detection against a brute-force pairwise comparison. All texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    replace_words,
    brute_force_components,
    create_documents_df,
    generate_prose,
    shingles,
)
from tests.support import assert_results_equal, run_reference_query
from tillhouse.llm import linking, list_merging
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import DEFAULT_MINHASH, mark_near_duplicates
from tillhouse.llm.queries import near_dedup


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def assert_matches_brute_force(spark, texts):
    actual = collect_by_id(
        mark_near_duplicates(create_documents_df(spark, enumerate(texts)))
    )
    expected = [
        (len(shingles(texts[i])), root, root == i)
        for i, root in enumerate(brute_force_components(texts))
    ]
    assert [actual[i][-3:] for i in range(len(texts))] == expected
    return actual


def test_query_matches_reference_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    assert_results_equal(
        near_dedup(spark, data_dir), run_reference_query(data_dir, "near_dedup")
    )


def test_handles_transitive_matches_short_texts_and_threshold_boundary(spark):
    texts = [
        "one two",
        "ONE\ttwo\n",
        "two one",
        "one two two",
        "É a",
        "é a",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    for pair in range(40):
        texts += [
            numbered_words(f"p{pair}_", 0, 104),
            numbered_words(f"p{pair}_", 0, 79 - pair % 2),
        ]
    chain = [numbered_words("c", 10 * step, 10 * step + 100) for step in range(40)]
    random.Random(8).shuffle(chain)
    actual = assert_matches_brute_force(spark, texts + chain)
    assert sum(row.kept for row in actual.values()) == 7 + 60 + 1


@pytest.mark.parametrize("crowd", [0, 3, linking.CROWD])
def test_finds_all_links_across_blocks_and_in_long_posting_lists(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(list_merging, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(linking, "CROWD", crowd)
    rng = random.Random(2)
    parts = [numbered_words(f"part{part}_", 0, 24 + part) for part in range(12)]
    texts = [
        " ".join(parts[i] for i in sorted(rng.sample(range(12), rng.randint(7, 9))))
        for _ in range(45)
    ]
    actual = assert_matches_brute_force(
        spark, texts + [replace_words(texts[i], [i]) for i in range(45)]
    )
    assert 3 < sum(row.kept for row in actual.values()) < 45


def test_large_clusters_and_templates_need_no_posting_list_merge(spark, monkeypatch):
    rng = random.Random(4)
    base_text = generate_prose("story", 150)
    template = generate_prose("template", 120)
    member_counts = []

    def links_within_spy(members, *args):
        member_counts.append(members.count())
        return list_merging.links_within(members, *args)

    monkeypatch.setattr(linking, "links_within", links_within_spy)
    texts = [base_text] * 1000 + [
        replace_words(base_text, rng.sample(range(150), 2), f"e{i}_")
        for i in range(1000)
    ]
    texts += [f"{template} {numbered_words(f'own{i}_', 0, 24)}" for i in range(1000)]
    texts += [
        replace_words(base_text, [0, *range(10 + i, 130, 30)], f"far{i}_")
        for i in range(20)
    ]
    monkeypatch.setattr(linking, "CROWD", 0)
    actual = collect_by_id(
        mark_near_duplicates(create_documents_df(spark, enumerate(texts)))
    )
    assert [actual[i].component_id for i in range(3020)] == [0] * 2000 + list(
        range(2000, 3020)
    )
    assert member_counts == [0]


def test_minhash_match_distribution_fits_threshold_assumptions(spark):
    texts = [
        numbered_words(f"p{pair}_", 0, end) for pair in range(600) for end in (44, 34)
    ]
    signature_rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", DEFAULT_MINHASH.tokens("text")["tokens"])
        .collect()
    )
    tokens = np.array([tokens for _, tokens in sorted(signature_rows)])
    matches = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert (matches.mean(), matches.std()) == pytest.approx((96, 24**0.5), abs=0.6)
    assert matches.min() >= DEFAULT_MINHASH.least_matches > 64


def test_minhash_rejects_too_few_coordinates():
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(coordinates=4)
