"""Combine quality rules using weak supervision, without labelled documents.

Each rule votes a text good or bad, or abstains. A rule's accuracy on good and on bad texts is estimated from the
agreement between rules across the whole corpus, using expectation-maximisation (Dawid and Skene, 1979). Each text
is then scored by its posterior probability of being good, so a single noisy rule cannot cause it to be rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from tillhouse.llm.documents import join_document_results
from tillhouse.llm.statistics import safe_divide, text_counts
from tillhouse.operators.columns import alias_columns
from tillhouse.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Votes are collected to the driver as one count per combination, giving at most 3**MAX_RULES rows.
MAX_RULES = 12

# Priors, and their strength as a pseudo-count of documents. Most texts are good, and a rule rarely rejects
# a good one. However, each rule checks for only one defect, so it passes many bad texts.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_DOCUMENTS = 20

MAX_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its struct of votes."""
        log_odds = lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, accuracy_on_good in self.right_on_good.items():
            good_llr, bad_llr = map(
                float, _log_likelihood_ratios(accuracy_on_good, self.right_on_bad[rule])
            )
            log_odds += (
                when(votes[rule] == GOOD, good_llr)
                .when(votes[rule] == BAD, bad_llr)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def judge_by_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add the text's `statistics.COUNTS`, the rules' `votes`, the `quality_probability`, `base_failed` and `kept`.

    `rules` are vote expressions over the counts and default to `standard_rules`. A text is kept if its probability
    reaches `threshold`, unless it fails a hard filter (`base_failed`): it has fewer than 10 words, as null and empty
    texts do, or more than 20% of its words are in repeated runs. Duplicate rows are counted once.
    """
    votes = struct(*alias_columns(rules or standard_rules()))
    with_votes = materialize(text_counts(docs)).withColumn("votes", votes)
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    probability = fit_label_model(with_votes.select("votes.*")).probability(
        col("votes")
    )
    scored = with_votes.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    is_kept = ~col("base_failed") & (col("quality_probability") >= threshold)
    return join_document_results(docs, scored.withColumn("kept", is_kept))


def vote(good_condition: Column, bad_condition: Column) -> Column:
    """Return a rule's vote, abstaining when neither condition holds."""
    return when(bad_condition, BAD).when(good_condition, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules for prose in any language with space-delimited words."""

    def vote_on_ratio(
        numerator: str,
        denominator: str,
        good_below: float,
        bad_above: float,
        min_count: int = 1,
    ) -> Column:
        ratio = when(col(denominator) >= min_count, safe_divide(numerator, denominator))
        return vote(ratio < good_below, ratio > bad_above)

    mean_word_length = safe_divide("word_chars", "n_words")
    letter_ratio = safe_divide("n_letters", "word_chars")
    short_word_ratio = when(
        col("n_words") >= 30, safe_divide("n_short_words", "n_words")
    )
    return {
        "few_symbols": vote_on_ratio("n_symbols", "n_words", 0.05, 0.3),
        "few_letterless_words": vote_on_ratio(
            "n_letterless_words", "n_words", 0.1, 0.3
        ),
        "few_capital_words": vote_on_ratio("n_capital_words", "n_words", 0.15, 0.5),
        "few_doubled_words": vote_on_ratio("n_doubled_words", "n_words", 0.05, 0.25),
        "few_repeated_runs": vote_on_ratio("n_repeat_words", "n_words", 0.05, 0.2),
        "few_repeated_lines": vote_on_ratio(
            "n_dup_lines", "n_lines", 0.1, 0.3, min_count=4
        ),
        "no_dominant_word": vote_on_ratio(
            "n_top_word", "n_words", 0.15, 0.3, min_count=20
        ),
        "mostly_letters": vote(letter_ratio > 0.85, letter_ratio < 0.7),
        "usual_word_length": vote(
            mean_word_length.between(3.5, 8), ~mean_word_length.between(2.5, 11)
        ),
        "has_function_words": vote(short_word_ratio > 0.12, short_word_ratio < 0.04),
    }


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Estimate the rules' accuracies from a DataFrame with one column of votes per rule."""
    rules = votes.columns
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {len(rules)}")
    combinations = sorted(votes.fillna(ABSTAIN).groupBy(*rules).count().collect())
    vote_table = np.array(combinations, np.int64).reshape(-1, len(rules) + 1)
    voted_good = vote_table[:, :-1] == GOOD
    voted_bad = vote_table[:, :-1] == BAD
    doc_counts = vote_table[:, -1]
    has_vote = voted_good | voted_bad

    good_share = PRIOR_GOOD_SHARE
    expected_good = np.zeros(len(vote_table))
    accuracy_on_good = np.full(len(rules), PRIOR_ACCURACY_ON_GOOD)
    accuracy_on_bad = np.full(len(rules), PRIOR_ACCURACY_ON_BAD)
    for _ in range(MAX_ITERATIONS):
        good_llr, bad_llr = _log_likelihood_ratios(accuracy_on_good, accuracy_on_bad)
        odds = (
            good_share
            / (1 - good_share)
            * np.exp(voted_good @ good_llr + voted_bad @ bad_llr)
        )
        prev_expected_good = expected_good
        expected_good = doc_counts * odds / (1 + odds)
        expected_bad = doc_counts / (1 + odds)
        good_share = _smoothed_rate(
            expected_good.sum(), doc_counts.sum(), PRIOR_GOOD_SHARE
        )
        accuracy_on_good = _smoothed_rate(
            expected_good @ voted_good, expected_good @ has_vote, PRIOR_ACCURACY_ON_GOOD
        )
        accuracy_on_bad = _smoothed_rate(
            expected_bad @ voted_bad, expected_bad @ has_vote, PRIOR_ACCURACY_ON_BAD
        )
        if (
            np.abs(expected_good - prev_expected_good).sum()
            <= TOLERANCE * doc_counts.sum()
        ):
            break
    return LabelModel(
        float(good_share),
        dict(zip(rules, accuracy_on_good.tolist())),
        dict(zip(rules, accuracy_on_bad.tolist())),
    )


def _log_likelihood_ratios(accuracy_on_good, accuracy_on_bad):
    """Return the contributions of a good vote and a bad vote to the log odds that a text is good."""
    return np.log(accuracy_on_good / (1 - accuracy_on_bad)), np.log(
        (1 - accuracy_on_good) / accuracy_on_bad
    )


def _smoothed_rate(successes, trials, prior: float):
    return (successes + prior * PRIOR_DOCUMENTS) / (trials + PRIOR_DOCUMENTS)
