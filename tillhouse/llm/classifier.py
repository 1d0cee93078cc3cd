"""Quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only the normal
equations, which are accumulated per partition. Their size is independent of the number of examples, and all
examples are used. Isotonic regression then maps the ridge scores to probabilities. It is fitted on out-of-fold
scores, whose weights require no extra pass over the data.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    lit,
    log1p,
    pmod,
    sqrt,
    stddev_pop,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.documents import join_document_results
from tillhouse.llm.statistics import safe_divide, text_counts
from tillhouse.llm.words import lists_by_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

NUM_FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.03
NUM_FOLDS = 4
ACCEPT_THRESHOLD = 0.3

# For calibration, ridge scores are clipped to [-1, 2] and binned in steps of 1 / SCORE_BINS.
SCORE_BINS = 1000
# Caps the number of tasks, since each one emits a full set of normal equations.
MAX_PARTITIONS = 1024


@dataclasses.dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of the statistics whose dot products approximate a Gaussian kernel, plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            (values - self.centre) @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` for the `features`, and the calibration curve through (`knots`, `probabilities`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, rounded so it is independent of floating-point summation order."""

        def predict_proba(values):
            return pa.array(
                np.interp(
                    self.features.of(values) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return F.round(arrow_udf(predict_proba, "double")(statistics), 6)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = ACCEPT_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Train on `labels` (doc_id, quality 0 or 1), then add `score` in [0, 1] and `predicted` to all `docs`.

    The score depends only on the text; null and empty texts are scored as having no words. Labels with any other
    quality or no matching document are ignored, and multiple labels for a document are averaged. With no labels
    every score is 0.5; with only one class, every score equals that class's label.
    """
    doc_stats = materialize(compute_text_statistics(docs))
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    model = fit_quality_model(
        skew_aware_join(
            doc_stats.select("key.doc_id", "statistics"),
            valid_labels,
            "doc_id",
            "inner",
        ),
        seed,
    )
    scored = doc_stats.select("key", model.score(col("statistics")).alias("score"))
    return join_document_results(
        docs, scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and the `statistics` array used as model input."""
    return text_counts(docs).select(
        "key", array(*_statistic_columns()).alias("statistics")
    )


def fit_quality_model(
    examples: DataFrame,
    seed: int = 0,
    num_features: int = NUM_FOURIER_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
) -> QualityModel:
    """Fit a model on rows with `statistics` and a `label` in [0, 1]."""
    # Duplicate texts hash to the same fold, which prevents leakage from training into calibration.
    fold = pmod(xxhash64("statistics"), lit(NUM_FOLDS)).alias("fold")
    examples = materialize(
        examples.select("statistics", col("label").cast("double"), fold)
    )
    features = _sample_fourier_features(examples, num_features, seed)

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge_penalty * np.eye(len(equations)), equations[:, -1]
        )

    equations_by_fold = _compute_normal_equations(examples, features)
    total = equations_by_fold.sum(axis=0)
    out_of_fold_weights = np.stack(
        [solve(total - held_out) for held_out in equations_by_fold]
    )
    return QualityModel(
        features,
        solve(total),
        *_fit_calibration(examples, features, out_of_fold_weights),
    )


def isotonic_fit(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins of ascending `scores`. Return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, positives / counts


def _statistic_columns() -> list[Column]:
    sizes = [
        col("n_words"),
        safe_divide("n_words", "n_lines"),
        safe_divide("word_chars", "n_words"),
    ]
    word_metrics = (
        "distinct_words",
        "top_word",
        "short_words",
        "letterless_words",
        "capital_words",
        "doubled_words",
    )
    ratios = [
        *(
            safe_divide(f"n_{name}", "n_words")
            for name in (*word_metrics, "repeat_words")
        ),
        *(
            safe_divide(f"n_{name}", "word_chars")
            for name in ("letters", "digits", "symbols", "stops")
        ),
        safe_divide("n_dup_lines", "n_lines"),
    ]
    return [*map(log1p, sizes), *map(sqrt, ratios)]


def _sample_fourier_features(
    examples: DataFrame, num_features: int, seed: int
) -> FourierFeatures:
    """Sample features whose kernel bandwidth is the typical distance of a standardised example from the mean."""
    values = [col("statistics")[index] for index in range(len(_statistic_columns()))]
    moments = examples.agg(
        *(
            array(*(zeroifnull(agg_fn(value)) for value in values))
            for agg_fn in (avg, stddev_pop)
        )
    )
    mean, stddev = map(np.array, moments.first())
    # Floor the standard deviation so a near-constant statistic cannot put other texts infinitely far from the examples.
    bandwidths = np.maximum(stddev, 0.05) * np.sqrt(len(values))
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(values), num_features)) / bandwidths[:, None]
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * np.pi, num_features))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [X^T X | X^T y] for each fold, with features X and labels y."""
    num_weights = len(features.phases) + 1
    shape = (NUM_FOLDS, num_weights, num_weights + 1)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        terms = lists_by_text(
            sums.ravel(), np.full(NUM_FOLDS * num_weights, num_weights + 1)
        )
        yield pa.record_batch(
            {"equation": np.arange(NUM_FOLDS * num_weights), "terms": terms}
        )

    partial_sums = examples.coalesce(MAX_PARTITIONS).mapInArrow(
        accumulate_partition, "equation long, terms array<double>"
    )
    total = aggregate(
        collect_list("terms"),
        array_repeat(lit(0.0), num_weights + 1),
        lambda sums, terms: zip_with(sums, terms, lambda acc, term: acc + term),
    )
    equations = np.zeros((NUM_FOLDS * num_weights, num_weights + 1))
    for index, terms in partial_sums.groupBy("equation").agg(total).collect():
        equations[index] = terms
    return equations.reshape(shape)


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    def compute_score_bin(statistics, fold):
        scores = (features.of(statistics) * out_of_fold_weights[fold.to_numpy()]).sum(
            axis=1
        )
        return pa.array(np.rint(np.clip(scores, -1, 2) * SCORE_BINS).astype(np.int64))

    score_bin = arrow_udf(compute_score_bin, "long")("statistics", "fold")
    bins = (
        examples.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    if not bins:
        return np.zeros(1), np.full(1, 0.5)
    bin_indices, positives, counts = np.array(sorted(bins), float).T
    return isotonic_fit(bin_indices / SCORE_BINS, positives, counts)
