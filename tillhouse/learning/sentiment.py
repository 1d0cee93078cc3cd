"""Detect negative reviews from text alone, using naive Bayes on the words in the title and message."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.text import words
from tillhouse.learning import TRAINING_END
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

# Additive smoothing: each word gets this many pseudo-reviews at the base rate, so rare words carry little weight.
PRIOR_REVIEWS = 20

# Log odds are stored as integer millionths, so identical texts sum to exactly the same score.
LOG_ODDS_SCALE = 1_000_000


def review_text_sentiment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return bad_probability and the actual is_bad label for each commented review since the training cutoff.

    Used to route comments to support regardless of their review score. is_bad is null for a neutral or missing score.
    """
    reviews = (
        open_silver(spark, data_dir)
        .read("order_reviews")
        .dropna(subset=["review_id", "review_creation_date"])
    )
    score = col("review_score")
    commented = reviews.filter(col("review_comment_message").rlike(r"\p{L}")).select(
        "review_id",
        "review_comment_title",
        "review_comment_message",
        when(score.isin(1, 2), 1).when(score.isin(4, 5), 0).alias("is_bad"),
        (col("review_creation_date") < TRAINING_END).alias("is_past"),
    )
    commented = materialize(commented)
    model = Lake(spark, lake_dir).models.table("review_sentiment")
    train_sentiment(commented.filter("is_past AND is_bad IS NOT NULL"), model)
    return predict_sentiment(
        commented.filter("NOT is_past"), model, ["review_id", "is_bad"]
    )


def train_sentiment(reviews: DataFrame, model: Table) -> None:
    """Overwrite the model table with each word's log odds of is_bad, relative to the prior log odds."""
    review_count, bad_count = reviews.agg(
        count("*"), count_if(col("is_bad") == 1)
    ).first()
    bad_rate = (bad_count + 1) / (review_count + 2)
    prior_log_odds = math.log(bad_rate / (1 - bad_rate))
    smoothed_bad_count = F.sum("is_bad") + PRIOR_REVIEWS * bad_rate
    log_odds = log(
        smoothed_bad_count / (count("*") + PRIOR_REVIEWS - smoothed_bad_count)
    )
    evidence = (
        F.round((log_odds - prior_log_odds) * LOG_ODDS_SCALE)
        .cast("bigint")
        .alias("evidence")
    )
    vocabulary = (
        _explode_words(reviews).filter("word IS NOT NULL").groupBy("word").agg(evidence)
    )
    model.replace(vocabulary, marks={"usual_odds": prior_log_odds})


def predict_sentiment(
    reviews: DataFrame, model: Table, key_columns: list[str]
) -> DataFrame:
    """Predict bad_probability for each review, identified by `key_columns`. Out-of-vocabulary words are ignored."""
    snapshot = model.snapshot()
    weighted_words = skew_aware_join(
        _explode_words(reviews).select(*key_columns, "word"),
        model.read(snapshot.number),
        "word",
    )
    # Words are highly correlated. Without square-root scaling, every long text would saturate at probability 0 or 1.
    evidence = try_divide(F.sum("evidence") / LOG_ODDS_SCALE, sqrt(count("evidence")))
    log_odds = zeroifnull(evidence) + snapshot.marks["usual_odds"]
    return weighted_words.groupBy(*key_columns).agg(
        (1 / (1 + exp(-log_odds))).alias("bad_probability")
    )


def _explode_words(reviews: DataFrame) -> DataFrame:
    distinct_words = array_distinct(
        words("review_comment_title", "review_comment_message")
    )
    return reviews.withColumn("word", explode_outer(distinct_words))
