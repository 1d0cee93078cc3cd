"""Review reports: scores by delivery delay and complaint terms. Only reviews scored from 1 to 5 are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    expr,
    posexplode,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import words
from tillhouse.operators.columns import alias_columns
from tillhouse.plans.sales import order_facts
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import TableSource

SCORES = (1, 2, 3, 4, 5)
BAD_SCORES = (1, 2)
MIN_REVIEWS_PER_WORD = 5


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review score distribution by delay relative to the estimated delivery date.

    Shows how late delivery affects scores. Delays are in calendar days, and 'unknown' if either date is null.
    """
    silver = open_silver(spark, data_dir)
    scores = _scored_reviews(silver).groupBy("order_id", "review_score").count()
    delay_days = datediff("delivered_date", "order_estimated_delivery_date")
    band = (
        when(delay_days.isNull(), "unknown")
        .when(delay_days < 0, "early")
        .when(delay_days == 0, "on_the_day")
        .when(delay_days <= 3, "late_1_3")
        .when(delay_days <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    metrics = {
        "review_count": F.sum("count"),
        **{
            f"score_{score}": expr(f"sum(if(review_score = {score}, count, 0))")
            for score in SCORES
        },
        "avg_score": expr("sum(review_score * count) / sum(count)"),
    }
    return (
        scores.join(order_facts(silver), "order_id")
        .groupBy(band.alias("delay_band"))
        .agg(*alias_columns(metrics))
    )


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (bad review rate relative to the baseline) for each word that appears in at least five reviews.

    Words with a high lift tell support teams what customers complain about. A bad review has a score of 1 or 2,
    and words are deduplicated within each review.
    """
    distinct_words = array_distinct(
        words("review_comment_title", "review_comment_message")
    )
    tokens = _scored_reviews(open_silver(spark, data_dir)).select(
        posexplode(distinct_words).alias("place", "word"),
        col("review_score").isin(*BAD_SCORES).alias("bad"),
    )
    # Each non-empty review has exactly one word at position 0, so counting those gives review totals in the same pass.
    counts = {
        "review_count": count("*"),
        "bad_reviews": count_if("bad"),
        "opens": expr("count_if(place = 0)"),
        "opens_bad": expr("count_if(place = 0 AND bad)"),
    }
    word_counts = materialize(tokens.groupBy("word").agg(*alias_columns(counts)))
    baseline_bad_rate = word_counts.agg(
        safe_divide(F.sum("opens_bad"), F.sum("opens"))
    ).scalar()
    lift = safe_divide(col("bad_reviews") / col("review_count"), baseline_bad_rate)
    return word_counts.filter(col("review_count") >= MIN_REVIEWS_PER_WORD).select(
        "word", "review_count", "bad_reviews", lift.alias("lift")
    )


def _scored_reviews(silver: TableSource) -> DataFrame:
    return silver.read("order_reviews").filter(col("review_score").isin(*SCORES))
