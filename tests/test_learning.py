"""Tests that the models beat simple baselines on held-out data and produce valid output for edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from tests.bulk import synthetic_id
from tests.market import generate_edge_case_dataset
from tests.support import (
    collect_records,
    collect_sorted_rows,
    measure_shuffle_bytes,
    run_reference_query,
    write_exports,
)
from tillhouse import Lake
from tillhouse.learning import (
    churn,
    delivery,
    demand,
    recommendations,
    segments,
    sentiment,
)
from tillhouse.plans.silver import open_silver

TRAINING_END = datetime(2023, 7, 1)


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def compute_roc_auc(predictions_df, label_col, score_col):
    pdf = predictions_df.toArrow().to_pandas().dropna(subset=label_col)
    positives = pdf[label_col].sum()
    ranks = pdf[score_col].rank()
    return (
        (ranks[pdf[label_col] == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(pdf) - positives)
    )


def get_purchases_by_customer(data_dir):
    """Return the products each customer purchased before and after the training cutoff."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    lines = run_reference_query(data_dir, "sold_lines").select(
        ["customer_id", "product_id", "purchased"]
    )
    for customer, product, purchased_at in collect_sorted_rows(lines):
        if None not in (customer, product, purchased_at):
            (train if purchased_at < TRAINING_END else holdout)[customer].add(product)
    return dict(train), holdout


def collect_recommendations(spark, data_dir):
    recs = defaultdict(list)
    for customer, position, product in collect_sorted_rows(
        recommendations.product_recommendations(spark, data_dir)
    ):
        recs[customer].append(product)
        assert position == len(recs[customer])
    return recs


def test_late_orders_get_higher_risk_scores(spark, large_dir):
    assert (
        compute_roc_auc(
            delivery.late_delivery_risk(spark, large_dir), "was_late", "risk"
        )
        > 0.8
    )


def test_delivery_estimates_beat_median_baseline(spark, large_dir):
    times = collect_sorted_rows(
        run_reference_query(large_dir, "silver_orders"),
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    )
    train_durations = [
        (end.date() - start.date()).days
        for start, end in times
        if start and end and max(start, end) < TRAINING_END
    ]
    predictions = (
        delivery.delivery_days_estimate(spark, large_dir).toArrow().to_pandas().dropna()
    )
    baseline_mae = (predictions.actual_days - np.median(train_durations)).abs().mean()
    assert (
        predictions.predicted_days - predictions.actual_days
    ).abs().mean() < 0.82 * baseline_mae


def test_delivery_predictions_cover_every_order_without_target_leakage(
    spark, lake, odd_dir, tmp_path
):
    risks = collect_sorted_rows(
        delivery.late_delivery_risk(spark, odd_dir, lake.root), "order_id", "risk"
    )
    timestamp_cols = ("order_purchase_timestamp", "order_estimated_delivery_date")
    orders = collect_sorted_rows(
        run_reference_query(odd_dir, "silver_orders"), "order_id", *timestamp_cols
    )
    assert [row[0] for row in risks] == [
        order[0] for order in orders if None not in order and order[1] >= TRAINING_END
    ]
    assert all(0 <= risk <= 1 for _, risk in risks)

    dataset = generate_edge_case_dataset()
    null_outcomes = dict.fromkeys(
        [
            "order_status",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ]
    )
    dataset["orders"] = [order | null_outcomes for order in dataset["orders"]]
    shipments_df = delivery.build_shipments(
        open_silver(spark, write_exports(tmp_path, **dataset))
    )
    model = Lake(spark, lake.root).models.table("late_delivery_risk")
    risks_without_outcomes = dict(
        collect_sorted_rows(
            delivery.predict_delivery(shipments_df, delivery.LATENESS, model),
            "order_id",
            "prediction",
        )
    )
    assert all(
        risks_without_outcomes[order_id] == pytest.approx(risk)
        for order_id, risk in risks
    )


def test_delivery_estimates_without_training_data(spark, tmp_path):
    data_dir = write_exports(
        tmp_path, orders=[{"order_id": "a", "order_purchase_timestamp": "2023-08-01"}]
    )
    [(_, actual, predicted)] = collect_sorted_rows(
        delivery.delivery_days_estimate(spark, data_dir)
    )
    assert actual is None and 0 <= predicted < math.inf


def test_delivery_estimates_are_not_capped_below_training_durations(spark, tmp_path):
    def make_order(number, day):
        times = {
            "order_purchase_timestamp": day,
            "order_estimated_delivery_date": day + timedelta(210),
        }
        times["order_delivered_customer_date"] = day + timedelta(200)
        return {"order_id": str(number)} | {
            name: str(time) for name, time in times.items()
        }

    orders = [make_order(i, date(2022, 1, 1)) for i in range(50)] + [
        make_order(50, date(2023, 8, 1))
    ]
    [(_, actual, predicted)] = collect_sorted_rows(
        delivery.delivery_days_estimate(spark, write_exports(tmp_path, orders=orders))
    )
    assert actual == 200 and predicted == pytest.approx(200, rel=0.05)


def test_bad_reviews_get_higher_probabilities(spark, large_dir):
    assert (
        compute_roc_auc(
            sentiment.review_text_sentiment(spark, large_dir),
            "is_bad",
            "bad_probability",
        )
        > 0.87
    )


def test_sentiment_uses_full_text_and_is_case_insensitive(spark, tmp_path):
    # The review comments are synthetic.
    train = [("2023-01-01", "1", "ruim"), ("2023-01-01", "5", "bom")] * 10
    texts = ("Ruim!", "RUIM", "bom", "novo", "novo " * 9000 + "ruim", "123", None)
    holdout = [("2023-08-01", "3", text) for text in texts]
    reviews = [
        {
            "review_id": f"{i:02d}",
            "review_creation_date": day,
            "review_score": score,
            "review_comment_message": text,
        }
        for i, (day, score, text) in enumerate(train + holdout)
    ]
    predictions = collect_sorted_rows(
        sentiment.review_text_sentiment(
            spark, write_exports(tmp_path, order_reviews=reviews)
        )
    )
    bad, bad_uppercase, good, unseen, bad_suffix = (row[2] for row in predictions)
    assert bad == bad_uppercase == bad_suffix > unseen == 0.5 > good > 0


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    (train, holdout), recs = get_purchases_by_customer(
        large_dir
    ), collect_recommendations(spark, large_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = [product for product, _ in buyer_counts.most_common(1000)]
    hits = sum(bool(holdout[customer] & set(recs[customer])) for customer in train)
    baseline_hits = sum(
        bool(
            holdout[customer]
            & set([product for product in popular if product not in owned][:10])
        )
        for customer, owned in train.items()
    )
    assert hits > 2 * baseline_hits


def test_recommends_ten_unpurchased_products_or_all_remaining(spark, odd_dir):
    (train, _), recs = get_purchases_by_customer(odd_dir), collect_recommendations(
        spark, odd_dir
    )
    catalogue = set().union(*train.values())
    assert recs.keys() <= train.keys() and any(
        len(catalogue - owned) < 10 for owned in train.values()
    )
    for customer, owned in train.items():
        assert (
            len(set(recs[customer]) & catalogue - owned)
            == len(recs[customer])
            == min(10, len(catalogue - owned))
        )


def test_recommendations_match_brute_force_pair_counting(spark):
    rng = random.Random(1)
    baskets = [rng.sample(range(60), rng.choice((1, 2, 3, 25))) for _ in range(60)]
    baskets += [[7, *range(100, 130)]] * 3 + [
        [7],
        [8, 130, 131],
        [8, 9, 130, 131],
        [9, 130, 131],
    ]
    order_counts = Counter(product for basket in baskets for product in basket)
    confidence_ppm = Counter()
    for (a, b), support in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        confidence = support / (order_counts[a] + recommendations.PRIOR_ORDERS)
        if (
            support >= recommendations.LEAST_SUPPORT
            and confidence >= recommendations.LEAST_CONFIDENCE
        ):
            confidence_ppm[a, b] = round(confidence * 10**6)
    expected = []
    for customer, owned in enumerate(baskets):
        ranked = sorted(
            order_counts.keys() - owned,
            key=lambda b: (
                -sum(confidence_ppm[a, b] for a in owned),
                -order_counts[b],
                b,
            ),
        )
        expected += [
            (customer, position, product)
            for position, product in enumerate(ranked[:10], 1)
        ]

    purchases = [
        (i, i, product) for i, basket in enumerate(baskets) for product in basket
    ]
    lines_df = spark.createDataFrame(
        purchases, "customer_id int, order_id int, product_id int"
    )
    assert sorted(map(tuple, recommendations.recommend(lines_df).collect())) == expected


def test_churn_risk_ranks_customers_and_beats_constant_baseline(spark, large_dir):
    risks_df = churn.customer_churn_risk(spark, large_dir)
    predictions = risks_df.toArrow().to_pandas()
    assert compute_roc_auc(risks_df, "churned", "risk") > 0.72
    assert (
        (predictions.risk - predictions.churned) ** 2
    ).mean() < 0.9 * predictions.churned.var(ddof=0)


def test_orders_after_cutoff_affect_churn_label_but_not_risk(spark, tmp_path):
    next_purchases = {
        "left": "2024-01-01",
        "quiet": None,
        "stayed": "2023-07-01",
        None: "2023-01-01",
    }
    purchases = [
        (customer, day)
        for customer, next_date in next_purchases.items()
        for day in ("2022-05-01", "2023-06-30", next_date)
    ]
    orders = [
        {
            "order_id": str(row),
            "customer_id": row[0],
            "order_purchase_timestamp": row[1],
        }
        for row in purchases
    ]
    predictions = collect_sorted_rows(
        churn.customer_churn_risk(spark, write_exports(tmp_path, orders=orders))
    )
    assert [row[:3] for row in predictions] == [
        ("left", 2, 1),
        ("quiet", 2, 1),
        ("stayed", 2, 0),
    ]
    assert len({risk for *_, risk in predictions}) == 1


def test_segmentation_has_low_inertia_and_assigns_new_customers(spark, lake, large_dir):
    customers = (
        segments.customer_segments(spark, large_dir, lake.root).toArrow().to_pandas()
    )
    features = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(customers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(customers.segment) == set(range(5))
        and inertia < 0.36 * (features**2).to_numpy().sum()
    )

    medians = (
        customers.groupby("segment")[list(segments.RFM_COLUMNS)]
        .median()
        .reset_index(names="own_segment")
    )
    model = Lake(spark, lake.root).models.table("customer_segments")
    predictions_df = segments.predict_segments(spark.createDataFrame(medians), model)
    assert collect_sorted_rows(predictions_df, "own_segment", "segment") == [
        (i, i) for i in range(5)
    ]


def test_identical_customers_share_one_segment(spark, tmp_path):
    orders = [
        {"order_id": key, "customer_id": key, "order_purchase_timestamp": "2023-01-01"}
        for key in "abc"
    ]
    data_dir = write_exports(
        tmp_path, orders=orders, order_items=[{"order_id": key} for key in "abc"]
    )
    assert (
        collect_sorted_rows(segments.customer_segments(spark, data_dir), "segment")
        == [(0,)] * 3
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    lines = collect_sorted_rows(
        run_reference_query(large_dir, "categorised_lines").select(
            ["category", "purchased"]
        )
    )
    units = Counter(
        (category, purchased_at.date())
        for category, purchased_at in lines
        if purchased_at
    )
    predictions = collect_sorted_rows(demand.category_demand_forecast(spark, large_dir))
    assert len(predictions) == 28 * len(
        {category for category, day in units if day < demand.FORECAST_START}
    )
    assert all(
        actual == units[category, day] and forecast >= 0
        for category, day, actual, forecast in predictions
    )
    error = math.hypot(*(actual - forecast for *_, actual, forecast in predictions))
    baseline_errors = (
        units[category, date(2023, 9, 24 + (day.day - 1) % 7)] - actual
        for category, day, actual, _ in predictions
    )
    assert error < 0.9 * math.hypot(*baseline_errors)


def test_forecast_extrapolates_trend_and_weekly_seasonality_and_ignores_future_data(
    spark,
):
    def compute_units(day):
        return (100 + day // 7) * (3 if day % 7 == 2 else 1)

    start = demand.FORECAST_START
    daily_sales = [
        ("lamps", start + timedelta(day), compute_units(day)) for day in range(-70, 0)
    ]
    daily_sales += [
        ("lamps", start, 10**6),
        ("new", start, 5),
        ("forgotten", date(2001, 1, 1), 5),
    ]
    forecast_df = demand.forecast_units(
        spark.createDataFrame(daily_sales, ["category", "purchase_date", "units"]),
        start,
        14,
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [0] * 14 + [compute_units(day) for day in range(14)]
    )


def test_forecast_uses_full_sales_history(spark):
    start = demand.FORECAST_START
    daily_sales = [
        ("lamps", start - timedelta(7), 10),
        ("sledges", start - timedelta(7 * 53), 1000),
    ]
    forecast_df = demand.forecast_units(
        spark.createDataFrame(daily_sales, ["category", "purchase_date", "units"]),
        start,
        14,
    )
    lamps, sledges = (
        units for _, day, units in collect_sorted_rows(forecast_df) if day == start
    )
    assert sledges / lamps == pytest.approx(100 * demand.WEEKLY_DECAY**52)


def test_candidate_shuffles_exclude_customer_id(spark):
    """Each customer has one synthetic purchase, 100 candidates and an ID too long for shuffle compression to hide."""
    customer_ids = [
        "".join(synthetic_id(i, part) for part in range(3000)) + "!" for i in range(3)
    ]
    purchases = [
        (customer_id, f"o{i}", "p0") for i, customer_id in enumerate(customer_ids)
    ]
    purchases += [("other", f"other {i}", f"p{i}") for i in range(101)]
    lines_df = spark.createDataFrame(
        purchases, "customer_id string, order_id string, product_id string"
    )

    def run_recommender():
        rec_counts = Counter(
            row["customer_id"]
            for row in collect_records(recommendations.recommend(lines_df, 100))
        )
        assert rec_counts == dict.fromkeys(customer_ids, 100)

    assert (
        0
        < measure_shuffle_bytes(spark, run_recommender)
        < 20 * sum(map(len, customer_ids))
    )
