"""Tests that the models beat their baselines on held-out data without leaking it into training."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright import open_tables
from stockwright.learning import recommendations
from stockwright.learning.demand import forecast_product_demand
from stockwright.learning.ratings import predict_review_ratings
from stockwright.learning.segments import segment_customers
from tests.support.compare import assert_rows, connect_duckdb
from tests.support.tables import read_rows


def test_forecast_beats_naive_baseline(spark, large):
    forecast = forecast_product_demand(spark, large).toPandas()
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < 0.9 * errors.baseline_units


def test_forecast_covers_every_product_without_data_leakage(spark, source):
    forecast_df = forecast_product_demand(spark, source)
    expected = connect_duckdb(source).sql("""
        SELECT p.id, coalesce(sum(quantity) FILTER (strftime(order_date, '%Y-%m') = '2025-11'), 0) * 31 / 30,
               coalesce(sum(quantity) FILTER (strftime(order_date, '%Y-%m') = '2025-12'), 0)
        FROM products p LEFT JOIN order_details ON product_id = p.id LEFT JOIN customer_orders o ON o.id = order_id
        GROUP BY p.id
    """)
    assert_rows(forecast_df.drop("forecast_units"), expected.fetchall())
    assert all(0 <= row.forecast_units < float("inf") for row in forecast_df.collect())

    tables = open_tables(spark, source)
    train_tables = tables.replacing(
        customer_orders=tables["customer_orders"].where(
            F.col("order_date") < date(2025, 12, 1)
        )
    )
    assert {
        row[:2] for row in forecast_product_demand(spark, train_tables).collect()
    } == {row[:2] for row in forecast_df.collect()}


def test_predicted_ratings_beat_product_mean_baseline(spark, sample):
    train = open_tables(spark, sample)["reviews"].where("id % 5 != 0").toPandas()
    predictions = predict_review_ratings(spark, sample).toPandas()
    baseline = predictions.product_id.map(
        train.groupby("product_id").rating.mean()
    ).fillna(train.rating.mean())
    assert ((predictions.rating - predictions.predicted_rating) ** 2).mean() < (
        (predictions.rating - baseline) ** 2
    ).mean()


def test_held_out_ratings_do_not_affect_predictions(spark, source):
    tables = open_tables(spark, source)
    modified_df = tables["reviews"].withColumn(
        "rating", F.expr("if(id % 5 = 0, 1, rating)")
    )
    predictions = predict_review_ratings(spark, source).drop("rating").collect()
    assert_rows(
        predict_review_ratings(spark, tables.replacing(reviews=modified_df)).drop(
            "rating"
        ),
        predictions,
    )
    held_out_ids = [
        row["id"] for row in read_rows(source, "reviews") if row["id"] % 5 == 0
    ]
    assert sorted(row.review_id for row in predictions) == sorted(held_out_ids)
    assert all(1 <= row.predicted_rating <= 5 for row in predictions)


def split_purchases_at_cutoff(source: str) -> tuple[dict, dict]:
    """Return each customer's purchased products, split into before and on or after the cutoff date."""
    before, after = defaultdict(set), defaultdict(set)
    purchases = connect_duckdb(source).sql("""
        SELECT customer_id, product_id, order_date FROM order_details JOIN customer_orders o ON o.id = order_id
        WHERE customer_id IN (SELECT id FROM customers) AND product_id IN (SELECT id FROM products)
    """)
    for customer, product, order_date in purchases.fetchall():
        (before if order_date < date(2025, 10, 1) else after)[customer].add(product)
    return before, after


def test_recommendations_match_brute_force_scoring(
    spark, source, many_blocks, monkeypatch
):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 7)
    category_by_product = {
        row["id"]: row["category_id"] for row in read_rows(source, "products")
    }
    train_purchases, _ = split_purchases_at_cutoff(source)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_totals = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    expected = []
    for customer, products in train_purchases.items():
        category_counts = Counter(category_by_product[product] for product in products)
        affinity = defaultdict(
            float,
            {
                key: count / category_totals[key]
                for key, count in category_counts.items()
            },
        )
        prior = recommendations.SMOOTHING / buyer_counts.total()
        scored = sorted(
            (-buyer_counts[p] * (affinity[category_by_product[p]] + prior), p)
            for p in category_by_product.keys() - products
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(scored[:10], 1)
        ]
    assert_rows(recommendations.recommend_products(spark, source), expected)


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_purchases, test_purchases = split_purchases_at_cutoff(sample)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            test_purchases[c]
            & set([p for p in popular if p not in train_purchases[c]][:10])
        )
        for c in train_purchases
    )
    recommended = recommendations.recommend_products(spark, sample).collect()
    assert (
        sum(row.product_id in test_purchases[row.customer_id] for row in recommended)
        > baseline_hits
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_folder, size):
    result = segment_customers(spark, str(data_folder / size)).toPandas()
    features = np.column_stack(
        [
            result.recency_days,
            np.log1p(result.order_count),
            np.log1p(result.total_spent.clip(0)),
        ]
    )
    features, labels = (features - features.mean(0)) / features.std(
        0
    ), result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == n].mean(0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_segments_include_rfm_features_for_every_customer_with_orders(spark, source):
    expected = connect_duckdb(source).sql("""
        SELECT customer_id, DATE '2025-12-31' - max(order_date), count(DISTINCT o.id),
               coalesce(sum(quantity * unit_price * (1 - discount / 100)), 0)
        FROM customer_orders o LEFT JOIN order_details ON order_id = o.id
        WHERE customer_id IN (SELECT id FROM customers) GROUP BY customer_id
    """)
    assert_rows(segment_customers(spark, source).drop("segment"), expected.fetchall())


def test_identical_customers_share_one_segment(spark, export):
    source = export(
        customers=[{}] * 3, customer_orders=[{"customer_id": n} for n in (1, 2, 3)]
    )
    assert [row.segment for row in segment_customers(spark, source).collect()] == [
        0,
        0,
        0,
    ]
