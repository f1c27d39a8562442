"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math

from stockwright.operators import estimates
from tests.support.compare import connect_duckdb


def test_approx_monthly_buyers_within_error_bound(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT category_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y')]) AS period
              FROM order_details JOIN customer_orders o ON o.id = order_id JOIN products p ON p.id = product_id
              WHERE category_id IN (SELECT id FROM categories))
        GROUP BY ALL
    """)
    actual = sorted(estimates.approx_monthly_buyers(spark, source).collect())
    for row, (*exact_fields, exact_buyers) in zip(
        actual, sorted(exact.fetchall()), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert abs(row.buyers - exact_buyers) <= max(2, 0.05 * exact_buyers)


def test_approx_order_value_quantiles_within_error_bound(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT year(order_date), month(order_date), list(value ORDER BY value)
        FROM (SELECT order_date, coalesce(sum(quantity * unit_price * (1 - discount / 100)), 0) AS value
              FROM customer_orders o LEFT JOIN order_details ON order_id = o.id GROUP BY o.id, order_date)
        GROUP BY ALL
    """)
    actual = sorted(estimates.approx_order_value_quantiles(spark, source).collect())
    for row, (year, month, values) in zip(
        actual, sorted(exact.fetchall()), strict=True
    ):
        assert row[:3] == (year, month, len(values))
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            lower_bound = values[
                max(math.floor((quantile - 0.005) * len(values)), 1) - 1
            ]
            upper_bound = values[math.ceil((quantile + 0.005) * len(values)) - 1]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_approx_best_sellers_within_error_bound(spark, source):
    query = "SELECT product_id, sum(quantity) FROM order_details WHERE quantity > 0 GROUP BY ALL"
    exact_units = dict(connect_duckdb(source).sql(query).fetchall())
    total = sum(exact_units.values())
    actual = estimates.approx_best_sellers(spark, source).collect()
    assert {key for key, units in exact_units.items() if units >= 0.005 * total} <= {
        row.product_id for row in actual
    }
    for row in actual:
        assert row.total_units == total
        assert exact_units[row.product_id] >= 0.004 * total
        assert abs(row.estimated_units - exact_units[row.product_id]) <= 0.001 * total
