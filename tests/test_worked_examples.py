"""Tests with hand-computed results for business rules that are easy to get wrong."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockwright import Tables
from stockwright.functions.periods import sunday_week
from stockwright.operators import (
    customers,
    fulfilment,
    orders,
    production,
    reviews,
    sales,
)
from tests.support.compare import assert_rows


def test_weeks_start_on_sunday_and_reset_each_year(spark):
    expected, day, week = [], date(1995, 1, 1), 0
    while day.year < 2031:
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected.append((day, week))
        day += timedelta(days=1)
    assert (date(2000, 12, 31), 54) in expected
    assert_rows(
        spark.createDataFrame(expected, "day date, week int").withColumn(
            "week", sunday_week("day")
        ),
        expected,
    )


def test_line_with_null_discount_counts_in_units_but_not_in_revenue(spark, export):
    source = export(
        products=[{}],
        customer_orders=[{}, {}],
        order_details=[{"quantity": 4, "discount": None}],
    )
    assert_rows(sales.monthly_sales(spark, source), [(2025, 5, "Stool", 4, None)])
    assert_rows(orders.order_value(spark, source), [(1, 0.0), (2, 0.0)])
    assert_rows(fulfilment.order_shippability(spark, source), [(1, False), (2, True)])


def test_category_revenue_counts_full_order_value_for_each_line(spark, export):
    source = export(
        categories=[{"category_name": "Beds"}, {"category_name": "Desks"}],
        products=[{"category_id": 1}, {"category_id": 1}, {"category_id": 2}],
        customer_orders=[{}],
        order_details=[
            {"product_id": n, "unit_price": 100.0 * n, "discount": 50}
            for n in (1, 2, 3, 4)
        ],
    )
    expected = [
        ("Beds", 2025, 20, 2, 1000.0, 150.0),
        ("Desks", 2025, 20, 1, 500.0, 150.0),
    ]
    assert_rows(sales.weekly_category_sales(spark, source), expected)


def test_ratings_round_half_up(spark, export):
    ratings = [(1, 4)] * 7 + [(1, 5)] + [(2, 4)] * 197 + [(2, 5)] * 3
    source = export(
        products=[{}] * 3,
        reviews=[{"product_id": key, "rating": rating} for key, rating in ratings],
    )
    expected = [(1, Decimal("4.13")), (2, Decimal("4.02")), (3, Decimal("0.00"))]
    assert_rows(reviews.product_average_rating(spark, source), expected)


def test_days_since_last_order_and_lapsed_customer_threshold(spark, export):
    last_order_dates = [date(2026, 1, 1), date(2025, 10, 2), date(2025, 10, 1)]
    source = export(
        customers=[{}] * 4,
        customer_orders=[
            {"customer_id": n, "order_date": day}
            for n, day in enumerate(last_order_dates, 1)
        ],
    )
    assert_rows(
        customers.days_since_last_order(spark, source),
        [(1, -1), (2, 90), (3, 91), (4, None)],
    )
    assert_rows(customers.lapsed_customers(spark, source).select("customer_id"), [(3,)])


def test_production_schedules_and_backlog(spark, export):
    production_orders = [(1, 15), (1, 1), (2, 1), (6, 8)]
    source = export(
        products=[{"production_time_hours": 22}],
        company_orders=[
            {"order_date": date(2025, 8, day), "quantity": units}
            for day, units in production_orders
        ],
    )
    assert production.production_schedule(
        spark, source
    ).first().estimated_completion == datetime(2025, 8, 14, 18)
    assert_rows(
        production.capacity_schedule(spark, source).drop("order_date"),
        [(1, 330, 0, 3), (2, 22, 330, 3), (3, 22, 192, 2), (4, 176, 0, 2)],
    )
    assert_rows(
        production.production_backlog(spark, source).select(
            F.day("work_date"), "backlog_hours"
        ),
        [(1, 192), (2, 54), (3, 0), (4, 0), (5, 0), (6, 16)],
    )


@pytest.mark.parametrize(
    ("report", "columns", "newest_first"),
    [
        (orders.purchase_history, ["order_date"], True),
        (production.production_schedule, ["order_date"], False),
        (production.production_cost_by_category, ["order_year", "order_month"], True),
    ],
)
def test_reports_are_sorted(spark, sample, many_blocks, report, columns, newest_first):
    sort_keys = [
        [row[name] for name in columns] for row in report(spark, sample).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=newest_first)


def test_jobs_accept_in_memory_dataframes(spark):
    tables = Tables.of(
        products=spark.createDataFrame([(1,), (2,)], "id int"),
        company_orders=spark.createDataFrame(
            [(1, 15), (1, 47)], "product_id bigint, quantity int"
        ),
    )
    assert_rows(production.pending_production(spark, tables), [(1, 62), (2, 0)])
