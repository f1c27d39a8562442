"""Units and revenue by period, product and category.

Order lines are pre-aggregated by product or order, so a best seller or a very large order
contributes only a few rows to downstream joins and does not skew them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.money import MoneyArithmetic, get_money_arithmetic
from stockwright.functions.periods import (
    month_label,
    quarter_label,
    sunday_week,
    year_label,
)
from stockwright.plans.ordered import top_per_group
from stockwright.registry import job
from stockwright.sources.filters import job_with_filters
from stockwright.sources.tables import Source, Tables, open_tables

_PERIODS = {
    "sales_year": F.year,
    "sales_quarter": F.quarter,
    "sales_month": F.month,
    "sales_week": sunday_week,
}


def period_columns(*names: str) -> list[Column]:
    """Return period columns derived from `order_date`, such as `sales_year` and `sales_month`."""
    return [_PERIODS[name]("order_date").alias(name) for name in names]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def sales_aggregates(money: MoneyArithmetic = MoneyArithmetic()) -> list[Column]:
    """Return the `total_quantity` and `total_revenue` aggregates over order lines."""
    return [
        F.sum("quantity").alias("total_quantity"),
        money.total(money.line()).alias("total_revenue"),
    ]


def _rollup_aggregates(money: MoneyArithmetic) -> list[Column]:
    """Return aggregates that roll `sales_aggregates` results up to a coarser grain."""
    return [
        *sums("total_quantity"),
        money.total(F.col("total_revenue")).alias("total_revenue"),
    ]


def get_lines_with_order_date(tables: Tables) -> DataFrame:
    """Inner join order lines to their orders, adding `order_date` and `customer_id`."""
    lines = tables.keyed(
        "order_details", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    return lines.join(
        tables.keyed("customer_orders", "order_date", "customer_id"), "order_id"
    )


def aggregate_units_sold(tables: Tables) -> DataFrame:
    """Return `total_sold` for each product id in the order lines."""
    return (
        tables["order_details"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_sold"))
    )


def join_category_name(products: DataFrame, tables: Tables) -> DataFrame:
    """Add `category_name` to products, dropping those with no matching category."""
    return products.join(tables.keyed("categories", "category_name"), "category_id")


def get_product_categories(tables: Tables) -> DataFrame:
    """Return `product_id`, `product_name`, `category_id` and `category_name` for products in a known category."""
    return join_category_name(
        tables.keyed("products", "product_name", "category_id"), tables
    )


def aggregate_sales_by_period(
    tables: Tables,
    periods: Sequence[str],
    by_product_id: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Aggregate units and revenue by period and product name.

    Products that share a name are merged unless `by_product_id` is set. Revenue is null for a group
    in which every line has a null discount. With `exact`, revenue is a `decimal(38,8)` that does not
    depend on summation order, and the job fails on overflow.
    """
    money = get_money_arithmetic(exact)
    revenue = money.result("total_revenue")
    per_product = (
        get_lines_with_order_date(tables)
        .groupBy(*period_columns(*periods), "product_id")
        .agg(*sales_aggregates(money))
    )
    with_names = per_product.join(
        tables.keyed("products", "product_name"), "product_id"
    )
    if by_product_id:
        return with_names.select(
            *periods, "product_id", "product_name", "total_quantity", revenue
        )
    per_name = with_names.groupBy(*periods, "product_name").agg(
        *_rollup_aggregates(money)
    )
    return per_name.select(*periods, "product_name", "total_quantity", revenue)


@job_with_filters("customer_orders", "products", through=["order_details"])
def weekly_sales(
    spark: SparkSession,
    source: Source,
    *,
    by_product_id: bool = False,
    exact: bool = False
) -> DataFrame:
    """Aggregate units and revenue by week and product name. Weeks start on Sunday and reset each year."""
    return aggregate_sales_by_period(
        open_tables(spark, source), ["sales_year", "sales_week"], by_product_id, exact
    )


@job_with_filters("customer_orders", "products", through=["order_details"])
def monthly_sales(
    spark: SparkSession,
    source: Source,
    *,
    by_product_id: bool = False,
    exact: bool = False
) -> DataFrame:
    """Aggregate units and revenue by calendar month and product name."""
    return aggregate_sales_by_period(
        open_tables(spark, source), ["sales_year", "sales_month"], by_product_id, exact
    )


@job_with_filters("customer_orders", "products", through=["order_details"])
def quarterly_sales(
    spark: SparkSession,
    source: Source,
    *,
    by_product_id: bool = False,
    exact: bool = False
) -> DataFrame:
    """Aggregate units and revenue by calendar quarter and product name."""
    return aggregate_sales_by_period(
        open_tables(spark, source),
        ["sales_year", "sales_quarter"],
        by_product_id,
        exact,
    )


@job_with_filters("customer_orders", "products", through=["order_details"])
def yearly_sales(
    spark: SparkSession,
    source: Source,
    *,
    by_product_id: bool = False,
    exact: bool = False
) -> DataFrame:
    """Aggregate units and revenue by calendar year and product name."""
    return aggregate_sales_by_period(
        open_tables(spark, source), ["sales_year"], by_product_id, exact
    )


@job_with_filters("products", through=["order_details"])
def product_sales_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units sold per product, excluding products with no sales."""
    tables = open_tables(spark, source)
    return tables.keyed("products", "product_name").join(
        aggregate_units_sold(tables), "product_id"
    )


@job_with_filters("customer_orders", through=["order_details"])
def weekly_category_sales(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Aggregate units and revenue by category and week, with both order-level and line-level revenue.

    `revenue` counts the full order value once for each of the order's lines in the category, so it
    does not reconcile with actual sales. `line_revenue` does. With `exact`, both use fixed-point sums.
    """
    tables = open_tables(spark, source)
    money = get_money_arithmetic(exact)
    # Keep lines with no known category (null `category_name`), because they count toward the order value.
    per_order = (
        tables["order_details"]
        .join(get_product_categories(tables), "product_id", "left")
        .groupBy("order_id", "category_name")
        .agg(F.count("*").alias("line_count"), *sales_aggregates(money))
    )
    order_value = money.or_zero(
        money.total(F.col("total_revenue"), Window.partitionBy("order_id"))
    )
    return (
        per_order.withColumn("order_value", order_value)
        .where(F.col("category_name").isNotNull())
        .join(
            tables.keyed(
                "customer_orders", *period_columns("sales_year", "sales_week")
            ),
            "order_id",
        )
        .groupBy("category_name", "sales_year", "sales_week")
        .agg(
            F.sum("total_quantity").alias("quantity_sold"),
            money.result(
                "revenue",
                money.total(money.times(F.col("order_value"), F.col("line_count"))),
            ),
            money.result("line_revenue", money.total(F.col("total_revenue"))),
        )
    )


@job
def best_sellers_by_category(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top products by units sold per category and year, breaking ties by lowest product id."""
    tables = open_tables(spark, source)
    per_product = (
        get_lines_with_order_date(tables)
        .groupBy(*period_columns("sales_year"), "product_id")
        .agg(F.sum("quantity").alias("total_sold"))
        .join(get_product_categories(tables), "product_id")
    )
    ranked = top_per_group(
        per_product,
        ["sales_year", "category_id"],
        [F.desc("total_sold"), "product_id"],
        top,
        "sales_rank",
    )
    return ranked.select(
        "sales_year",
        "category_id",
        "sales_rank",
        "product_id",
        "product_name",
        "total_sold",
    )


@job
def sales_rollup(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Roll up orders, customers, units and revenue per category by month, quarter, year and all time.

    Distinct counts are exact. Each customer is counted in their first purchase month of a period,
    so only small monthly aggregates are exploded across the four period levels. With `exact`,
    a period's revenue equals the sum of its subperiods exactly.
    """
    tables = open_tables(spark, source)
    money = get_money_arithmetic(exact)
    orders = tables.keyed(
        "customer_orders", "customer_id", F.trunc("order_date", "month").alias("month")
    )
    totals = _rollup_aggregates(money)
    previous_month = F.lag("month").over(
        Window.partitionBy("category_id", "customer_id").orderBy("month")
    )
    monthly = (
        tables["order_details"]
        .join(get_product_categories(tables), "product_id")
        .groupBy("order_id", "category_id")
        .agg(*sales_aggregates(money))
        .join(orders, "order_id")
        .groupBy("category_id", "customer_id", "month")
        .agg(F.count("*").alias("order_count"), *totals)
        .withColumn("previous_month", previous_month)
        .groupBy("category_id", "month", "previous_month")
        .agg(*sums("order_count"), F.count("*").alias("customers"), *totals)
    )
    already_counted = F.col("previous_month").isNotNull() & F.array_contains(
        _period_labels("previous_month"), F.col("sales_period")
    )
    customer_count = F.sum(F.when(~already_counted, F.col("customers"))).alias(
        "customer_count"
    )
    return (
        monthly.withColumn("sales_period", F.explode(_period_labels("month")))
        .groupBy("category_id", "sales_period")
        .agg(*sums("order_count"), customer_count, *totals)
        .withColumn("total_revenue", money.result("total_revenue"))
    )


def _period_labels(date_col: str) -> Column:
    return F.array(
        month_label(date_col),
        quarter_label(date_col),
        year_label(date_col),
        F.lit("all"),
    )
