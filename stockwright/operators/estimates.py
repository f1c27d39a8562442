"""Approximate dashboard metrics based on mergeable sketches, which bound the shuffle size per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import month_label, year_label
from stockwright.operators.orders import get_orders_with_totals
from stockwright.operators.sales import (
    get_lines_with_order_date,
    get_product_categories,
)
from stockwright.plans.heavy_hitters import heavy_hitters
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# The quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def approx_monthly_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate distinct buyers and exact order line counts for each category, per month and per year.

    Each yearly sketch is the union of its monthly sketches, so a returning customer is counted once.
    """
    tables = open_tables(spark, source)
    monthly_sketches = (
        get_lines_with_order_date(tables)
        .join(get_product_categories(tables), "product_id")
        .groupBy("category_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _LOG2_REGISTERS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "sales_period",
            F.explode(F.array(month_label("month"), year_label("month"))),
        )
        .groupBy("category_id", "sales_period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


@job
def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month. Orders without lines count as 0."""
    quantiles = F.percentile_approx(
        "order_value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_orders_with_totals(open_tables(spark, source))
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


@job
def approx_best_sellers(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find products that account for at least `share` of all units sold, in a single pass over the order lines.

    Estimates undercount by at most `share / 10` of total units. Products within that margin below
    the threshold may be returned as false positives.
    """
    weighted_keys = (
        open_tables(spark, source)["order_details"]
        .where(F.col("quantity") > 0)
        .select(
            F.col("product_id").alias("key"),
            F.col("quantity").cast("bigint").alias("weight"),
        )
    )
    return heavy_hitters(weighted_keys, share, error=share / 10).toDF(
        "product_id", "estimated_units", "total_units"
    )
