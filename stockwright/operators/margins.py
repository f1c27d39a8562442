"""Gross margin and price drift: historical sales compared with current costs and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import line_gross, line_net
from stockwright.operators.costing import priced_products
from stockwright.operators.sales import get_lines_with_order_date, period_columns, sums
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables


@job
def category_gross_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, discounts, cost of goods sold at current costs, and gross profit per category and month.

    Lines with a null discount have no revenue, so their cost is excluded as well.
    """
    tables = open_tables(spark, source)
    monthly_product_sales = (
        get_lines_with_order_date(tables)
        .where(F.col("discount").isNotNull())
        .groupBy(*period_columns("sales_year", "sales_month"), "product_id")
        .agg(
            F.sum(line_net()).alias("revenue"),
            F.sum(line_gross() * F.col("discount") / 100).alias("discount_given"),
            F.sum("quantity").alias("units"),
        )
    )
    cost_of_goods = F.sum(F.col("units") * F.col("production_cost")).alias(
        "cost_of_goods"
    )
    return (
        monthly_product_sales.join(priced_products(tables), "product_id")
        .groupBy("sales_year", "sales_month", "category_id")
        .agg(*sums("revenue", "discount_given"), cost_of_goods)
        .join(tables.keyed("categories"), "category_id")
        .select(
            "sales_year",
            "sales_month",
            "category_id",
            "revenue",
            "discount_given",
            "cost_of_goods",
        )
        .withColumn("gross_profit", F.col("revenue") - F.col("cost_of_goods"))
    )


@job
def line_price_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's historical order line prices, per year, with its current price.

    The average is weighted by quantity and ignores discounts.
    """
    tables = open_tables(spark, source)
    yearly_prices = (
        get_lines_with_order_date(tables)
        .groupBy("product_id", *period_columns("sales_year"))
        .agg(
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
            F.try_divide(F.sum(line_gross()), F.sum("quantity")).alias("average_price"),
        )
    )
    current_prices = priced_products(tables).select("product_id", "current_price")
    return yearly_prices.join(current_prices, "product_id").withColumn(
        "price_ratio", F.try_divide("average_price", "current_price")
    )
