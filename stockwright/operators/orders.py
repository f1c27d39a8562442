"""Orders and order lines, valued at the prices recorded when they were entered.

With `exact`, amounts are `decimal(38,8)`, so results do not depend on summation order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import MoneyArithmetic, get_money_arithmetic
from stockwright.functions.numbers import or_zero
from stockwright.functions.text import customer_name
from stockwright.registry import job
from stockwright.sources.filters import job_with_filters
from stockwright.sources.keys import ORDERS, job_per_key
from stockwright.sources.tables import Source, Tables, open_tables


def get_orders_with_totals(
    tables: Tables, money: MoneyArithmetic = MoneyArithmetic()
) -> DataFrame:
    """Return all orders, keyed by `order_id`, with `order_value` and `order_quantity` (0 for orders without lines)."""
    order_totals = (
        tables["order_details"]
        .groupBy("order_id")
        .agg(
            money.total(money.line()).alias("order_value"),
            F.sum("quantity").alias("order_quantity"),
        )
    )
    return (
        tables["customer_orders"]
        .withColumnRenamed("id", "order_id")
        .join(order_totals, "order_id", "left")
        .withColumns(
            {
                "order_value": money.or_zero(F.col("order_value")),
                "order_quantity": or_zero("order_quantity"),
            }
        )
    )


def _get_enriched_lines(tables: Tables, *customer_columns: Column | str) -> DataFrame:
    """Inner join order lines to their order, customer and product.

    Customers are joined to orders first to avoid shuffling the much larger lines table by customer.
    """
    orders = tables.keyed("customer_orders", "order_date", "customer_id").join(
        tables.keyed("customers", *customer_columns), "customer_id"
    )
    lines = tables.keyed(
        "order_details", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    return lines.join(tables.keyed("products", "product_name"), "product_id").join(
        orders, "order_id"
    )


@job_per_key(ORDERS)
def order_value(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Return each order's value after discounts, or 0 if it has no line with a non-null discount."""
    money = get_money_arithmetic(exact)
    return get_orders_with_totals(open_tables(spark, source), money).select(
        "order_id", money.result("order_value")
    )


@job_with_filters("customer_orders", "customers", "products", through=["order_details"])
def order_lines_summary(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Return each order line with its customer, product, recorded unit price and final amount."""
    money = get_money_arithmetic(exact)
    return _get_enriched_lines(open_tables(spark, source), customer_name()).select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "product_name",
        "quantity",
        F.col("unit_price").alias("base_unit_price"),
        "discount",
        money.result("final_line_total", money.line()),
    )


@job_with_filters("customer_orders", "customers", "products", through=["order_details"])
def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's ordered products, quantities and order dates, without prices."""
    return _get_enriched_lines(
        open_tables(spark, source), "first_name", "last_name"
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "order_id",
        "order_date",
        "product_name",
        "quantity",
    )


@job_with_filters("customer_orders", "customers", "products", through=["order_details"])
def purchase_history(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Return all purchases with price, discount and final value, newest first."""
    money = get_money_arithmetic(exact)
    # Tie-breaker sort keys spread a high-volume date across partitions to avoid skew. Using the output columns
    # adds no cost, whereas the line id would have to be carried through every shuffle.
    return (
        _get_enriched_lines(open_tables(spark, source), customer_name())
        .orderBy(
            F.desc("order_date"),
            "customer_name",
            "product_name",
            "quantity",
            "unit_price",
            "discount",
        )
        .select(
            "customer_name",
            "order_date",
            "product_name",
            "quantity",
            F.col("unit_price").alias("base_unit_price"),
            F.col("discount").alias("discount_percent"),
            money.result("final_value", money.line()),
        )
    )


@job
def daily_payments(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Aggregate payment count, amount received and average days to pay by payment date.

    Payment records have no amount, so the value of the corresponding order is used.
    """
    money = get_money_arithmetic(exact)
    return (
        get_orders_with_totals(open_tables(spark, source), money)
        .where(F.col("payment.payment_date").isNotNull())
        .withColumn("paid_on", F.to_date("payment.payment_date"))
        .groupBy("paid_on")
        .agg(
            F.count("*").alias("payments"),
            money.result("amount", money.total(F.col("order_value"))),
            F.avg(F.datediff("paid_on", "order_date")).alias("average_days_to_pay"),
        )
    )
