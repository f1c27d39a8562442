"""Order fulfilment: stock checks, unshipped orders and shipment destinations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.money import line_net
from stockwright.functions.numbers import or_zero
from stockwright.functions.periods import days_since
from stockwright.functions.rules import first_matching_rule
from stockwright.operators.orders import get_orders_with_totals
from stockwright.plans.joins import flag_existing_keys
from stockwright.registry import job
from stockwright.sources.filters import job_with_filters
from stockwright.sources.keys import ORDERS, job_per_key
from stockwright.sources.tables import Source, Tables, open_tables


def _exceeds_stock() -> Column:
    """Check each line's quantity against total stock independently; no stock is reserved for other lines or orders."""
    return F.col("quantity") > F.col("current_stock")


def _join_delivery_details(orders: DataFrame, tables: Tables) -> DataFrame:
    """Filter to orders with a shipment, a shipper and a matching address, and add the city and country."""
    shipped_orders = orders.where(
        F.col("shipment_id").isNotNull() & F.col("shipper_name").isNotNull()
    )
    return shipped_orders.join(
        tables.keyed("addresses", "city", "country"), "address_id"
    )


@job_per_key(ORDERS)
def order_shippability(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether current stock covers every line of each order. An order without lines is shippable."""
    tables = open_tables(spark, source)
    orders_with_shortage = (
        tables["order_details"]
        .join(tables.keyed("products", "current_stock"), "product_id")
        .where(_exceeds_stock())
        .select("order_id")
        .distinct()
        .withColumn("short", F.lit(True))
    )
    return (
        tables.keyed("customer_orders")
        .join(orders_with_shortage, "order_id", "left")
        .select("order_id", F.col("short").isNull().alias("shippable"))
    )


@job_with_filters("customer_orders", through=["addresses"])
def shipment_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shipper and destination of each shipment."""
    tables = open_tables(spark, source)
    orders = tables.keyed(
        "customer_orders", "shipment_id", "shipper_name", "address_id"
    )
    return _join_delivery_details(orders, tables).select(
        "shipment_id", "order_id", "shipper_name", "city", "country"
    )


@job
def unshipped_orders(
    spark: SparkSession, source: Source, *, as_of: datetime = policy.AS_OF
) -> DataFrame:
    """List the orders that have no shipment, with their age, value and status (`ready` or the blocking reason)."""
    tables = open_tables(spark, source)
    pending_orders = tables.keyed(
        "customer_orders", "customer_id", "order_date", "shipment_id"
    ).where(F.col("shipment_id").isNull())
    # Shuffle hash join: each task hashes only its partition of pending orders, and the much larger lines side is not sorted.
    line_totals = (
        tables["order_details"]
        .join(pending_orders.hint("shuffle_hash"), "order_id", "left_semi")
        .join(tables.keyed("products", "current_stock"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(line_net()).alias("order_value"),
            F.count_if(_exceeds_stock()).alias("short_lines"),
        )
        .hint("shuffle_hash")
    )
    # Ids compress so well that, without the hint, Spark would underestimate their size and broadcast all customer ids.
    customers_with_address = (
        tables["addresses"].select("customer_id").distinct().hint("shuffle_hash")
    )
    status = first_matching_rule(
        empty=F.col("short_lines").isNull(),
        no_address=~F.col("has_address"),
        short_of_stock=F.col("short_lines") > 0,
    ).otherwise("ready")
    return flag_existing_keys(
        pending_orders.join(line_totals, "order_id", "left"),
        customers_with_address,
        "has_address",
    ).select(
        "order_id",
        days_since(as_of, "order_date").alias("age_days"),
        or_zero("order_value"),
        or_zero("short_lines"),
        status.alias("status"),
    )


@job
def shipper_destination_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shipment count, units and value by order year, shipper and destination country."""
    tables = open_tables(spark, source)
    return (
        _join_delivery_details(get_orders_with_totals(tables), tables)
        .groupBy(F.year("order_date").alias("order_year"), "shipper_name", "country")
        .agg(
            F.count("*").alias("shipments"),
            F.sum("order_quantity").alias("total_quantity"),
            F.sum("order_value").alias("total_value"),
        )
    )
