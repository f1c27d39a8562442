"""Customer spend, order recency and account linking."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.money import MoneyArithmetic, get_money_arithmetic
from stockwright.functions.periods import days_since
from stockwright.functions.text import normalise_key
from stockwright.operators.orders import get_orders_with_totals
from stockwright.plans.graphs import connected_components
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.registry import job
from stockwright.sources.keys import CUSTOMERS, job_per_key
from stockwright.sources.tables import Source, Tables, open_tables

_ADDRESS_COLUMNS = ["address_line_1", "city", "country"]


def aggregate_customer_activity(
    tables: Tables, money: MoneyArithmetic = MoneyArithmetic()
) -> DataFrame:
    """Compute `last_order_date`, `order_count` and `total_spent` for each customer id that has orders."""
    return (
        get_orders_with_totals(tables, money)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            money.total(F.col("order_value")).alias("total_spent"),
        )
    )


@job_per_key(CUSTOMERS)
def customer_total_spent(
    spark: SparkSession, source: Source, *, exact: bool = False
) -> DataFrame:
    """Return each customer's total order value, or 0 if they have no orders. `exact` uses fixed-point arithmetic."""
    tables = open_tables(spark, source)
    money = get_money_arithmetic(exact)
    return (
        tables.keyed("customers")
        .join(aggregate_customer_activity(tables, money), "customer_id", "left")
        .select(
            "customer_id",
            money.result("total_spent", money.or_zero(F.col("total_spent"))),
        )
    )


@job_per_key(CUSTOMERS)
def days_since_last_order(
    spark: SparkSession, source: Source, *, as_of: datetime = policy.AS_OF
) -> DataFrame:
    """Return calendar days since each customer's latest order: negative if it is after `as_of`, null if none exists."""
    tables = open_tables(spark, source)
    recency_days = days_since(as_of, F.max("order_date")).alias("days_since_last_order")
    customer_recency = (
        tables["customer_orders"].groupBy("customer_id").agg(recency_days)
    )
    return tables.keyed("customers").join(customer_recency, "customer_id", "left")


@job
def lapsed_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = policy.AS_OF,
    lapse_days: int = policy.LAPSE_DAYS
) -> DataFrame:
    """Build a mailing list of customers whose last order is over `lapse_days` days old, with their total spend."""
    tables = open_tables(spark, source)
    return (
        aggregate_customer_activity(tables)
        .withColumn("days_since_last_order", days_since(as_of, "last_order_date"))
        .where(F.col("days_since_last_order") > lapse_days)
        .join(tables.keyed("customers", "email"), "customer_id")
        .select(
            "customer_id",
            "email",
            "last_order_date",
            "days_since_last_order",
            "order_count",
            "total_spent",
        )
    )


@job
def link_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share an address, directly or transitively, using connected components.

    This identifies households and duplicate registrations. Addresses match on street, city and country,
    ignoring case and trailing spaces. `group_id` is the lowest customer id in the group.
    """
    tables = open_tables(spark, source)
    customers = tables.keyed("customers")
    address_key = F.struct(
        *(normalise_key(name).alias(name) for name in _ADDRESS_COLUMNS)
    )
    address_edges = lookup_join(
        tables["addresses"], customers, "customer_id", "left_semi"
    ).select(address_key.alias("link"), F.col("customer_id").alias("node"))
    group_members = materialize(connected_components(address_edges)).withColumnRenamed(
        "node", "customer_id"
    )
    groups = group_members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return customers.join(
        lookup_join(group_members, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
