"""Monthly customer account statements, computed with exact decimal arithmetic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.exact_money import (
    cents_to_money,
    line_cents,
    zero_cents,
    sum_cents,
)
from stockwright.sources.filters import job_with_filters
from stockwright.sources.tables import Source, Tables, open_tables


def build_account_entries(tables: Tables) -> DataFrame:
    """Return `(customer_id, order_id, day, charged, paid)` in cents: a charge per order, plus a payment if paid.

    Payments have no amount and settle the full order. A missing payment date defaults to the order date.
    """
    order_totals = (
        tables["order_details"]
        .groupBy("order_id")
        .agg(F.struct(sum_cents(line_cents()).alias("cents")))
    )
    orders = tables.keyed("customer_orders", "customer_id", "order_date", "payment")
    amount = F.when(F.isnull("lines"), zero_cents()).otherwise(F.col("lines.cents"))

    def build_entry(entry_date: Column, charged: Column, paid: Column) -> Column:
        return F.struct(
            entry_date.alias("day"), charged.alias("charged"), paid.alias("paid")
        )

    charge = build_entry(F.col("order_date"), amount, zero_cents())
    payment = build_entry(
        F.coalesce(F.to_date("payment.payment_date"), "order_date"),
        zero_cents(),
        amount,
    )
    entries = F.when(F.isnull("payment"), F.array(charge)).otherwise(
        F.array(charge, payment)
    )
    orders_with_totals = orders.join(
        order_totals.toDF("order_id", "lines"), "order_id", "left"
    )
    return orders_with_totals.select("customer_id", "order_id", F.inline(entries))


@job_with_filters("customers", through=["customer_orders", "order_details"])
def customer_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's charges, payments and closing balance for every month with activity.

    Prices are rounded to six decimal places with no further rounding, so results do not depend on
    partitioning or row order. Lines with a null discount contribute nothing. The job fails if an
    amount overflows `decimal(38,8)`.
    """
    tables = open_tables(spark, source)
    monthly_totals = (
        build_account_entries(tables)
        .groupBy("customer_id", F.trunc("day", "month").alias("month_start"))
        .agg(*(sum_cents(name).alias(name) for name in ("charged", "paid")))
        .join(tables.keyed("customers"), "customer_id", "left_semi")
    )
    # Each window partition has one row per month, regardless of how many orders the customer has.
    window = Window.partitionBy("customer_id").orderBy("month_start")
    balances = monthly_totals.withColumn(
        "closing_balance", sum_cents(F.try_subtract("charged", "paid"), window)
    )
    amounts = (
        cents_to_money(F.col(name), name)
        for name in ("charged", "paid", "closing_balance")
    )
    return balances.select("customer_id", "month_start", *amounts)
