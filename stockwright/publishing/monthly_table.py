"""Incrementally maintains a materialized monthly sales table by merging deltas.

All stored measures are additive, so order lines can be added or removed without rescanning the
rest of their month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import line_net
from stockwright.operators.sales import (
    get_lines_with_order_date,
    period_columns,
    sums,
    sales_aggregates,
)
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.registry import job
from stockwright.sources.changes import append, replace, upsert
from stockwright.sources.requests import CANCEL_ORDER
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Source, Tables, open_tables
from stockwright.workflows.cancellation import CANCELLING

MONTHLY_SALES = "monthly_sales"
MONTHLY_CHANGES = "monthly_sales_changes"
REMOVED_ORDERS = "removed_orders"

GROUP = ["sales_year", "sales_month", "product_name"]
_MEASURES = [
    "line_count",
    "priced_lines",
    "charged_lines",
    "total_quantity",
    "total_revenue",
]

# Subtracting nearly equal floating-point sums loses precision. Revenue is recomputed from the order lines
# if it falls below this fraction of `turnover`, the cumulative absolute amount of the group's lines.
_CANCELLATION_ERROR_THRESHOLD = 1e-4


def aggregate_monthly_totals(tables: Tables) -> DataFrame:
    """Aggregate monthly sales for storage. `priced_lines` counts non-null amounts; `charged_lines`, non-zero ones."""
    product_totals_df = (
        get_lines_with_order_date(tables)
        .groupBy(*period_columns("sales_year", "sales_month"), "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("discount").alias("priced_lines"),
            F.count_if(line_net() != 0).alias("charged_lines"),
            *sales_aggregates(),
            F.sum(F.abs(line_net())).alias("turnover"),
        )
    )
    enriched_df = product_totals_df.join(
        tables.keyed("products", "product_name"), "product_id"
    )
    return enriched_df.groupBy(GROUP).agg(*sums(*_MEASURES, "turnover"))


def apply_deltas(
    store: Store, table_name: str, key_columns: list[str], deltas_df: DataFrame
) -> DataFrame:
    """Return updated totals for the groups in `deltas_df` by adding its non-key columns to the stored values."""
    if table_name not in store:
        return deltas_df
    measures = [name for name in deltas_df.columns if name not in key_columns]
    stored_df = store.read(table_name).select(
        *key_columns, F.struct(*measures).alias("stored")
    )

    def add_delta(name: str) -> Column:
        stored_value = F.col("stored")[name]
        delta = F.col(name)
        return F.coalesce(stored_value + delta, stored_value, delta).alias(name)

    return deltas_df.join(stored_df, key_columns, "left").select(
        *key_columns, *map(add_delta, measures)
    )


@job
def refresh_monthly_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Subtract cancelled orders from the stored monthly sales and return the affected groups.

    The first run builds the table and records the source version it was built from. Later runs compute
    deltas against that version, so they still see orders that `cancel_orders` has since deleted from
    the source. Merging is idempotent: replaying the same cancellations has no effect. Each returned
    row describes the latest change to its group.
    """
    current_tables = open_tables(spark, source)
    store = open_output(spark, output, MONTHLY_SALES)
    if isinstance(source, str):
        store.start_from(source)
    tables = Tables(
        lambda name: store.read(name) if name in store else current_tables[name]
    )
    if MONTHLY_SALES not in store:
        store.commit([replace(MONTHLY_SALES, aggregate_monthly_totals(tables))])

    cancelled_ids_df = (
        _get_cancellations_since(store, source)
        .select(F.col("order_id").alias("id"))
        .distinct()
    )
    orders_df = tables["customer_orders"]
    if REMOVED_ORDERS in store:
        orders_df = orders_df.join(store.read(REMOVED_ORDERS), "id", "left_anti")
    remaining_tables = tables.replacing(
        customer_orders=lookup_join(orders_df, cancelled_ids_df, "id", "left_anti")
    )
    with scratch_space(spark):
        cancelled_df = materialize(
            orders_df.join(cancelled_ids_df, "id").select(
                "id", "customer_id", "order_date"
            )
        )
        if MONTHLY_CHANGES not in store or not cancelled_df.isEmpty():
            _merge_deletions(
                store, tables.replacing(customer_orders=cancelled_df), remaining_tables
            )
    return store.read(MONTHLY_CHANGES)


def _get_cancellations_since(target_store: Store, source: Source) -> DataFrame:
    """Return the requested and applied cancellations in `source`, excluding those applied before the initial build."""
    requests_df = CANCEL_ORDER.deliveries(
        open_tables(target_store.spark, source)["requests"]
    )
    if isinstance(source, str) and CANCELLING.ledger in (
        source_store := Store(target_store.spark, source)
    ):
        requests_df = requests_df.unionByName(
            source_store.read(CANCELLING.ledger).select(requests_df.columns)
        )
    return (
        requests_df.join(target_store.read(CANCELLING.ledger), "seq", "left_anti")
        if CANCELLING.ledger in target_store
        else requests_df
    )


def _merge_deletions(
    store: Store, removed_tables: Tables, remaining_tables: Tables
) -> None:
    removed_df = materialize(aggregate_monthly_totals(removed_tables))
    updated_df = apply_deltas(
        store,
        MONTHLY_SALES,
        GROUP,
        removed_df.withColumns({name: -F.col(name) for name in _MEASURES}),
    )
    revenue = F.when(F.col("charged_lines") > 0, F.col("total_revenue")).when(
        F.col("priced_lines") > 0, 0.0
    )
    updated_df = _recompute_imprecise_totals(
        materialize(updated_df.withColumn("total_revenue", revenue)), remaining_tables
    )

    has_lines = F.col("line_count") > 0
    changes_df = updated_df.join(
        removed_df.select(*GROUP, F.col("line_count").alias("lines_removed")), GROUP
    ).select(
        *GROUP,
        F.when(has_lines, "updated").otherwise("deleted").alias("change_kind"),
        "lines_removed",
        F.when(has_lines, F.col("total_quantity")).alias("total_quantity"),
        "total_revenue",
    )
    merged_df = (
        store.read(MONTHLY_SALES)
        .join(removed_df, GROUP, "left_anti")
        .unionByName(updated_df.where(has_lines))
    )
    store.commit(
        [
            replace(MONTHLY_SALES, merged_df),
            upsert(MONTHLY_CHANGES, changes_df, *GROUP),
            append(REMOVED_ORDERS, removed_tables["customer_orders"].select("id")),
        ]
    )


def _recompute_imprecise_totals(totals_df: DataFrame, tables: Tables) -> DataFrame:
    is_below_threshold = F.abs("total_revenue") < _CANCELLATION_ERROR_THRESHOLD * F.col(
        "turnover"
    )
    imprecise_df = totals_df.where(
        is_below_threshold & (F.col("charged_lines") > 0)
    ).select(GROUP)
    if imprecise_df.isEmpty():
        return totals_df
    products_df = lookup_join(
        tables["products"],
        imprecise_df.select("product_name").distinct(),
        "product_name",
        "left_semi",
    )
    lines_df = lookup_join(
        tables["order_details"],
        products_df.select(F.col("id").alias("product_id")),
        "product_id",
        "left_semi",
    )
    recomputed_df = aggregate_monthly_totals(
        tables.replacing(order_details=lines_df)
    ).join(imprecise_df, GROUP, "left_semi")
    return materialize(
        totals_df.join(imprecise_df, GROUP, "left_anti").unionByName(recomputed_df)
    )
