"""Transform a loaded dump into the ten tables that the analytics and workflows read."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.registry import job
from stockwright.sources.changes import replace
from stockwright.sources.schemas import EXPORTED_TABLES
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Tables


def select_dump_tables(store: Store, dump_id: int) -> Tables:
    """Return the exported tables for a single dump in a loader's output."""
    return build_exported_tables(
        lambda name: store.read(name)
        .where(F.col("dump_id") == dump_id)
        .drop("dump_id", "line_id")
    )


def build_exported_tables(read_table: Callable[[str], DataFrame]) -> Tables:
    """Denormalise a database's 14 tables into ten, joining suppliers into components and shipments into orders."""

    def read_with_id(name: str, id_col: str = "id") -> DataFrame:
        return read_table(name).withColumnRenamed("id", id_col)

    shipments_df = (
        read_with_id("Shipments", "shipment_id")
        .join(read_with_id("Shippers", "shipper_id"), "shipper_id")
        .join(read_with_id("Payments", "payment_id"), "payment_id")
        .withColumn("payment", F.struct("transaction_id", "payment_date"))
    )
    tables = {
        "categories": read_with_id("Categories"),
        "components": read_with_id("Components").join(
            read_with_id("Suppliers", "supplier_id"), "supplier_id"
        ),
        "products": read_with_id("Products"),
        "product_elements": read_with_id("ProductElements"),
        "customers": read_with_id("Customers"),
        "addresses": read_with_id("Addresses"),
        "customer_orders": read_with_id("Orders").join(
            shipments_df.withColumnRenamed("order_id", "id"), "id", "left"
        ),
        "order_details": read_with_id("OrderDetails"),
        "reviews": read_with_id("Reviews"),
        "company_orders": read_with_id("CompanyOrders"),
    }
    return Tables.of(
        **{name: df.select(*EXPORTED_TABLES[name]) for name, df in tables.items()}
    )


@job
def export_branch(
    spark: SparkSession, source: str, output: str | None = None, *, dump_id: int = 0
) -> DataFrame:
    """Export one dump from a loader's output folder as a source for other jobs, and return its row counts."""
    tables = select_dump_tables(Store(spark, source), dump_id)
    store = open_output(spark, output, "branch")
    store.commit([replace(name, tables[name]) for name in EXPORTED_TABLES])
    count_dfs = [
        store.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in EXPORTED_TABLES
    ]
    return reduce(DataFrame.unionByName, count_dfs)
