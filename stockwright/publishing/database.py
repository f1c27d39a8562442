"""Writes the ten tables in layouts optimized for lookups and joins, along with their views and functions.

Dated tables are partitioned by month. Every table is bucketed by its main lookup key, and orders and
order lines are co-bucketed so that joining them needs no shuffle. Lookups on secondary keys rely on
the sort order and Bloom filters within each bucket. The two largest tables also have indexes that
map each key to its files. No row is stored twice.
"""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.operators.lookups import look_up
from stockwright.plans.indexes import Index
from stockwright.plans.layouts import Layout
from stockwright.plans.threads import map_concurrently
from stockwright.publishing.catalog import get_catalog_objects
from stockwright.publishing.folders import publication
from stockwright.registry import job
from stockwright.sources.database import (
    CATALOG_FOLDER,
    StoredDatabase,
    attach_database,
    index_folder,
)
from stockwright.sources.keys import KeySet
from stockwright.sources.schemas import EXPORTED_TABLES, MONTH
from stockwright.sources.tables import Source, Tables, open_tables

LAYOUTS = {
    "categories": Layout("id"),
    "components": Layout("id"),
    "products": Layout("id", sort_by=["category_id", "id"], bloom_filters=["id"]),
    "product_elements": Layout(
        "product_id", sort_by=["product_id"], bloom_filters=["component_id"]
    ),
    "customers": Layout("id"),
    "addresses": Layout("id"),
    "customer_orders": Layout(
        "id",
        partition_by=[MONTH],
        sort_by=["customer_id"],
        bloom_filters=["id", "customer_id"],
        indexes=["id", "customer_id"],
    ),
    "order_details": Layout(
        "order_id",
        sort_by=["product_id"],
        bloom_filters=["order_id", "product_id"],
        indexes=["product_id"],
    ),
    "reviews": Layout("product_id"),
    "company_orders": Layout(
        "product_id",
        partition_by=[MONTH],
        sort_by=["order_date"],
        bloom_filters=["product_id"],
    ),
}
# Parquet omits Bloom filters for dictionary-encoded columns, and concurrent writers share this setting.
_DISABLE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": False
    for layout in LAYOUTS.values()
    for column in layout.bloom_filters
}
# A join sorts each bucket in a single task that Spark cannot split, using about 100 bytes per row.
ROWS_PER_BUCKET = 2_000_000
_FILES_PER_BUCKET = 4
# The upper bound comes from Spark's bucket limit.
_BUCKET_RANGE = (2, 2**16)


def write_database(
    tables: Tables,
    output: str | None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    as_of: datetime = policy.AS_OF,
) -> StoredDatabase:
    """Publish the tables and catalog definitions to `output`, replacing any previous deployment."""
    spark = tables["products"].sparkSession
    row_counts = dict(
        zip(
            LAYOUTS, map_concurrently(spark, lambda name: tables[name].count(), LAYOUTS)
        )
    )
    cobucketed_tables = ("customer_orders", "order_details")
    row_counts |= dict.fromkeys(
        cobucketed_tables, max(row_counts[name] for name in cobucketed_tables)
    )
    layouts = {
        name: LAYOUTS[name]._replace(
            buckets=_compute_bucket_count(row_counts[name], rows_per_bucket)
        )
        for name in LAYOUTS
    }

    with publication(spark, output, "database") as published:
        table_paths = {name: published.reserve(f"{name}.parquet") for name in LAYOUTS}
        catalog_path = published.reserve(CATALOG_FOLDER)

        def write_table(name: str) -> None:
            rows_per_file = min(
                row_counts[name], math.ceil(rows_per_bucket / _FILES_PER_BUCKET)
            )
            df = _partition_for_write(
                tables[name].select(*EXPORTED_TABLES[name]), layouts[name]
            )
            keys_per_file = rows_per_file
            if layouts[name].partition_by:
                keys_per_file = min(
                    rows_per_file,
                    math.ceil(
                        _max_rows_per_month(tables[name]) / layouts[name].buckets
                    ),
                )
            layouts[name].write(
                df,
                table_paths[name],
                rows_per_file,
                keys_per_file,
                **_DISABLE_DICTIONARY_OPTIONS,
            )
            for column in layouts[name].indexes:
                written_df = spark.read.schema(df.schema).parquet(table_paths[name])
                index_path = index_folder(catalog_path, name, column)
                Index(column, layouts[name]).write(
                    written_df, index_path, **_DISABLE_DICTIONARY_OPTIONS
                )

        map_concurrently(
            spark, write_table, sorted(LAYOUTS, key=row_counts.get, reverse=True)
        )
        database = StoredDatabase.new(
            published.root, tables.__getitem__, get_catalog_objects(), as_of, **layouts
        )
        database.save(spark, catalog_path)
    return database


def _compute_bucket_count(row_count: int, rows_per_bucket: int) -> int:
    """Return a power-of-two bucket count, so that for any two tables one count is a multiple of the other."""
    min_buckets, max_buckets = _BUCKET_RANGE
    return min(
        2 ** math.ceil(math.log2(max(row_count / rows_per_bucket, min_buckets))),
        max_buckets,
    )


def _max_rows_per_month(df: DataFrame) -> int:
    """Return the largest monthly row count. Each month has a file per bucket, each with its own Bloom filters."""
    return (
        df.groupBy(F.trunc("order_date", "month"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _partition_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Range-partition in layout order to produce few, non-overlapping files and spread skewed keys across tasks."""
    if layout.partition_by:
        df = df.withColumn(MONTH, F.trunc("order_date", "month"))
    return df.repartitionByRange(
        *layout.partition_by, layout.bucket(), *layout.sort_by, layout.bucket_by, "id"
    )


@job
def store_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    as_of: datetime = policy.AS_OF,
) -> DataFrame:
    """Store the tables with their views and functions, and return each table's row and month partition counts.

    `output` can then be the source of any read-only job, and other applications can query it with
    SQL through `attach_database` or `build_session(databases=...)`. A rerun overwrites it.
    """
    database = write_database(
        open_tables(spark, source), output, rows_per_bucket=rows_per_bucket, as_of=as_of
    )

    def summarize_table(name: str) -> DataFrame:
        month_count = (
            F.count_distinct(MONTH)
            if LAYOUTS[name].partition_by
            else F.lit(None).cast("bigint")
        )
        return database.read(spark, name).agg(
            F.lit(name).alias("table_name"),
            F.lit(LAYOUTS[name].bucket_by).alias("bucketed_by"),
            F.count("*").alias("row_count"),
            month_count.alias("months"),
        )

    return reduce(DataFrame.union, map(summarize_table, LAYOUTS))


@job
def query_database(
    spark: SparkSession,
    source: str,
    *,
    sql: str = "SHOW VIEWS IN shop",
    as_of: datetime | None = None,
) -> DataFrame:
    """Run Spark SQL against a stored database, exposing its tables, views and functions as `shop.<name>`."""
    attach_database(spark, source, "shop", as_of=as_of)
    return spark.sql(sql)


@job
def lookup_by_keys(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = policy.AS_OF,
) -> DataFrame:
    """Store the database, then evaluate the ten functions against it for every key in `follow_ups`.

    The date keys are the follow-up send dates and the dates of the production orders they reference.
    Use `look_up` to query an existing stored database with your own keys.
    """
    tables = open_tables(spark, source)
    database = write_database(tables, output, as_of=as_of)
    follow_ups_df = tables["follow_ups"]
    production_orders_df = KeySet(follow_ups_df.select("company_order_id")).keep(
        database.read(spark, "company_orders"), "id"
    )
    dates_df = production_orders_df.select("order_date").union(
        follow_ups_df.select(F.to_date("sent_at"))
    )
    return look_up(
        spark,
        database.folder,
        products=follow_ups_df,
        customers=follow_ups_df,
        orders=follow_ups_df,
        days=dates_df,
        as_of=as_of,
    )
