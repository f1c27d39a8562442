"""Clusters the large tables so that filters on date, key or category skip most files.

A table with two clustering columns is split into equal-sized range buckets on the first column,
and each bucket is sorted by the second. With about as many buckets as files per bucket, a point
lookup on either column reads roughly the square root of the file count. Data skipping relies only on
min/max statistics, so it works with any Parquet reader and needs no second copy or extra column.
"""

import math
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.threads import map_concurrently
from stockwright.publishing.folders import publication
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# Lookup columns used to cluster each table.
ACCESS_PATHS = {
    "customer_orders": ("order_date", "customer_id"),
    "order_details": ("order_id", "product_id"),
    "product_elements": ("product_id", "component_id"),
    "company_orders": ("order_date",),
    "products": ("category_id",),
}
ROWS_PER_FILE = 8_000_000
# Minimum number of ranges per clustering column, even for small tables.
_MIN_SPLITS = 3


def clustered(
    df: DataFrame, columns: tuple[str, ...], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Range-partition and sort `df` by one or two clustering columns.

    `id` is the last sort column so that a skewed value can be spread across multiple files.
    """
    row_count = df.count()
    num_files = max(math.ceil(row_count / rows_per_file), _MIN_SPLITS ** len(columns))
    sort_columns = [columns[-1], "id"]
    if len(columns) == 2 and row_count:
        df = _with_range_bucket(df, columns[0], math.isqrt(num_files))
        sort_columns = ["_slab", *sort_columns]
    return (
        df.repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_slab")
    )


def _with_range_bucket(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    numeric_col = (
        F.unix_date(column) if dict(df.dtypes)[column] == "date" else F.col(column)
    )
    numeric_df = df.withColumn("_number", numeric_col.cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        inputCol="_number",
        outputCol="_slab",
        relativeError=0.05 / num_buckets,
    )
    return discretizer.fit(numeric_df).transform(numeric_df).drop("_number")


@job
def write_clustered_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the five clustered tables and return selectivity statistics for their eight clustering columns.

    Each table is written to a plain Parquet directory of the same name, which a rerun overwrites.
    """
    tables = open_tables(spark, source)
    clustered_dfs = map_concurrently(
        spark,
        lambda name: clustered(tables[name], ACCESS_PATHS[name], rows_per_file),
        ACCESS_PATHS,
    )
    with publication(spark, output, "clustered") as published:
        published.stage(dict(zip(ACCESS_PATHS, clustered_dfs)))
    stats_dfs = [
        _compute_selectivity(published.read(name), name, column)
        for name in ACCESS_PATHS
        for column in ACCESS_PATHS[name]
    ]
    return reduce(DataFrame.unionByName, stats_dfs)


def _compute_selectivity(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return (
        df.groupBy(column)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.coalesce(F.max("count"), F.lit(0)).alias("largest_group"),
        )
    )
