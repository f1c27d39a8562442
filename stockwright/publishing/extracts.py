"""Publishes an extract for each staff role, containing only the data that role is authorized to read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.access import ROLES, is_allowed
from stockwright.operators.costing import priced_products
from stockwright.publishing.folders import publication
from stockwright.registry import job
from stockwright.sources.schemas import EXPORTED_TABLES
from stockwright.sources.tables import Source, Tables, open_tables

PRODUCT_COSTS = "product_costs"


def build_role_extract(tables: Tables, role: str) -> dict[str, DataFrame]:
    """Return the datasets that the permission matrix grants to a role.

    Roles allowed to execute `production_cost` get per-product totals, which do not expose component prices.
    """
    datasets = {
        name: tables[name]
        for name in EXPORTED_TABLES
        if is_allowed(role, "select", name)
    }
    if is_allowed(role, "execute", "production_cost"):
        datasets[PRODUCT_COSTS] = priced_products(tables).select(
            "product_id", "production_cost"
        )
    return datasets


@job
def publish_role_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one self-contained directory per role and return a summary of each written dataset.

    Access can then be granted per directory. A rerun overwrites the datasets and leaves no stale
    data in a role's directory.
    """
    tables = open_tables(spark, source)
    datasets = {
        (role, name): df
        for role in ROLES
        for name, df in build_role_extract(tables, role).items()
    }
    with publication(spark, output, "extracts") as published:
        published.stage({f"{role}/{name}": df for (role, name), df in datasets.items()})
    summary_dfs = (
        _summarize_dataset(role, name, published.read(f"{role}/{name}"))
        for role, name in datasets
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def _summarize_dataset(role: str, dataset_name: str, df: DataFrame) -> DataFrame:
    cost_total = (
        F.sum("production_cost")
        if dataset_name == PRODUCT_COSTS
        else F.lit(None).cast("double")
    )
    return df.agg(
        F.lit(role).alias("role_name"),
        F.lit(dataset_name).alias("dataset"),
        F.count("*").alias("row_count"),
        F.lit(sorted(df.columns)).alias("column_names"),
        cost_total.alias("cost_total"),
    )
