"""Publish the five management reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.inventory import projected_inventory
from stockwright.operators.orders import purchase_history
from stockwright.operators.production import (
    production_cost_by_category,
    production_schedule,
)
from stockwright.operators.sales import weekly_category_sales
from stockwright.publishing.folders import publication
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# Maps each report to the quantity column that is summed for its control total.
REPORTS = {
    production_cost_by_category: "produced_quantity",
    projected_inventory: "in_production",
    purchase_history: "quantity",
    weekly_category_sales: "quantity_sold",
    production_schedule: "quantity",
}


@job
def publish_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all five reports from a single snapshot and return control totals for the written data.

    Each report is a plain Parquet directory. Files of sorted reports are numbered in row order. A
    rerun replaces the existing reports only after all five have been written.
    """
    tables = open_tables(spark, source)
    with publication(spark, output, "reports") as publisher:
        publisher.stage({report.__name__: report(spark, tables) for report in REPORTS})
    control_totals = [
        publisher.read(report.__name__).agg(
            F.lit(report.__name__).alias("report_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(quantity_column), F.lit(0)).alias("total_quantity"),
        )
        for report, quantity_column in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)
