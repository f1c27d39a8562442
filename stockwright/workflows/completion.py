"""Workflow for closing completed production orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.joins import lookup_join
from stockwright.plans.ordered import running_total
from stockwright.registry import job
from stockwright.sources.changes import delete
from stockwright.sources.requests import COMPLETE_PRODUCTION
from stockwright.sources.tables import Tables
from stockwright.workflows.runner import Decision, Workflow, restock, run


def decide_completions(tables: Tables, requests: DataFrame) -> Decision:
    """Close each open production order on the first request that references it, and ignore all other requests."""
    first_requests = (
        requests.groupBy("company_order_id")
        .agg(F.min("seq").alias("seq"))
        .join(
            tables.keyed("company_orders", "product_id", "quantity"), "company_order_id"
        )
    )
    completed = running_total(
        first_requests, ["product_id"], "seq", "quantity", "units_so_far"
    )
    stock_levels = lookup_join(
        completed, tables.keyed("products", "current_stock"), "product_id", "left"
    ).select(
        "seq",
        "product_id",
        "quantity",
        (F.col("current_stock") + F.col("units_so_far")).alias("stock_after"),
    )
    outcome = F.when(F.col("product_id").isNotNull(), "completed").otherwise("ignored")
    return Decision(
        requests.join(stock_levels, "seq", "left").withColumn("outcome", outcome),
        [
            restock(tables, completed),
            delete(
                "company_orders",
                completed.select(F.col("company_order_id").alias("id")),
            ),
        ],
    )


COMPLETION_WORKFLOW = Workflow(
    COMPLETE_PRODUCTION, "complete_production_outcomes", decide_completions
)


@job
def complete_production(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None
) -> DataFrame:
    """Close completed production orders and add their units to stock; return each request's outcome.

    Unknown and duplicate ids are ignored. `stock_after` is the stock level immediately after the request.
    """
    outcomes = run(spark, source, output, requests, COMPLETION_WORKFLOW).read(
        COMPLETION_WORKFLOW.ledger
    )
    return outcomes.select("seq", "outcome", "product_id", "quantity", "stock_after")
