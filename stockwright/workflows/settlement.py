"""Periodic job that settles a batch of completions, cancellations and new orders in a single commit."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import or_zero
from stockwright.registry import job
from stockwright.workflows.cancellation import CANCELLING, RETURNED_LINES
from stockwright.workflows.completion import COMPLETION_WORKFLOW
from stockwright.workflows.ordering import PLACING
from stockwright.workflows.runner import run


@job
def settle_request_batch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None
) -> DataFrame:
    """Apply completions, then cancellations, then new orders, and report each product's stock movements.

    This sequence lets new orders use the stock and hours freed by the first two phases. All three
    are committed atomically, so a restart at any point gives the same result. The movements are
    cumulative across all batches settled in `output`.
    """
    store = run(
        spark, source, output, requests, COMPLETION_WORKFLOW, CANCELLING, PLACING
    )
    movements = {
        "units_completed": store.read(COMPLETION_WORKFLOW.ledger).where(
            F.col("outcome") == "completed"
        ),
        "units_returned": store.read(RETURNED_LINES),
        "units_ordered": store.read(PLACING.ledger).where(
            F.col("order_id").isNotNull()
        ),
        "pending_quantity": store.read("company_orders"),
    }
    totals = [
        df.groupBy("product_id").agg(F.sum("quantity").alias(name))
        for name, df in movements.items()
    ]
    products = store.read("products").withColumnRenamed("id", "product_id")
    return reduce(
        lambda acc, df: acc.join(df, "product_id", "left"), totals, products
    ).select(
        "product_id",
        or_zero("units_completed"),
        or_zero("units_returned"),
        or_zero("units_ordered"),
        F.col("current_stock").cast("bigint").alias("closing_stock"),
        or_zero("pending_quantity"),
    )
