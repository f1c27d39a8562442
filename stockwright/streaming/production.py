"""Matches streams of production orders and completions using only Spark's built-in stateful operators.

Both matching strategies produce *movements*, `(product_id, quantity, order_date, released)`: one when an
order is opened, and a second once it has also been completed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.periods import to_utc_instant, start_of_day

_WORK_COLUMNS = ["product_id", "quantity", "order_date"]
_COUNT_COLUMNS = ["openings", "completions"]


def track_order_state(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Build an update-mode stream that keeps one small state record per production order.

    Each micro-batch contains the updated records plus the input events with their counts negated.
    Summing them recovers the previous counts, so `extract_movements` can be stateless.
    """
    completed = completions.select(
        F.col("company_order_id").alias("id"), F.lit(1).alias("completions")
    ).dropna()
    events = orders.select(
        "id", *_WORK_COLUMNS, F.lit(1).alias("openings")
    ).unionByName(completed, allowMissingColumns=True)
    count_exprs = (F.count(name).alias(name) for name in _COUNT_COLUMNS)
    order_state = events.groupBy("id").agg(
        *(F.max(name).alias(name) for name in _WORK_COLUMNS), *count_exprs
    )
    negated_events = events.select(
        "id", *((-F.col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return order_state.unionByName(negated_events, allowMissingColumns=True)


def extract_movements(batch: DataFrame) -> DataFrame:
    """Extract the new movements from one micro-batch of `track_order_state`."""
    transitions = batch.groupBy("id").agg(
        *(F.max(name).alias(name) for name in (*_WORK_COLUMNS, *_COUNT_COLUMNS)),
        *(F.sum(name).alias(f"earlier_{name}") for name in _COUNT_COLUMNS),
    )
    is_released = F.least(*_COUNT_COLUMNS) > 0
    was_released = F.least("earlier_openings", "earlier_completions") > 0
    is_newly_opened = (F.col("openings") > 0) & (F.col("earlier_openings") == 0)
    candidates = transitions.withColumn("released", F.explode(F.lit([False, True])))
    should_emit = F.when(F.col("released"), is_released & ~was_released).otherwise(
        is_newly_opened
    )
    return candidates.where(should_emit).select(*_WORK_COLUMNS, "released")


def watermarked_movements(
    opened: DataFrame, completions: DataFrame, max_lateness: str
) -> DataFrame:
    """Build append-mode movements with bounded state. Completions must be within `max_lateness` of the order date."""
    orders = opened.select(
        "id",
        *_WORK_COLUMNS,
        to_utc_instant(start_of_day(F.col("order_date"))).alias("opened_at"),
    )
    completed = completions.select(
        "company_order_id", to_utc_instant("sent_at").alias("sent_at")
    ).dropna()
    orders = orders.withWatermark("opened_at", max_lateness)
    completed = completed.withWatermark("sent_at", max_lateness)
    tolerance = F.expr(f"INTERVAL {max_lateness}")
    in_time_range = F.col("sent_at").between(
        F.col("opened_at") - tolerance, F.col("opened_at") + tolerance
    )
    released = orders.join(
        completed,
        (F.col("id") == F.col("company_order_id")) & in_time_range,
        "left_semi",
    )
    return opened.select(*_WORK_COLUMNS, F.lit(False).alias("released")).union(
        released.select(*_WORK_COLUMNS, F.lit(True))
    )
