"""Streaming aggregations. Each micro-batch upserts only the groups that it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import production_hours
from stockwright.functions.periods import to_utc_instant, hour_start
from stockwright.operators.access import access_decision, normalize_role
from stockwright.operators.reviews import average_rating, aggregate_ratings
from stockwright.publishing.monthly_table import (
    GROUP,
    MONTHLY_SALES,
    apply_deltas,
    aggregate_monthly_totals,
)
from stockwright.registry import job
from stockwright.sources.changes import Change, upsert
from stockwright.sources.requests import COMPLETE_PRODUCTION
from stockwright.sources.store import open_output
from stockwright.sources.tables import open_tables
from stockwright.streaming.production import (
    extract_movements,
    track_order_state,
    watermarked_movements,
)
from stockwright.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

DAILY_LOAD = "daily_load"
PRODUCT_RATINGS = "product_ratings"
HOURLY_REQUESTS = "hourly_requests"


@job
def stream_monthly_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly sales as order lines arrive. A late-arriving line still updates its order's month."""
    store = open_output(spark, output, MONTHLY_SALES)

    def build_changes(batch: DataFrame) -> list[Change]:
        deltas = aggregate_monthly_totals(
            open_tables(spark, source).replacing(order_details=batch)
        )
        return [
            upsert(
                MONTHLY_SALES, apply_deltas(store, MONTHLY_SALES, GROUP, deltas), *GROUP
            )
        ]

    order_lines = read_stream(spark, source, "order_details", pace)
    run_stream(order_lines, store, MONTHLY_SALES, build_changes, pace, read_once=True)
    return store.read(MONTHLY_SALES).select(*GROUP, "total_quantity", "total_revenue")


@job
def stream_daily_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    max_lateness: str | None = None,
) -> DataFrame:
    """Update each day's booked factory hours as production orders are opened and completed.

    A completion releases its order's hours exactly once, against the order date, regardless of which
    event arrives first. This requires one state record per production order, unless `max_lateness`
    (such as "90 days") sets a watermark to evict old state. A completion then counts only if it was sent
    within that interval of the order date and neither event arrives later than the watermark allows.
    """
    store = open_output(spark, output, DAILY_LOAD)
    completions = read_stream(spark, source, "requests", pace).where(
        COMPLETE_PRODUCTION.matches()
    )
    orders = read_stream(spark, source, "company_orders", pace)

    def build_changes(batch: DataFrame) -> list[Change]:
        hours = production_hours(F.col("quantity"))
        is_released = F.col("released")
        deltas = (
            (batch if max_lateness else extract_movements(batch))
            .join(
                open_tables(spark, source).keyed("products", "production_time_hours"),
                "product_id",
            )
            .groupBy("order_date")
            .agg(
                F.sum(F.when(is_released, 0).otherwise(hours)).alias("booked_hours"),
                F.sum(F.when(is_released, hours).otherwise(0)).alias("released_hours"),
            )
            .withColumn("load_hours", F.col("booked_hours") - F.col("released_hours"))
        )
        return [
            upsert(
                DAILY_LOAD,
                apply_deltas(store, DAILY_LOAD, ["order_date"], deltas),
                "order_date",
            )
        ]

    if max_lateness:
        run_stream(
            watermarked_movements(orders, completions, max_lateness),
            store,
            DAILY_LOAD,
            build_changes,
            pace,
        )
    else:
        run_stream(
            track_order_state(orders, completions),
            store,
            DAILY_LOAD,
            build_changes,
            pace,
            "update",
        )
    return store.read(DAILY_LOAD)


@job
def stream_product_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each reviewed product's star rating as reviews arrive.

    The state holds exact sums, so the mean is rounded only once. The latest review is the one with the
    highest id, regardless of arrival order.
    """
    store = open_output(spark, output, PRODUCT_RATINGS)
    totals = aggregate_ratings(
        read_stream(spark, source, "reviews", pace),
        F.max_by("rating", "id").alias("latest_rating"),
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        matched = batch.join(open_tables(spark, source).keyed("products"), "product_id")
        ratings = matched.select(
            "product_id", "review_count", average_rating(), "latest_rating"
        )
        return [upsert(PRODUCT_RATINGS, ratings, "product_id")]

    run_stream(totals, store, PRODUCT_RATINGS, build_changes, pace, "update")
    return store.read(PRODUCT_RATINGS)


@job
def stream_forbidden_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    max_lateness: str | None = None,
) -> DataFrame:
    """Count total and forbidden requests per hour and role as they are logged.

    Redelivered requests are deduplicated, and unknown roles are counted as `other`. Deduplication
    keeps every `seq` in state, unless `max_lateness` (such as "7 days") sets a watermark to evict
    old entries, at the cost of dropping requests that arrive later than that.
    """
    store = open_output(spark, output, HOURLY_REQUESTS)
    requests = read_stream(spark, source, "requests", pace).select(
        "seq",
        to_utc_instant("sent_at").alias("event_time"),
        hour_start("sent_at").alias("hour_start"),
        normalize_role().alias("role_name"),
        (access_decision() != "allowed").alias("forbidden"),
    )
    if max_lateness:
        requests = requests.withWatermark("event_time", max_lateness)
    key = ["hour_start", "role_name"]
    counts = (
        requests.dropDuplicates(["seq", "event_time"])
        .groupBy(key)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("forbidden").alias("forbidden_count"),
        )
    )
    run_stream(
        counts,
        store,
        HOURLY_REQUESTS,
        lambda batch: [upsert(HOURLY_REQUESTS, batch, *key)],
        pace,
        "update",
    )
    return store.read(HOURLY_REQUESTS)
