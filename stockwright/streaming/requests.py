"""Streaming workflows: each micro-batch of requests is applied on top of the previous batches' results.

All state lives in the store, whose ledgers make processing idempotent when a request is redelivered.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.money import line_net
from stockwright.functions.numbers import production_hours, or_zero
from stockwright.operators.costing import priced_products, snapshot_line_prices
from stockwright.plans.lineage import materialize
from stockwright.registry import job
from stockwright.sources.changes import Change, append, replace
from stockwright.sources.requests import INSERT_ORDER_LINES
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Tables
from stockwright.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from stockwright.workflows.order_lines import line_fault, with_known_parents
from stockwright.workflows.ordering import PLACING, OrderBook, decide_orders
from stockwright.workflows.product_edits import EDITING_PRODUCTS, decide_edits
from stockwright.workflows.runner import Decision, Workflow, plan_changes

ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"
QUARANTINED_EDITS = "quarantined_edits"
DAILY_LOAD_STATE = "carried_load"
MAX_IDS_STATE = "carried_ids"

# Maximum number of requests in a batch for its lookup keys to be broadcast.
SMALL_BATCH_THRESHOLD = 1_000_000
# Join keys for each lookup table, as (table column, request column).
_LOOKUP_KEYS = {
    "products": ("id", "product_id"),
    "product_elements": ("product_id", "product_id"),
    "customers": ("id", "customer_id"),
    "customer_orders": ("id", "order_id"),
}


def _run_request_stream(
    store: Store, source: str, workflow: Workflow, pace: Pace
) -> DataFrame:
    """Apply a workflow to each micro-batch of its requests and return its ledger."""
    request_stream = read_stream(store.spark, source, "requests", pace).where(
        workflow.kind.matches()
    )
    run_stream(
        request_stream,
        store,
        workflow.ledger,
        lambda batch: plan_changes(store, batch, workflow),
        pace,
    )
    return store.read(workflow.ledger)


def _prune_tables_for_batch(requests: DataFrame, tables: Tables) -> Tables:
    """Filter the lookup tables to the keys that a small batch references, to avoid shuffling them in full."""
    if requests.count() > SMALL_BATCH_THRESHOLD:
        return tables
    pruned = {}
    for name, (table_key, request_key) in _LOOKUP_KEYS.items():
        if request_key in requests.columns:
            lookup_ids = F.broadcast(
                requests.select(F.col(request_key).alias("named_id"))
            )
            pruned[name] = tables[name].join(
                lookup_ids, F.col(table_key) == F.col("named_id"), "left_semi"
            )
    return tables.replacing(**pruned)


def _validate_lines(tables: Tables, requests: DataFrame) -> Decision:
    tables = _prune_tables_for_batch(requests, tables)
    outcome = line_fault(duplicate=F.lit(False)).otherwise("accepted")
    validated = materialize(
        with_known_parents(tables, requests).select(
            *requests.columns, outcome.alias("outcome")
        )
    )
    prices = priced_products(tables).select("product_id", "current_price")
    is_valid = F.col("outcome") == "accepted"
    accepted = materialize(snapshot_line_prices(validated.where(is_valid), prices))
    rejected = validated.where(~is_valid)
    return Decision(
        accepted.unionByName(rejected),
        [
            append(ACCEPTED_LINES, accepted.drop("outcome")),
            append(QUARANTINED_LINES, rejected),
        ],
    )


@job
def stream_order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and price each requested order line independently as it arrives.

    Valid lines are appended to `accepted_lines` with a snapshot of their price, and invalid lines to
    `quarantined_lines` with the rejection reason.
    """
    workflow = Workflow(INSERT_ORDER_LINES, "screened_line_outcomes", _validate_lines)
    store = open_output(spark, output, workflow.ledger).start_from(source)
    is_accepted = F.col("outcome") == "accepted"
    return _run_request_stream(store, source, workflow, pace).select(
        "seq",
        "outcome",
        F.when(is_accepted, F.col("unit_price")).alias("unit_price"),
        F.when(is_accepted, line_net()).alias("line_total"),
    )


def _load_order_book(store: Store) -> OrderBook | None:
    """Load the previous batch's order book. Return None if it is missing or another job has committed since."""
    if MAX_IDS_STATE not in store:
        return None
    max_ids = store.read(MAX_IDS_STATE).first().asDict()
    is_current = max_ids.pop("store_version") == store.version
    return OrderBook(store.read(DAILY_LOAD_STATE), max_ids) if is_current else None


def _build_state_changes(
    store: Store, order_book: OrderBook, outcomes: DataFrame
) -> list[Change]:
    new_load = outcomes.where(F.col("shortfall") > 0).select(
        "order_date", production_hours(F.col("shortfall"))
    )
    daily_load = (
        order_book.daily_load.union(new_load)
        .groupBy("order_date")
        .agg(F.sum("load_hours").alias("load_hours"))
    )
    max_ids = outcomes.agg(
        F.lit(store.version + 1).alias("store_version"),
        *(
            F.coalesce(F.max(name), F.lit(max_id)).alias(name)
            for name, max_id in order_book.highest_ids.items()
        ),
    )
    return [replace(DAILY_LOAD_STATE, daily_load), replace(MAX_IDS_STATE, max_ids)]


def _place_orders_with_state(
    store: Store, capacity: int, tables: Tables, requests: DataFrame
) -> Decision:
    order_book = _load_order_book(store) or OrderBook.of(tables)
    outcomes, changes = decide_orders(
        _prune_tables_for_batch(requests, tables), requests, capacity, order_book
    )
    return Decision(
        outcomes, changes + _build_state_changes(store, order_book, outcomes)
    )


@job
def stream_place_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    capacity: int = policy.DAILY_CAPACITY_HOURS,
) -> DataFrame:
    """Place orders as they arrive, with the same outcomes as `place_orders` regardless of batch boundaries.

    Daily loads and maximum ids are persisted between batches, so only the first batch scans the
    order tables. Apart from redeliveries, requests are expected to arrive in `seq` order.
    """
    store = open_output(spark, output, PLACING.ledger).start_from(source)
    workflow = PLACING._replace(
        decide=partial(_place_orders_with_state, store, capacity)
    )
    outcomes = _run_request_stream(store, source, workflow, pace)
    return outcomes.select("seq", "outcome", "order_id", "shortfall", "stock_after")


def _edit_and_quarantine(tables: Tables, requests: DataFrame) -> Decision:
    outcomes, changes = decide_edits(
        _prune_tables_for_batch(requests, tables), requests
    )
    return Decision(
        outcomes,
        [
            *changes,
            append(QUARANTINED_EDITS, outcomes.where(F.col("outcome") != "updated")),
        ],
    )


@job
def stream_product_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply price and stock edits as they arrive; return each product's current values and edit counts.

    Validation rules match `update_products`, and rejected edits are appended to `quarantined_edits`.
    Apart from redeliveries, requests are expected to arrive in `seq` order.
    """
    store = open_output(spark, output, EDITING_PRODUCTS.ledger).start_from(source)
    outcomes = _run_request_stream(
        store, source, EDITING_PRODUCTS._replace(decide=_edit_and_quarantine), pace
    )
    is_updated = F.col("outcome") == "updated"
    edit_counts = outcomes.groupBy("product_id").agg(
        F.count_if(is_updated).alias("accepted_edits"),
        F.count_if(~is_updated).alias("rejected_edits"),
    )
    return (
        Tables(store.read)
        .keyed("products", "labor_price", "current_stock")
        .join(edit_counts, "product_id", "left")
        .select(
            "product_id",
            "labor_price",
            "current_stock",
            or_zero("accepted_edits"),
            or_zero("rejected_edits"),
        )
    )
