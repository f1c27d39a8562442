"""Applies workflows to a store, processing each request exactly once.

A workflow's *ledger* is a table with one row per processed request, accepted or rejected, holding the
original arguments and the outcome. It is committed atomically with the changed tables, and requests
already in it are skipped. Processing is therefore idempotent, both on a rerun after an interruption
and when a later batch repeats a request.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.rules import is_column_assigned
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.sources.changes import Change, append, upsert
from stockwright.sources.requests import PLACE_ORDER, RequestKind
from stockwright.sources.schemas import schema_of
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Tables, open_tables


class Decision(NamedTuple):
    """The outcome of each request and the resulting table changes."""

    outcomes: DataFrame
    changes: list[Change]


class Workflow(NamedTuple):
    """`decide(tables, requests)` handles deduplicated requests of one kind from `log`; `ledger` stores the outcomes."""

    kind: RequestKind
    ledger: str
    decide: Callable[[Tables, DataFrame], Decision]
    log: str = "requests"


def get_unprocessed_requests(
    store: Store, workflow: Workflow, request_log: DataFrame
) -> DataFrame:
    """Return the deduplicated requests in `request_log` that the workflow has not yet applied to this store."""
    requests = workflow.kind.distinct(request_log)
    if workflow.ledger not in store:
        return requests
    # The lower bound on `seq` lets predicate pushdown skip the older row groups of a large ledger.
    processed = store.read(workflow.ledger).where(
        F.col("seq") >= request_log.agg(F.min("seq")).first()[0]
    )
    return requests.join(processed, "seq", "left_anti")


def plan_changes(
    store: Store, request_log: DataFrame, *workflows: Workflow
) -> list[Change]:
    """Compute the changes from applying the workflows in order. Each sees the effects of the previous ones."""
    tables, changes = Tables(store.read), []
    for workflow in workflows:
        requests = materialize(get_unprocessed_requests(store, workflow, request_log))
        if workflow.ledger in store and requests.isEmpty():
            continue
        decision = workflow.decide(tables, requests)
        changes += [*decision.changes, append(workflow.ledger, decision.outcomes)]
        tables = tables.after(decision.changes)
    return changes


def read_request_log(
    spark: SparkSession, source: str, log_path: str | None, table: str = "requests"
) -> DataFrame:
    """Read the Parquet request log at `log_path`, falling back to the one in `source`.

    An order's omitted discount defaults to 0, while an explicit null is preserved. The discount counts as
    omitted if the log lacks the column or, in a follow-up log, if it is not listed in `column_names`.
    """
    if log_path is None:
        return open_tables(spark, source)[table]
    columns = spark.read.parquet(log_path).columns
    is_omitted = (
        ~is_column_assigned("discount")
        if {"origin_seq", "discount"} <= set(columns)
        else F.lit("discount" not in columns)
    )
    request_log = spark.read.schema(schema_of(table)).parquet(log_path)
    return request_log.withColumn(
        "discount",
        F.when(PLACE_ORDER.matches() & is_omitted, 0).otherwise(F.col("discount")),
    )


def run(
    spark: SparkSession,
    source: str,
    output: str | None,
    log_path: str | None,
    *workflows: Workflow,
) -> Store:
    """Apply workflows to `output` in a single commit, initializing it from `source` if it is new."""
    store = open_output(spark, output, workflows[-1].ledger).start_from(source)
    with scratch_space(spark):
        if changes := plan_changes(
            store,
            read_request_log(spark, source, log_path, workflows[0].log),
            *workflows,
        ):
            store.commit(changes)
    return store


def update_rows(tables: Tables, table: str, updates: DataFrame) -> Change:
    """Build an upsert that overwrites the columns in `updates`, matching rows on `id`. Unknown ids are ignored."""
    existing = tables[table].drop(*(name for name in updates.columns if name != "id"))
    return upsert(
        table, existing.join(updates, "id").select(tables[table].columns), "id"
    )


def restock(tables: Tables, quantities: DataFrame) -> Change:
    """Build an upsert that adds each row's `quantity` to its product's stock, widening the stock to bigint."""
    deltas = quantities.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("quantity").alias("added")
    )
    products = (
        tables["products"]
        .join(deltas, "id")
        .withColumn("current_stock", F.col("current_stock") + F.col("added"))
    )
    return upsert("products", products.drop("added"), "id")
