"""Replay job that resolves each slice of the request log and commits the resulting changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.plans.lineage import scratch_space
from stockwright.plans.threads import map_concurrently
from stockwright.registry import job
from stockwright.replay import effects
from stockwright.replay.follow_ups import replay_reusing_ids
from stockwright.replay.ledgers import REPLAY_LEDGER, SLICE_SIZE, replay_in_slices
from stockwright.replay.outcomes import request_outcomes
from stockwright.replay.passes import settle
from stockwright.replay.slices import is_replayed, prepare_slice
from stockwright.sources.changes import append
from stockwright.sources.inserts import assign_ids, highest_id
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Tables
from stockwright.workflows.runner import read_request_log

_OUTCOME_COLUMNS = (
    "seq",
    "action_name",
    "object_name",
    "outcome",
    "new_id",
    "unit_price",
)
_GROWING_TABLES = (
    "products",
    "customers",
    "addresses",
    "customer_orders",
    "order_details",
    "company_orders",
)


@job
def replay_request_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None,
    slice_size: int = SLICE_SIZE,
    capacity: int = policy.DAILY_CAPACITY_HOURS,
    reuse_ids: bool = False,
) -> DataFrame:
    """Rebuild the database by applying every logged procedure call and edit in arrival order.

    Returns each request's outcome, the `new_id` of the row it created and the `unit_price` charged
    or quoted. The rules match the individual workflows, except that ids are never reused, even after
    a row is deleted. Deletes are rejected while other rows reference the target row. Each slice of
    the log is committed as one version of `output`, and an interrupted replay resumes after the last
    committed slice.

    With `reuse_ids`, each new id is the table's current maximum id plus one, which requires more
    passes. `replay_follow_ups` can then continue in the same `output` once the follow-ups arrive.
    """
    store = open_output(spark, output, REPLAY_LEDGER).start_from(source)
    log = read_request_log(spark, source, requests).where(is_replayed())
    if reuse_ids:
        ledger_df = replay_reusing_ids(store, log, None, slice_size, capacity)
        return ledger_df.where(is_replayed()).select(*_OUTCOME_COLUMNS)
    return replay_in_slices(
        store, REPLAY_LEDGER, log, slice_size, partial(_replay_slice, store, capacity)
    )


def _replay_slice(store: Store, capacity: int, log: DataFrame) -> None:
    tables = Tables(store.read)
    with scratch_space(store.spark):
        batch = prepare_slice(
            tables, log, _get_id_high_water_marks(store, tables)
        ).with_log(log)
        resolved = settle(batch, capacity)
        priced = effects.price(tables, batch, resolved)
        priced = priced._replace(
            new_lines=_assign_line_ids(
                priced.new_lines, batch.highest_ids["order_details"]
            )
        )
        upserts = effects.inserts_and_updates(tables, resolved, priced)
        changes = [*upserts, *effects.removals(batch, resolved)]
        ledger_change = append(REPLAY_LEDGER, request_outcomes(batch, resolved, priced))
        store.commit(
            [ledger_change, *changes],
            highest_ids=_get_id_high_water_marks(store, tables.after(upserts)),
        )


def _assign_line_ids(lines_df: DataFrame, max_id: int) -> DataFrame:
    return assign_ids(
        lines_df.withColumn("place", F.struct("turn", "seq")),
        F.lit(True),
        "place",
        {"id": max_id},
    )


def _get_id_high_water_marks(store: Store, tables: Tables) -> dict[str, int]:
    saved_marks = store.marks.get("highest_ids", {})
    current_max_ids = map_concurrently(
        store.spark, highest_id, [tables[name] for name in _GROWING_TABLES]
    )
    return {
        name: max(max_id, saved_marks.get(name, max_id))
        for name, max_id in zip(_GROWING_TABLES, current_max_ids)
    }
