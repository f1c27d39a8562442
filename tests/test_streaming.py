"""Streams give the batch result however their input is split, and across stops."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright import Store
from stockwright.crosschecks import load_crosscheck_sql
from stockwright.plans.files import SharedPath
from stockwright.registry import all_jobs
from stockwright.sources.schemas import table_path
from stockwright.streaming import requests, totals
from stockwright.streaming.runner import Pace
from stockwright.workflows.completion import complete_production
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_columns, assert_rows, connect_duckdb
from tests.support.serial import Shop
from tests.support.tables import to_arrow_table, request

pytestmark = pytest.mark.slow

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


def append_stream_file(source: str, table: str, rows: list[dict]) -> None:
    """Add a file to a streamed table in one step, dated after all earlier ones."""
    folder = Path(table_path(source, table))
    folder.mkdir(exist_ok=True)
    number = len(list(folder.iterdir()))
    hidden = folder / "_arriving"
    pq.write_table(to_arrow_table(table, rows), hidden)
    os.utime(hidden, (1e9 + number, 1e9 + number))
    hidden.rename(folder / f"{number}.parquet")


def split_into_four_files(table: str, rows: list[dict]) -> list[list[dict]]:
    """Requests arrive first in `seq` order, and some again later. Other rows arrive in any order."""
    if table != "requests":
        return [rows[n::4] for n in range(4)]
    rows, size = sorted(rows, key=lambda row: row["seq"]), len(rows) // 4 + 1
    return [
        rows[n * size : (n + 1) * size][::-1] + rows[: n * size : 5] for n in range(4)
    ]


@pytest.fixture
def with_stops(spark, export, output, monkeypatch):
    """Runs a stream over the awkward tables, stopping it once before a commit and once right after one."""
    publish = SharedPath.publish_text

    def stop_before(path, text):
        raise InterruptedError

    def stop_after(path, text):
        publish(path, text)
        raise InterruptedError

    def run(stream, *streamed: str):
        tables = generate_edge_case_tables(seed=1)
        source = export(**tables | dict.fromkeys(streamed))
        for n, stop in enumerate([stop_after, stop_before, None, None]):
            for table in streamed:
                append_stream_file(
                    source, table, split_into_four_files(table, tables[table])[n]
                )
            if stop:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(SharedPath, "publish_text", stop)
                    stream(spark, source, output, pace=ONE_FILE_PER_BATCH)
        result = stream(spark, source, output, pace=ONE_FILE_PER_BATCH)
        assert Store(spark, output).version == 4
        assert_columns(result, stream.__name__)
        return result

    return run


SQL_CROSSCHECKED_STREAMS = {
    totals.stream_monthly_sales: ["order_details"],
    totals.stream_daily_load: ["company_orders", "requests"],
    totals.stream_product_ratings: ["reviews"],
    totals.stream_forbidden_requests: ["requests"],
    requests.stream_order_lines: ["requests"],
}


@pytest.mark.parametrize(
    "stream", SQL_CROSSCHECKED_STREAMS, ids=lambda function: function.__name__
)
def test_interrupted_stream_matches_its_sql(with_stops, awkward, stream):
    expected = (
        connect_duckdb(awkward).sql(load_crosscheck_sql()[stream.__name__]).fetchall()
    )
    assert_rows(with_stops(stream, *SQL_CROSSCHECKED_STREAMS[stream]), expected)


def test_orders_carry_stock_load_and_ids_across_batches(
    spark, with_stops, awkward, output
):
    shop = Shop(awkward)
    assert_rows(
        with_stops(requests.stream_place_orders, "requests"),
        shop.apply("execute place_order"),
    )
    for name in ("products", "customer_orders", "order_details", "company_orders"):
        assert_rows(Store(spark, output).read(name), shop.tables[name].values())


def test_edits_carry_prices_across_batches(spark, with_stops, awkward, output):
    shop = Shop(awkward)
    outcomes = shop.apply("update products")
    refused = [row for row in outcomes if row["outcome"] != "updated"]

    def count(rows: list[dict], key: int) -> int:
        return sum(row["product_id"] == key for row in rows)

    expected = [
        (
            key,
            row["labor_price"],
            row["current_stock"],
            count(outcomes, key) - count(refused, key),
            count(refused, key),
        )
        for key, row in shop.products.items()
    ]
    assert_rows(with_stops(requests.stream_product_updates, "requests"), expected)
    assert_rows(
        Store(spark, output).read(requests.QUARANTINED_EDITS).select("seq", "outcome"),
        refused,
    )


def test_a_single_file_streams_like_a_batch(spark, source):
    assert_rows(
        requests.stream_place_orders(spark, source),
        Shop(source).apply("execute place_order"),
    )


def test_order_stream_notices_hours_freed_by_another_job(spark, export, output):
    source = export(
        customers=[{}], products=[{}], company_orders=[{"quantity": 160}], requests=None
    )
    order = request("execute place_order", customer_id=1, product_id=1, quantity=200)
    append_stream_file(
        source,
        "requests",
        [order, request("execute complete_production", company_order_id=1)],
    )
    requests.stream_place_orders(spark, source, output)
    complete_production(spark, source, output)
    append_stream_file(source, "requests", [order | {"seq": 3}])
    outcomes = requests.stream_place_orders(spark, source, output).select(
        "seq", "outcome"
    )
    assert_rows(outcomes, [(1, "capacity_exceeded"), (3, "production_ordered")])


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_a_missing_source_is_an_error(spark, tmp_path, output, name):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        all_jobs()[name](spark, str(tmp_path / "nowhere"), output)
    assert Store(spark, output).version == 0


@pytest.mark.parametrize(
    ("max_lateness", "records", "released"), [(None, 4, 2), ("3 days", 2, 1)]
)
def test_daily_load_keeps_one_record_per_production_order(
    spark, export, output, max_lateness, records, released
):
    source = export(products=[{}], company_orders=None, requests=None)
    # Order 2 is completed before it arrives, and order 1 long after.
    for order, day, completed in [(1, 1, None), (3, 20, 2), (2, 21, 2), (4, 24, 1)]:
        append_stream_file(
            source,
            "company_orders",
            [{"id": order, "quantity": 1, "order_date": date(2026, 1, day)}],
        )
        sent = {"company_order_id": completed, "sent_at": datetime(2026, 1, day)}
        append_stream_file(
            source, "requests", [request("execute complete_production", **sent)]
        )
    append_stream_file(
        source,
        "requests",
        [
            request(
                "execute complete_production",
                **sent | {"sent_at": datetime(2026, 1, 25)},
            )
        ],
    )
    loads = totals.stream_daily_load(
        spark, source, output, pace=ONE_FILE_PER_BATCH, max_lateness=max_lateness
    )
    assert_rows(
        loads.selectExpr("sum(booked_hours)", "sum(released_hours)"), [(4, released)]
    )
    state = f"{output}/_streams/{totals.DAILY_LOAD}"
    assert (
        spark.read.load(
            state, "statestore", joinSide="left" if max_lateness else "none"
        ).count()
        == records
    )
    operators = {
        row.operatorName for row in spark.read.load(state, "state-metadata").collect()
    }
    assert operators == {"symmetricHashJoin" if max_lateness else "stateStoreSave"}


def test_stream_that_starts_before_its_first_file(spark, export, output):
    source = export(products=[{}], reviews=None)
    Path(table_path(source, "reviews")).mkdir()
    assert totals.stream_product_ratings(spark, source, output).count() == 0
    append_stream_file(source, "reviews", [{"rating": 4}])
    assert (
        totals.stream_product_ratings(spark, source, output).first().latest_rating == 4
    )


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 4), ("3 days", 3)])
def test_late_requests_count_unless_a_limit_is_chosen(
    spark, export, output, max_lateness, counted
):
    source = export(requests=None)
    for seq, day in enumerate([20, 21, 19, 1]):
        append_stream_file(
            source,
            "requests",
            [request("select products", seq=seq, sent_at=datetime(2026, 1, day))],
        )
    counts = totals.stream_forbidden_requests(
        spark, source, output, pace=ONE_FILE_PER_BATCH, max_lateness=max_lateness
    )
    assert sum(row.request_count for row in counts.collect()) == counted


def test_a_stream_with_an_interval_picks_up_files_until_it_is_stopped(
    spark, export, output
):
    source = export(products=[{}], reviews=None)
    deadline = time.monotonic() + 120
    Path(table_path(source, "reviews")).mkdir()
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            totals.stream_product_ratings,
            spark,
            source,
            output,
            pace=Pace(interval="1 second"),
        )
        for version, rating in enumerate([5, 2], 1):
            append_stream_file(source, "reviews", [{"id": version, "rating": rating}])
            while (
                Store(spark, output).version < version
                and not running.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert_rows(running.result().drop("average_rating"), [(1, 2, 2)])
