"""Tests that the CLI forwards paths and options to the jobs."""

from datetime import date

import pytest

from stockwright import Store, cli
from tests.support.compare import assert_rows
from tests.support.tables import request


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_analytics_job_prints_and_stores_result(spark, export, output, capsys):
    source = export(customers=[{}], customer_orders=[{"order_date": date(2025, 1, 1)}])
    cli.main(
        [
            "days_since_last_order",
            source,
            "--output",
            output,
            "--as-of",
            "2025-01-31T08:00",
        ]
    )
    assert " 30|" in capsys.readouterr().out
    assert_rows(Store(spark, output).read("days_since_last_order"), [(1, 30)])


def test_streaming_job_accepts_batch_size_and_job_options(spark, export, output):
    order = request("execute place_order", customer_id=1, product_id=1, quantity=200)
    source = export(customers=[{}], products=[{}], requests=[order])
    cli.main(
        [
            "stream_place_orders",
            source,
            "--output",
            output,
            "--capacity",
            "200",
            "--max-files-per-batch",
            "1",
        ]
    )
    assert Store(spark, output).read("company_orders").first().quantity == 200


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "settle_request_batch" in capsys.readouterr().out
