"""Tests for the files, tables and SQL catalogs that the publishing jobs produce."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwright import Store, open_tables
from stockwright.crosschecks import load_crosscheck_sql
from stockwright.operators.sales import monthly_sales
from stockwright.publishing.catalog import deploy_sql_catalog, register_catalog
from stockwright.publishing.clustered import ACCESS_PATHS, write_clustered_tables
from stockwright.publishing.extracts import publish_role_extracts
from stockwright.publishing.monthly_table import (
    GROUP,
    MONTHLY_SALES,
    refresh_monthly_sales,
)
from stockwright.publishing.reports import REPORTS, publish_reports
from stockwright.sources.schemas import EXPORTED_TABLES
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows, connect_duckdb
from tests.support.tables import read_rows, request, write_tables


def run_crosscheck_sql(source: str, name: str) -> list[tuple]:
    return connect_duckdb(source).sql(load_crosscheck_sql()[name]).fetchall()


def list_parquet_files(output: str, name: str) -> list[Path]:
    return sorted(Path(output, name).rglob("*.parquet"))


def assert_readable_by_spark_and_arrow(spark, path: str, expected: list) -> None:
    assert_rows(spark.read.parquet(path), expected)
    assert_rows(
        spark.read.parquet(path, recursiveFileLookup=True),
        pq.read_table(path).to_pylist(),
    )


def test_reports_are_complete_sorted_and_overwritten_on_rerun(
    spark, tiny, awkward, output, many_blocks
):
    publish_reports(spark, awkward, output)
    publish_reports(spark, tiny, output)
    for report in REPORTS:
        assert_readable_by_spark_and_arrow(
            spark,
            f"{output}/{report.__name__}",
            run_crosscheck_sql(tiny, report.__name__),
        )
    for name, columns, descending in [
        ("purchase_history", ["order_date"], True),
        ("production_schedule", ["order_date"], False),
        ("production_cost_by_category", ["order_year", "order_month"], True),
    ]:
        files = [
            pq.read_table(path, columns=columns)
            for path in list_parquet_files(output, name)
        ]
        sort_keys = [[*row.values()] for file in files for row in file.to_pylist()]
        assert sort_keys == sorted(sort_keys, reverse=descending)


def test_clustered_tables_round_trip_and_enable_data_skipping(
    spark, tiny, sample, output
):
    write_clustered_tables(spark, tiny, output)
    write_clustered_tables(spark, sample, output, rows_per_file=400)
    for table, columns in ACCESS_PATHS.items():
        rows, files = read_rows(sample, table), [
            pq.read_table(path) for path in list_parquet_files(output, table)
        ]
        assert files[0].column_names == list(EXPORTED_TABLES[table])
        assert_readable_by_spark_and_arrow(spark, f"{output}/{table}", rows)
        for column in columns:
            ranges = [
                (min(values), max(values))
                for file in files
                if (values := file[column].to_pylist())
            ]
            keys = {row[column] for row in rows}
            avg_files_scanned = sum(
                low <= key <= high for key in keys for low, high in ranges
            ) / len(keys)
            assert avg_files_scanned <= 2 * len(files) ** (1 - 1 / len(columns)), (
                table,
                column,
            )


@pytest.fixture(scope="module", params=["registered in it", "deployed by another"])
def sql_session(spark, tiny, awkward, request):
    session = spark.newSession()
    if request.param == "registered in it":
        register_catalog(session, tiny)
        register_catalog(session, awkward)
    else:
        deploy_sql_catalog(spark, tiny, database="lasting")
        deploy_sql_catalog(spark, open_tables(spark, awkward), database="lasting")
        session.sql("USE lasting")
    return session


def test_sql_functions_work_in_aggregates_and_on_literals(sql_session, awkward):
    total_spent_df = sql_session.sql("""
        SELECT c.id, sum(order_value(o.id)) FROM customers c LEFT JOIN customer_orders o ON o.customer_id = c.id
        GROUP BY c.id
    """)
    assert_rows(total_spent_df, run_crosscheck_sql(awkward, "customer_total_spent"))
    assert_rows(sql_session.sql("SELECT stock_coverage_days(-1)"), [(9999,)])


def test_incremental_refresh_matches_full_recompute(spark, export, output, tmp_path):
    tables = generate_edge_case_tables(seed=4)
    for request_rows in (
        tables["requests"][::2],
        tables["requests"],
        tables["requests"],
    ):
        refresh_monthly_sales(
            spark, export(**tables | {"requests": request_rows}), output
        )
    cancelled_ids = {
        row["order_id"]
        for row in tables["requests"]
        if row["object_name"] == "cancel_order"
    }
    remaining_orders = [
        row for row in tables["customer_orders"] if row["id"] not in cancelled_ids
    ]
    expected = run_crosscheck_sql(
        write_tables(
            tmp_path / "afresh", **tables | {"customer_orders": remaining_orders}
        ),
        "monthly_sales",
    )

    store = Store(spark, output)
    assert store.version == 3
    assert_rows(
        store.read(MONTHLY_SALES).select(*GROUP, "total_quantity", "total_revenue"),
        expected,
    )


def test_cancelling_large_order_preserves_revenue_precision(spark, export):
    source = export(
        products=[{}],
        customer_orders=[{}, {}],
        order_details=[
            {"order_id": 1, "unit_price": 1e17},
            {"order_id": 2, "unit_price": 0.07},
        ],
        requests=[request("execute cancel_order", order_id=1)],
    )
    assert refresh_monthly_sales(spark, source).first().total_revenue == 0.07
