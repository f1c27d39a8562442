"""Bulk workflows produce the same outcomes and tables as applying their requests sequentially."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwright import Store, open_tables
from stockwright.operators.orders import order_value
from stockwright.sources.profile import scan_typed_tables
from stockwright.workflows.completion import complete_production
from stockwright.workflows.settlement import settle_request_batch
from tests.support.compare import assert_rows
from tests.support.serial import Shop
from tests.support.tables import request


def assert_tables(store: Store, reference_shop: Shop, table_names: str):
    for table_name in table_names.split():
        assert_rows(store.read(table_name), reference_shop.tables[table_name].values())


def order(quantity: int, product_id: int = 1, **extra_fields) -> dict:
    return request(
        "execute place_order",
        customer_id=1,
        product_id=product_id,
        quantity=quantity,
        discount=0,
        **extra_fields
    )


def collect_outcomes(result_df) -> list[str]:
    return [row.outcome for row in result_df.orderBy("seq").collect()]


def test_stock_can_exceed_int32_max(spark, export, output):
    int32_max = 2**31 - 1
    source = export(
        products=[{"current_stock": int32_max}],
        company_orders=[{"quantity": int32_max}],
        requests=[request("execute complete_production", company_order_id=1)],
    )
    assert (
        complete_production(spark, source, output).first().stock_after == 2 * int32_max
    )
    assert open_tables(spark, output)["products"].first().current_stock == 2 * int32_max
    row_counts_df = (
        scan_typed_tables(spark, output)
        .where("row_count > 0")
        .select("table_name", "row_count")
        .distinct()
    )
    assert_rows(row_counts_df, [("products", 1)])
