"""Scalability tests covering query plans, data skew handling and cleanup."""

import math
import pickle
import random
import re
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwright import open_tables
from stockwright.crosschecks import load_crosscheck_sql
from stockwright.plans.joins import lookup_join
from stockwright.registry import all_jobs
from stockwright.sources.schemas import INPUT_TABLES, table_path
from tests.support.compare import assert_rows, connect_duckdb

JOBS = all_jobs()
ANALYTICS = [
    name for name, function in JOBS.items() if ".operators." in function.__module__
]

# Disable broadcast joins and lower the AQE thresholds so Spark plans small test tables like large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def hot_product(spark, sample, tmp_path_factory) -> str:
    """Write a skewed copy of the sample dataset, with a third of all `product_id` values set to 1."""
    output_dir = str(tmp_path_factory.mktemp("hot"))
    tables = open_tables(spark, sample)
    for name, columns in INPUT_TABLES.items():
        df = tables[name]
        if "product_id" in columns:
            is_hot = F.pmod(F.hash(df.columns[0]), F.lit(3)) == 0
            df = df.withColumn(
                "product_id", F.when(is_hot, 1).otherwise(F.col("product_id"))
            )
        df.repartition(4).write.parquet(table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_avoid_cross_joins_and_row_wise_python_udfs(
    spark, tiny, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, tiny), capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_purchase_history_does_not_shuffle_line_id(spark, tiny, capsys):
    plan = get_query_plan(JOBS["purchase_history"](spark, tiny), capsys, "formatted")
    assert "Exchange" in plan and "line_id" not in plan


def test_purchase_history_sorts_large_order_across_partitions(
    spark, export, many_blocks
):
    products = [{"product_name": f"Stool {n}"} for n in range(4)]
    lines = [{"product_id": 1 + n % 4, "quantity": 1 + n % 25} for n in range(800)]
    source = export(
        customers=[{}], customer_orders=[{}], products=products, order_details=lines
    )
    partition_ids = [
        pid
        for (pid,) in JOBS["purchase_history"](spark, source)
        .select(F.spark_partition_id())
        .collect()
    ]
    assert (
        len(partition_ids) == len(lines)
        and max(map(partition_ids.count, set(partition_ids))) < len(lines) / 4
    )


def test_purchase_history_keeps_nulls_and_duplicates_and_sorts_newest_first(
    spark, export, many_blocks
):
    source = export(
        customers=[{}, {"first_name": None}],
        products=[{}, {"product_name": None}, {"id": 1}],
        customer_orders=[
            {},
            {"order_date": None},
            {"customer_id": 2, "order_date": date(2025, 6, 1)},
        ],
        order_details=[
            {},
            {"id": 1},
            {"id": None, "discount": None},
            {"product_id": None},
        ]
        + [{"order_id": order_id, "product_id": 2} for order_id in (2, 3, None)],
    )
    history_df = JOBS["purchase_history"](spark, source)
    assert [row.order_date for row in history_df.collect()] == [
        date(2025, 6, 1),
        *[date(2025, 5, 12)] * 6,
        None,
    ]
    assert_rows(
        history_df,
        connect_duckdb(source)
        .sql(load_crosscheck_sql()["purchase_history"])
        .fetchall(),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny, capsys):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(JOBS["best_sellers_by_category"](spark, tiny), capsys),
    )


@pytest.mark.parametrize(
    "name", ["order_lines_summary", "weekly_category_sales", "product_reviews"]
)
def test_hot_product_triggers_skew_join(spark, hot_product, settings, capsys, name):
    settings(NO_BROADCAST_CONF)
    result_df = JOBS[name](spark, hot_product)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_lookup_join_handles_skew_where_plain_join_does_not(
    spark, hot_product, settings, capsys
):
    settings(NO_BROADCAST_CONF)
    lines_df = open_tables(spark, hot_product)["order_details"]
    counts_df = lines_df.groupBy("product_id").count()
    for joined_df, expect_skew_join in [
        (lines_df.join(counts_df, "product_id"), False),
        (lookup_join(lines_df, counts_df, "product_id"), True),
    ]:
        joined_df.collect()
        assert ("skew=true" in get_query_plan(joined_df, capsys)) == expect_skew_join


# Prices that fall on, or one ULP either side of, the boundaries of each other's price bands.
edge_prices = st.sampled_from(
    [-4.5, 1.7e308]
    + [
        math.nextafter(p, target)
        for p in (0.0, 0.1, 0.3, 1.0, 3.0, 6.0, 10.0, 20.0, 100.0)
        for target in (-1, p, 999)
    ]
)


def test_unshipped_orders_avoids_sorting_lines_and_broadcasting_customers(
    spark, export, settings, capsys
):
    source = export(
        customer_orders=[{}], order_details=[{}], products=[{}], addresses=[{}]
    )
    assert "BroadcastHashJoin [customer_id" not in get_query_plan(
        JOBS["unshipped_orders"](spark, source), capsys
    )
    settings(NO_BROADCAST_CONF)
    assert "SortMergeJoin [order_id" not in get_query_plan(
        JOBS["unshipped_orders"](spark, source), capsys
    )
