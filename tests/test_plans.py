"""Tests of the distributed primitives against brute-force results, with input spread over many partitions."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwright.plans import cooccurrence
from stockwright.plans.graphs import connected_components
from stockwright.plans.heavy_hitters import heavy_hitters
from stockwright.plans.joins import flag_existing_keys
from stockwright.plans.lineage import get_shared_folder
from stockwright.plans.ordered import forward_fill_previous, number_rows, running_total
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_blocks")

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
# Rows of (key, position, amount), skewed towards key 0.
sequence_rows = st.lists(
    st.tuples(
        st.sampled_from([0, 0, 0, 1, 2]),
        st.integers(-(2**62), 2**62),
        st.integers(-9, 9),
    ),
    unique_by=lambda row: row[1],
    min_size=20,
)
SEQUENCE_SCHEMA = "key bigint, position bigint, amount int"


@few_examples
@given(sequence_rows)
def test_row_numbers_have_no_gaps(spark, rows):
    numbered_df = number_rows(
        spark.createDataFrame(rows, SEQUENCE_SCHEMA), ["position"], "n"
    )
    assert_rows(
        numbered_df.select("n", "position"),
        enumerate(sorted(row[1] for row in rows), 1),
    )


@few_examples
@given(sequence_rows)
def test_running_totals_carry_across_partitions(spark, rows):
    expected = [
        (*row, sum(other[2] for other in rows if other[0] == row[0] and other <= row))
        for row in rows
    ]
    assert_rows(
        running_total(
            spark.createDataFrame(rows, SEQUENCE_SCHEMA),
            ["key"],
            "position",
            "amount",
            "total",
        ),
        expected,
    )


def test_subset_row_numbers_use_the_same_ordering(spark):
    numbered_df = number_rows(
        spark.range(100),
        [F.desc("id")],
        "n",
        nth_even=F.nullif(F.col("id") % 2, F.lit(1)) == 0,
    )
    assert_rows(
        numbered_df, [(n, 100 - n, None if n % 2 else 50 - n // 2) for n in range(100)]
    )


def test_forward_fill_carries_across_all_null_partitions(spark):
    df = spark.range(200).select((F.col("id") >= 190).cast("int").alias("key"), "id")
    non_null_ids = [3, 4, 120, 189, 195]
    filled_df = forward_fill_previous(
        df, ["key"], ["id"], latest=F.when(F.col("id").isin(non_null_ids), F.col("id"))
    )
    expected = [
        max(
            (k for k in non_null_ids if k < n and (k >= 190) == (n >= 190)),
            default=None,
        )
        for n in range(200)
    ]
    assert_rows(filled_df.drop("key"), enumerate(expected))


def test_int_and_bigint_join_keys_match(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key bigint")
    flagged_df = flag_existing_keys(
        df, spark.createDataFrame([(1,)], "key int"), "known"
    )
    assert_rows(flagged_df, [(1, True), (2, False), (None, False)])


@pytest.mark.parametrize("rows_at_hand", [20, 10_000])
def test_connected_components_of_long_chain_star_and_large_hyperedge(
    spark, settings, monkeypatch, rows_at_hand
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_at_hand})
    monkeypatch.setattr("stockwright.plans.graphs.BATCHES_IN_MEMORY", 1)
    chain = [(n, n + 1) for n in range(3000)]
    star = [(9000, n) for n in range(5000, 6000)]
    edges = [*chain, *star, *star[:9], range(-500, -1), (-900, -900)]
    df = spark.createDataFrame(
        [(n, node) for n, edge in enumerate(edges) for node in edge],
        "link long, node long",
    )
    components_df = (
        connected_components(df).groupBy("component").agg(F.min("node"), F.count("*"))
    )
    assert_rows(components_df.drop("component"), [(0, 3001), (5000, 1001), (-500, 499)])


@pytest.mark.parametrize("min_shared", [1, 2])
def test_top_cooccurring_items_across_basket_sizes(spark, monkeypatch, min_shared):
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", 4)
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 40)
    rng = random.Random(min_shared)
    baskets = [range(80), range(30, 100), range(20, 90, 2)]
    baskets += [
        rng.sample(range(0, 130, 3), rng.choice([1, 2, 3, 4, 5, 9])) for _ in range(90)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    top_pairs = defaultdict(list)
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= min_shared and len(top_pairs[item]) < 5:
            top_pairs[item].append((item, other, count, len(top_pairs[item]) + 1))
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    baskets_df = spark.createDataFrame(basket_items, "basket long, item long")
    assert_rows(
        cooccurrence.top_cooccurring_items(baskets_df, 5, min_shared),
        [row for rows in top_pairs.values() for row in rows],
    )


def test_very_large_baskets_are_not_exploded_into_pairs(spark):
    baskets_df = spark.range(300_000).select(
        (F.col("id") % 3).alias("basket"), F.floor(F.col("id") / 3).alias("item")
    )
    result_df = (
        cooccurrence.top_cooccurring_items(baskets_df, 2, 2)
        .groupBy("companion", "shared")
        .count()
    )
    assert_rows(result_df, [(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)])


def test_large_overlapping_baskets_are_counted_exactly_without_materializing_pairs(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = cooccurrence.materialize

    def materialize_and_count(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(cooccurrence, "materialize", materialize_and_count)
    incidence_matrix = np.random.default_rng(0).random((2000, 24)) < 0.5
    baskets_df = spark.createDataFrame(
        pa.table(list(incidence_matrix.nonzero()), names=["item", "basket"])
    )
    pair_counts = incidence_matrix.astype(int) @ incidence_matrix.T
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, kind="stable")[:, :5].tolist()
    expected = [
        (i, j, int(pair_counts[i, j]), rank)
        for i, row in enumerate(top_items)
        for rank, j in enumerate(row, 1)
    ]
    assert_rows(cooccurrence.top_cooccurring_items(baskets_df, 5, 2), expected)
    assert sum(row_counts) < 3 * incidence_matrix.sum()


def test_heavy_hitters_within_error_bound_when_keys_exceed_sketch_capacity(spark):
    key = (
        F.when(F.col("id") % 50 == 0, -1)
        .when(F.col("id") % 400 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000).select(
        key.alias("key"), F.lit(3).cast("bigint").alias("weight")
    )
    (row,) = heavy_hitters(df, share=0.01, error=0.001).collect()
    assert (row.key, row.total) == (-1, 1_200_000)
    assert 24_000 - 1_200 <= row.weight <= 24_000


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="spark://made-up-host:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
