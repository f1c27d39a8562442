"""Exact top-k item co-occurrence, without enumerating item pairs in large baskets.

A small basket yields fewer than `SMALL_BASKET` pairs per item, so that work is linear in the input.
Items that appear in exactly the same large baskets form an *item group* (an equivalence class):
each shares the same number of large baskets with any other item. Large baskets are therefore counted
between groups instead of items. Since ties are broken by lowest id, only the first few items of a
group can reach the top k on large baskets alone. A basket containing every item costs one row.

The group counts are a sparse matrix product, computed tile by tile. Each task reduces its tile to
the top k per group, so the full set of pairs is never materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.plans.ordered import top_per_group

SMALL_BASKET = 128
# Item groups are hashed into blocks of about this many `(basket, group)` rows. A task holds two blocks.
BLOCK_SIZE = 100_000


def top_cooccurring_items(members: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find the `k` items that share the most baskets with each item, given distinct `(basket, item)` rows.

    Returns `(item, companion, shared, rank)`, breaking ties by lowest companion id. `members` is read
    several times and should be materialized.
    """
    infrequent_items = (
        members.groupBy("item").count().where(F.col("count") < min_shared)
    )
    members = materialize(lookup_join(members, infrequent_items, "item", "left_anti"))
    large_baskets = materialize(
        members.groupBy("basket")
        .count()
        .where(F.col("count") > SMALL_BASKET)
        .select("basket")
    )
    large_basket_items = lookup_join(members, large_baskets, "basket", "left_semi")
    small_basket_items = lookup_join(members, large_baskets, "basket", "left_anti")
    item_groups = materialize(_group_items_by_basket_set(large_basket_items))
    representatives = item_groups.where(F.col("item") == F.col("group"))
    basket_groups = materialize(
        lookup_join(large_basket_items, representatives, "item").select(
            "basket", "group", "baskets"
        )
    )

    small_basket_pairs = _select_top_pairs(
        _count_small_basket_pairs(
            small_basket_items, item_groups, basket_groups, min_shared
        ),
        "item",
        k,
    )
    large_basket_pairs = _find_large_basket_candidates(
        item_groups, _find_top_group_pairs(basket_groups, k + 1, min_shared), k
    )
    candidates = small_basket_pairs.drop("rank").unionByName(large_basket_pairs)
    return _select_top_pairs(
        candidates.groupBy("item", "companion").agg(F.max("shared").alias("shared")),
        "item",
        k,
    )


def _select_top_pairs(pairs: DataFrame, key_col: str, k: int) -> DataFrame:
    return top_per_group(pairs, [key_col], [F.desc("shared"), "companion"], k, "rank")


def _symmetric_pairs(one: str, other: str) -> Column:
    """Emit a pair in both directions, so that only one direction has to be counted."""
    reversed_pair = F.struct(F.col(other).alias(one), F.col(one).alias(other))
    return F.inline(F.array_distinct(F.array(F.struct(one, other), reversed_pair)))


def _group_items_by_basket_set(large_basket_items: DataFrame) -> DataFrame:
    """Return `(item, group, baskets)`, where `group` is the group's lowest item id and `baskets` its basket count."""
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    ]
    items = large_basket_items.groupBy("item").agg(
        *fingerprint, F.count("*").alias("baskets")
    )
    groups = items.groupBy("high", "low").agg(F.min("item").alias("group"))
    return lookup_join(items, groups, ["high", "low"]).select(
        "item", "group", "baskets"
    )


def _find_top_group_pairs(
    basket_groups: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return a superset of each group's top `k` as `(group, companion_group, shared)`. Self-pairs are allowed."""

    def compute_top_k(tiles: pa.Table) -> pa.Table:
        return _compute_tile_top_k(tiles, k, min_shared)

    basket_groups = basket_groups.where(F.col("baskets") >= min_shared)
    block = F.pmod(
        F.hash("group"), F.lit(max(math.ceil(basket_groups.count() / BLOCK_SIZE), 1))
    )
    tiles = basket_groups.groupBy("basket", block.alias("block")).agg(
        F.collect_list("group").alias("groups")
    )
    return (
        lookup_join(
            tiles, tiles.toDF("basket", "companion_block", "companion_groups"), "basket"
        )
        .groupBy("block", "companion_block")
        .applyInArrow(
            compute_top_k, "group bigint, companion_group bigint, shared bigint"
        )
    )


def _compute_tile_top_k(tiles: pa.Table, k: int, min_shared: int) -> pa.Table:
    groups = tiles["groups"].combine_chunks()
    companions = tiles["companion_groups"].combine_chunks()
    group_ids = groups.flatten().to_numpy()
    basket_indices = groups.value_parent_indices().to_numpy()
    unique_groups, basket_counts = np.unique(group_ids, return_counts=True)
    results = []
    for group, group_baskets in zip(
        unique_groups,
        np.split(basket_indices[group_ids.argsort()], basket_counts.cumsum()),
    ):
        companion_ids, shared = np.unique(
            companions.take(group_baskets).flatten(), return_counts=True
        )
        top_k = np.argsort(-shared, kind="stable")[:k]
        results.append(
            np.stack([np.full(len(top_k), group), companion_ids[top_k], shared[top_k]])[
                :, shared[top_k] >= min_shared
            ]
        )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        names=["group", "companion_group", "shared"],
    )


def _count_small_basket_pairs(
    small_basket_items: DataFrame,
    item_groups: DataFrame,
    basket_groups: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Count all shared baskets, including large ones, for pairs that co-occur in at least one small basket."""
    baskets = (
        lookup_join(small_basket_items, item_groups, "item", "left")
        .groupBy("basket")
        .agg(F.collect_list(F.struct("baskets", "item", "group")).alias("contents"))
    )
    # Put the item with fewer large baskets first, since its baskets are the probe side of the lookup.
    pairs = (
        baskets.select(F.explode("contents").alias("one"), "contents")
        .select("one", F.explode("contents").alias("other"))
        .where(F.col("one") < F.col("other"))
        .select("one.item", "one.group", "other.item", "other.group")
        .toDF("item", "group", "companion", "companion_group")
    )
    group_cols = ["group", "companion_group"]
    both_in_large = F.col("group").isNotNull() & F.col("companion_group").isNotNull()
    pair_counts = materialize(
        pairs.groupBy(pairs.columns)
        .count()
        .where(both_in_large | (F.col("count") >= min_shared))
    )
    probes = lookup_join(
        pair_counts.where(both_in_large).select(group_cols).distinct(),
        basket_groups,
        "group",
    )
    shared_baskets = lookup_join(
        probes,
        basket_groups.withColumnRenamed(*group_cols),
        ["basket", "companion_group"],
        "left_semi",
    )
    return (
        lookup_join(
            pair_counts,
            shared_baskets.groupBy(group_cols).agg(F.count("*").alias("large_shared")),
            group_cols,
            "left",
        )
        .withColumn("shared", F.col("count") + F.coalesce("large_shared", F.lit(0)))
        .where(F.col("shared") >= min_shared)
        .select(_symmetric_pairs("item", "companion"), "shared")
    )


def _find_large_basket_candidates(
    item_groups: DataFrame, top_group_pairs: DataFrame, k: int
) -> DataFrame:
    """Return each item's top companions by large baskets alone. Takes `k + 1` because the self-pair is dropped."""
    lowest_items = top_per_group(
        item_groups, ["group"], ["item"], k + 1, "rank"
    ).select(F.col("group").alias("companion_group"), F.col("item").alias("companion"))
    per_group = _select_top_pairs(
        lookup_join(top_group_pairs, lowest_items, "companion_group"), "group", k + 1
    )
    return (
        lookup_join(item_groups, per_group, "group")
        .where(F.col("item") != F.col("companion"))
        .select("item", "companion", "shared")
    )
