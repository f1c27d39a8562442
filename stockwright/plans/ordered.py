"""Row numbering, running aggregates, forward fill and top-k without sending a whole group to one task.

Rows are range-partitioned into *blocks* of similar size. Each block is scanned independently, and only
one small summary per block is combined to carry results across block boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.plans.lineage import checkpoint

BLOCK = "_block"
POSITION = "_position"


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into numbered blocks, one per partition; `POSITION` increases within each block.

    Range boundaries are sampled, so the result is checkpointed to ensure that later reads and task
    retries see the same blocks. `order_by` must uniquely identify a row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, **subsets: Column
) -> DataFrame:
    """Assign consecutive global row numbers, starting at 1, in the given order.

    Each entry in `subsets` adds a column that numbers only the rows matching its condition, reusing the same sort.
    """
    blocks = sort_into_blocks(df, order_by)
    counts = {output_col: F.count("*")} | {
        subset: F.count_if(condition) for subset, condition in subsets.items()
    }
    block_stats = blocks.groupBy(BLOCK).agg(
        F.min(POSITION).alias(POSITION), *(counts[key].alias(key) for key in counts)
    )
    stats_by_block = {row[BLOCK]: row for row in block_stats.collect()}

    def get_block_values(column: str) -> list[int]:
        return [
            stats_by_block[block][column] if block in stats_by_block else 0
            for block in range(max(stats_by_block, default=0) + 1)
        ]

    def get_block_offset(column: str) -> Column:
        return F.lit([0, *accumulate(get_block_values(column))])[F.col(BLOCK)].cast(
            "bigint"
        )

    local_row_number = (
        F.col(POSITION) - F.lit(get_block_values(POSITION))[F.col(BLOCK)] + 1
    )
    numbered = blocks.withColumn(
        output_col, get_block_offset(output_col) + local_row_number
    )
    for subset, condition in subsets.items():
        row_number = get_block_offset(subset) + F.row_number().over(
            Window.partitionBy(BLOCK).orderBy(POSITION)
        )
        unmatched = numbered.where(~condition.eqNullSafe(True))
        numbered = (
            numbered.where(condition)
            .withColumn(subset, row_number)
            .unionByName(unmatched, allowMissingColumns=True)
        )
    return numbered.drop(BLOCK, POSITION)


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `value_col` per key, including the current row."""
    blocks = _with_prior_block_aggregates(
        sort_into_blocks(df, [*keys, order_by]),
        keys,
        {"_carried": F.sum(value_col)},
        F.sum,
    )
    window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_col).over(window) + F.coalesce("_carried", F.lit(0))
    return blocks.withColumn(output_col, F.coalesce(total, "_carried")).drop(
        BLOCK, POSITION, "_carried"
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative maximum of `value_col` per key, including the current row."""
    blocks = _with_prior_block_aggregates(
        sort_into_blocks(df, [*keys, order_by]),
        keys,
        {"_carried": F.max(value_col)},
        F.max,
    )
    window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.withColumn(
        output_col, F.greatest(F.max(value_col).over(window), "_carried")
    ).drop(BLOCK, POSITION, "_carried")


def forward_fill_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each of `values` with its last non-null value per key, excluding the current row."""
    last_non_null = partial(F.last, ignorenulls=True)
    last_in_block = {
        name: F.max_by(value, F.when(value.isNotNull(), F.col(POSITION)))
        for name, value in values.items()
    }
    blocks = _with_prior_block_aggregates(
        sort_into_blocks(df, [*keys, *order_by]), keys, last_in_block, last_non_null
    )
    window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_cols = {
        name: F.coalesce(last_non_null(value).over(window), name)
        for name, value in values.items()
    }
    return blocks.withColumns(filled_cols).drop(BLOCK, POSITION)


def _with_prior_block_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Compute `aggregates` per key and block, and add their combined value over the key's preceding blocks."""
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        blocks.groupBy(*keys, BLOCK)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns({name: combine(name).over(prior_blocks) for name in aggregates})
        .dropna(how="all", subset=list(aggregates))
    )
    # Only a block's first key can continue from an earlier block, so the broadcast has at most one row per block.
    return blocks.join(F.broadcast(prior_aggregates), [*keys, BLOCK], "left")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`.

    For limits up to 1,000, Spark applies the limit in each input partition before the shuffle, so
    skewed groups are truncated map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)
