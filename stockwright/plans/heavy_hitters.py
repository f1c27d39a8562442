"""Weighted frequent items from mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.plans.lineage import materialize


def heavy_hitters(weighted_keys: DataFrame, share: float, error: float) -> DataFrame:
    """Return `(key, weight, total)` for keys with at least `share` of the total weight of `(key, weight)` rows.

    Both columns must be non-null 64-bit integers, and weights must be positive. The total is exact.
    Weights are underestimated by at most `error` times the total, so keys within `error` of `share` may
    also be returned. Each task emits at most `1 / error` counters, regardless of key cardinality.
    """
    summaries = weighted_keys.mapInArrow(
        partial(_summarize, int(1 / error)), "key bigint, weight bigint"
    )
    merged = materialize(summaries.groupBy("key").agg(F.sum("weight").alias("weight")))
    return (
        merged.where(F.col("key").isNotNull())
        .withColumn("total", merged.agg(F.sum("weight")).scalar())
        .where(F.col("weight") >= (share - error) * F.col("total"))
    )


def _summarize(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most `size` counters for one partition, plus the residual weight under a null key."""
    schema = pa.schema({"key": pa.int64(), "weight": pa.int64()})
    counters, total = schema.empty_table(), 0
    for batch in batches:
        total += pc.sum(batch["weight"], min_count=0).as_py()
        combined = pa.concat_tables([counters, pa.table(batch.columns, schema=schema)])
        sums = combined.group_by("key", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        sums = sums.sort_by([("weight_sum", "descending")])
        decrement = sums["weight_sum"][size].as_py() if len(sums) > size else 0
        counters = pa.table(
            [sums["key"], pc.subtract(sums["weight_sum"], decrement)], schema=schema
        ).slice(0, size)
    yield from counters.to_batches()
    residual = total - pc.sum(counters["weight"], min_count=0).as_py()
    yield pa.record_batch([[None], [residual]], schema=schema)
