"""Skew-tolerant many-to-one joins."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup DataFrame with few rows per key.

    Spark broadcasts `lookup_df` only if it measures it as small, and otherwise relies on AQE to split
    skewed partitions. That requires both sides to be shuffled for the join itself, with no downstream
    operator reusing the partitioning, so it does not apply next to an aggregation on the same key.
    Adding the key's hash to the join keys gives the join its own partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        _align_key_types(df, lookup_df, keys).withColumn(_KEY_HASH, key_hash),
        [*keys, _KEY_HASH],
        how,
    )
    return joined.drop(_KEY_HASH)


def flag_existing_keys(
    df: DataFrame, distinct_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `distinct_keys`."""
    flagged_keys = distinct_keys.withColumn(flag_col, F.lit(True))
    joined = lookup_join(df, flagged_keys, distinct_keys.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two deduplicated DataFrames contain the same rows."""
    return symmetric_difference(left, right).isEmpty()


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that appear in exactly one of two deduplicated DataFrames."""
    return (
        left.unionByName(right)
        .groupBy(left.columns)
        .count()
        .where(F.col("count") == 1)
        .drop("count")
    )


@contextmanager
def broadcasts_up_to(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily cap the session's broadcast join thresholds at `max_bytes`. Lower thresholds are unchanged."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for conf_key in (_ADAPTIVE_BROADCAST_LIMIT, _BROADCAST_LIMIT):
            original_value = spark.conf.get(conf_key, None)
            threshold = original_value or spark.conf.get(_BROADCAST_LIMIT)
            if threshold.startswith("-") or parse_bytes(threshold) <= max_bytes:
                continue
            if original_value is None:
                stack.callback(spark.conf.unset, conf_key)
            else:
                stack.callback(spark.conf.set, conf_key, original_value)
            spark.conf.set(conf_key, max_bytes)
        yield


def _align_key_types(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Cast the lookup's join keys to match `df`, since equal numbers of different widths hash differently."""
    target_schema = df.schema
    lookup_schema = lookup_df.schema
    casts = {
        key: F.col(key).try_cast(target_schema[key].dataType)
        for key in keys
        if lookup_schema[key].dataType != target_schema[key].dataType
    }
    return lookup_df.withColumns(casts) if casts else lookup_df
