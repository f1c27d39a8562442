"""Filter the tables to the rows needed for a given set of products, customers, orders or dates.

A job run on the filtered tables returns results for those keys only. Keys are pushed down to the scans,
below all joins and aggregations. Small key sets become an IN list, which prunes partitions, buckets and
row groups; large ones become range predicates followed by a semi join. Keys that must be looked up in
another table, such as a customer's order ids, are read first and then pushed down the same way. If a
stored database has an index on the column, an IN list reads only the files containing those keys.
"""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce, wraps
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.lineage import materialize
from stockwright.registry import Job, job
from stockwright.sources.schemas import MONTH
from stockwright.sources.tables import Source, Tables, open_tables

# Limits on the number of keys, or key ranges for larger sets, collected to the driver.
MAX_LISTED_KEYS = 1000
MAX_RANGES = 16
# Up to this many keys, Spark chooses the join strategy, usually a broadcast join.
MANY_KEYS = 1_000_000

# A DataFrame with the key column or a single column, an iterable of values, or a comma-separated string.
Keys = DataFrame | Iterable | str


class KeyPath(NamedTuple):
    """How to filter a table: match `column` against the keys, or against the values in `through` (table, column)."""

    column: str
    through: tuple[str, str] | None = None


class Subject(NamedTuple):
    """The entity that keys identify: a `table` row by `id`, or a date. `reach` defines how to filter related tables."""

    key: str
    key_type: str
    table: str | None
    reach: Mapping[str, KeyPath]


PRODUCTS = Subject(
    "product_id",
    "bigint",
    "products",
    dict.fromkeys(
        ["product_elements", "order_details", "reviews", "company_orders"],
        KeyPath("product_id"),
    )
    | {
        "components": KeyPath("id", ("product_elements", "component_id")),
        "customer_orders": KeyPath("id", ("order_details", "order_id")),
    },
)
CUSTOMERS = Subject(
    "customer_id",
    "bigint",
    "customers",
    {
        "customer_orders": KeyPath("customer_id"),
        "order_details": KeyPath("order_id", ("customer_orders", "id")),
    },
)
ORDERS = Subject(
    "order_id",
    "bigint",
    "customer_orders",
    {
        "order_details": KeyPath("order_id"),
        "products": KeyPath("id", ("order_details", "product_id")),
    },
)
DAYS = Subject(
    "order_date",
    "date",
    None,
    {
        "company_orders": KeyPath("order_date"),
        "products": KeyPath("id", ("company_orders", "product_id")),
    },
)


class KeySet:
    """The distinct non-null values of a column, with the cheapest exact strategy for filtering rows by them.

    Keys read from a table (`from_table`) scale with the rows they match, so large sets can use a shuffled hash join to avoid sorting.
    """

    def __init__(self, keys_df: DataFrame, from_table: bool = False):
        self.rows = materialize(keys_df.toDF("key").dropna().distinct())
        self._listed = [key for (key,) in self.rows.take(MAX_LISTED_KEYS + 1)]
        self.is_listed = len(self._listed) <= MAX_LISTED_KEYS
        self._ranges = {} if self.is_listed else self._covering_ranges()
        use_shuffle_hash = from_table and sum(self._ranges.values()) > MANY_KEYS
        self._join_side = (
            self.rows.hint("shuffle_hash") if use_shuffle_hash else self.rows
        )

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose `column` matches one of the keys."""
        df = df.where(self._admits(column))
        if column == "order_date" and MONTH in df.columns:
            df = df.where(self._admits(MONTH, lambda day: day.replace(day=1)))
        return (
            df.join(self._join_side.toDF(column), column, "left_semi")
            if self._ranges
            else df
        )

    def find_in(self, tables: Tables, name: str, column: str) -> DataFrame:
        """Filter a table like `keep`, using its index on `column` if one exists and the key set is small."""
        df = tables[name]
        if not self._ranges and (index_with_entries := tables.find_index(name, column)):
            index, entries_df = index_with_entries
            df = index.narrow(df, self.keep(entries_df, column))
        return self.keep(df, column)

    def _admits(self, column: str, transform_key: Callable = lambda key: key) -> Column:
        if self._ranges:
            return reduce(
                or_,
                (
                    F.col(column).between(*map(transform_key, bounds))
                    for bounds in self._ranges
                ),
            )
        return F.col(column).isin(sorted(set(map(transform_key, self._listed))))

    def _covering_ranges(self) -> dict[tuple, int]:
        """Return `{(min key, max key): key count}` per equal-width bucket, so the ranges skip large gaps."""
        numeric_key = (
            F.unix_date("key")
            if self.rows.dtypes == [("key", "date")]
            else F.col("key")
        ).cast("double")
        min_value, max_value = self.rows.agg(
            F.min(numeric_key), F.max(numeric_key)
        ).first()
        bucket = F.width_bucket(
            numeric_key, F.lit(min_value), F.lit(max_value), MAX_RANGES - 1
        )
        bucket_stats = (
            self.rows.groupBy(bucket)
            .agg(F.min("key"), F.max("key"), F.count("*"))
            .collect()
        )
        return dict(
            sorted(
                ((min_key, max_key), count)
                for _, min_key, max_key, count in bucket_stats
            )
        )


class KeySelection(NamedTuple):
    """Distinct keys and the tables filtered by them. Pass it as `keys` to reuse it across jobs."""

    keys: DataFrame
    tables: Tables


def select_keys(
    spark: SparkSession,
    source: Source,
    entity: Subject,
    keys: Keys,
    **shared_columns: Sequence[str],
) -> KeySelection:
    """Filter the tables by `keys`. The entity's table gets a row per key, with only `id` set for unknown keys.

    With too many keys for an IN list, each use of a filtered table rescans the source table. `shared_columns`
    maps tables read by several jobs to the columns they need, so those rows are materialized only once.
    """
    source_tables = open_tables(spark, source, with_months=True)
    requested_keys = KeySet(to_key_dataframe(spark, keys, entity.key, entity.key_type))

    def filter_table(name: str) -> DataFrame:
        if name == entity.table:
            return requested_keys.rows.toDF("id").join(
                requested_keys.find_in(source_tables, name, "id"), "id", "left"
            )
        column, through = entity.reach[name]
        if through and column == "id" and not requested_keys.is_listed:
            # The job's own join filters these rows. Looking up their ids first would repeat the scan and the join.
            return source_tables[name]
        key_set = (
            KeySet(tables[through[0]].select(through[1]), from_table=True)
            if through
            else requested_keys
        )
        return key_set.find_in(source_tables, name, column)

    def load_table(name: str) -> DataFrame:
        df = filter_table(name)
        return (
            materialize(df.select(*shared_columns[name]))
            if name in shared_columns and not requested_keys.is_listed
            else df
        )

    tables = Tables(load_table)
    return KeySelection(requested_keys.rows.toDF(entity.key), tables)


def to_key_dataframe(
    spark: SparkSession, keys: Keys, key_column: str, key_type: str = "bigint"
) -> DataFrame:
    """Convert `keys` to a DataFrame with a single `key` column, taking `key_column` from multi-column input."""
    if not isinstance(keys, DataFrame):
        values = (
            keys.split(",")
            if isinstance(keys, str)
            else [str(key) for key in keys if key is not None]
        )
        keys = spark.createDataFrame(values, "string")
    keys_df = keys if len(keys.columns) == 1 else keys.select(key_column)
    return keys_df.toDF("key").select(F.col("key").cast(key_type))


def job_per_key(entity: Subject, fallback: int | None = None) -> Callable[[Job], Job]:
    """Register a job that returns one row per entity, and add a `keys` option to it.

    With `keys`, the job returns one row per distinct non-null key, including unknown keys, and skips most
    unrelated data. Rows that reference an unknown key are included. Null results are filled with `fallback`.
    """

    def decorator(function: Job) -> Job:
        @wraps(function)
        def wrapper(
            spark: SparkSession,
            source: Source,
            *,
            keys: Keys | KeySelection | None = None,
            **options,
        ):
            if keys is None:
                return function(spark, source, **options)
            selection = (
                keys
                if isinstance(keys, KeySelection)
                else select_keys(spark, source, entity, keys)
            )
            result_df = function(spark, selection.tables, **options)
            if entity.table is None:
                result_df = selection.keys.join(result_df, entity.key, "left")
            return result_df if fallback is None else result_df.fillna(fallback)

        signature = inspect.signature(function)
        keys_param = inspect.Parameter(
            "keys", inspect.Parameter.KEYWORD_ONLY, default=None, annotation=Keys
        )
        wrapper.__signature__ = signature.replace(
            parameters=[*signature.parameters.values(), keys_param]
        )
        return job(wrapper)

    return decorator
