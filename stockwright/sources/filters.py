"""Push customer, order, product and date filters down to the input tables of a view or report.

A filter on a job's result is only pushed down to tables that contain the filtered column, so one
customer's history would still scan every order line and product. This module propagates filters along
foreign keys: the customer's orders are read first, their ids filter the lines, and the lines filter the
products. On a stored database, each step uses partition pruning, bucket pruning or an index to skip files.

The tables are either inner joined or used only as lookups from the filtered tables, so an excluded row
could not have appeared in the result.
"""

import inspect
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.registry import Job, job
from stockwright.sources.keys import Keys, KeySet, to_key_dataframe
from stockwright.sources.schemas import DATED_TABLES, FOREIGN_KEYS, KEY_NAMES, MONTH
from stockwright.sources.tables import Source, Tables, open_tables

# Name of each table's id filter option, where it differs from the table name.
_OPTION_NAMES = {"customer_orders": "orders", "company_orders": "production_orders"}


class DateRange(NamedTuple):
    """An inclusive date range from `since` to `until`. Either bound may be None for an open-ended range."""

    since: date | None = None
    until: date | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `order_date` is in range, pruning month partitions if that column is present."""
        since, until = (F.lit(day).cast("date") for day in self)
        bounds = {"order_date": (since, until), MONTH: (F.trunc(since, "month"), until)}
        for column in sorted(bounds.keys() & df.columns):
            lower, upper = bounds[column]
            df = df.where(F.col(column) >= lower) if self.since else df
            df = df.where(F.col(column) <= upper) if self.until else df
        return df


def filter_joined_tables(
    tables: Tables,
    joined_tables: Sequence[str],
    ids: Mapping[str, KeySet],
    date_range: DateRange,
) -> Tables:
    """Filter `joined_tables` by `ids` and `date_range`, propagating the filters along foreign keys.

    Tables are visited breadth-first, starting from those in `ids`. Each is filtered only once, so some
    unmatched rows may remain for the join to drop.
    """
    filtered = {
        name: date_range.keep(key_set.find_in(tables, name, "id"))
        for name, key_set in ids.items()
    }
    queue = deque(filtered)
    while queue:
        name = queue.popleft()
        for column, related_table, related_column in _iter_relationships(name):
            if related_table in joined_tables and related_table not in filtered:
                key_set = (
                    ids[name]
                    if column == "id" and name in ids
                    else KeySet(filtered[name].select(column))
                )
                filtered[related_table] = date_range.keep(
                    key_set.find_in(tables, related_table, related_column)
                )
                queue.append(related_table)
    filtered |= {
        name: date_range.keep(tables[name])
        for name in joined_tables
        if name not in filtered
    }
    return tables.replacing(**{name: df.drop(MONTH) for name, df in filtered.items()})


def _iter_relationships(table: str) -> Iterator[tuple[str, str, str]]:
    """Yield `(column, related table, related column)` for each foreign key from or to `table`."""
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.table == table:
            yield foreign_key.column, foreign_key.parent, "id"
        elif foreign_key.parent == table:
            yield "id", foreign_key.table, foreign_key.column


def job_with_filters(
    *table_names: str, through: Sequence[str] = ()
) -> Callable[[Job], Job]:
    """Register a job with an id filter option per table, plus `since` and `until` if any table is dated.

    The job behaves as if those tables contained only the selected rows. Null, unknown and duplicate
    ids select no extra rows. `through` lists the other tables in the job's join, which are also filtered.
    """
    tables_by_option = {_OPTION_NAMES.get(name, name): name for name in table_names}
    option_types = dict.fromkeys(tables_by_option, Keys)
    if set(table_names) & set(DATED_TABLES):
        option_types |= dict.fromkeys(DateRange._fields, date)

    def decorator(function: Job) -> Job:
        @wraps(function)
        def wrapper(spark: SparkSession, source: Source, **options) -> DataFrame:
            filters = {
                option: value
                for option in option_types
                if (value := options.pop(option, None)) is not None
            }
            if not filters:
                return function(spark, source, **options)
            date_range = DateRange(*map(filters.get, DateRange._fields))
            keys_by_table = {
                name: filters[option]
                for option, name in tables_by_option.items()
                if option in filters
            }
            ids = {
                name: KeySet(to_key_dataframe(spark, keys, KEY_NAMES[name]))
                for name, keys in keys_by_table.items()
            }
            tables = open_tables(spark, source, with_months=True)
            return function(
                spark,
                filter_joined_tables(tables, [*table_names, *through], ids, date_range),
                **options,
            )

        signature = inspect.signature(function)
        keyword_only = inspect.Parameter.KEYWORD_ONLY
        filter_params = (
            inspect.Parameter(
                option, keyword_only, default=None, annotation=option_type
            )
            for option, option_type in option_types.items()
        )
        wrapper.__signature__ = signature.replace(
            parameters=[*signature.parameters.values(), *filter_params]
        )
        return job(wrapper)

    return decorator
