"""Lazily loaded snapshot of the business tables, read with their declared schemas."""

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.indexes import Index
from stockwright.sources.changes import Change
from stockwright.sources.database import StoredDatabase
from stockwright.sources.schemas import (
    EXPORTED_TABLES,
    INPUT_TABLES,
    KEY_NAMES,
    MONTH,
    schema_of,
    table_path,
)
from stockwright.sources.store import Store

# Maps a table name and column to the index on that column and its entries, or None if there is no index.
FindIndex = Callable[[str, str], tuple[Index, DataFrame] | None]


class Tables:
    """DataFrames by table name, e.g. `tables["products"]`. Each table is opened on first access."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        find_index: FindIndex = lambda name, column: None,
    ):
        self._open_table = open_table
        self.find_index = find_index
        self._opened: dict[str, DataFrame] = {}
        self._opening = threading.RLock()

    @classmethod
    def of(cls, **dfs: DataFrame) -> "Tables":
        """Wrap existing DataFrames, such as those read from a catalog or a JDBC source."""
        return cls(dfs.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
        return self._opened[name]

    def keyed(self, name: str, *columns: Column | str) -> DataFrame:
        """Select a table's `id`, aliased to its foreign key name, followed by `columns`."""
        return self[name].select(F.col("id").alias(KEY_NAMES[name]), *columns)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def after(self, changes: Iterable[Change]) -> "Tables":
        """Return a view of these tables with the changes applied. Nothing is written."""
        tables = self
        for change in changes:
            if change.table in INPUT_TABLES:
                tables = tables.replacing(
                    **{change.table: change.applied_to(tables[change.table])}
                )
        return tables


# Job input: the path of an export, a stored database or a workflow's output, or a `Tables` instance.
Source = str | Tables


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of an export with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def open_tables(
    spark: SparkSession, source: Source, *, with_months: bool = False
) -> Tables:
    """Open the tables of `source`. An output directory is pinned to its latest version at call time.

    `with_months` keeps the partition column on a stored database's month-partitioned tables.
    """
    if isinstance(source, Tables):
        return source
    store = Store(spark, source)
    database = StoredDatabase.find(spark, source)

    def open_table(name: str) -> DataFrame:
        if name in store:
            return store.read(name)
        if database and name in EXPORTED_TABLES:
            return (
                database.read(spark, name)
                if with_months
                else database.read(spark, name).drop(MONTH)
            )
        return scan_table(spark, source, name)

    def find_index(name: str, column: str) -> tuple[Index, DataFrame] | None:
        is_database_table = database and name in EXPORTED_TABLES and name not in store
        return database.index(spark, name, column) if is_database_table else None

    return Tables(open_table, find_index)
