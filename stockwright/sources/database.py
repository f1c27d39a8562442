"""A self-describing database whose catalog persists beyond the Spark application that deployed it.

    <folder>/<table>.parquet/              the ten tables
    <folder>/_catalog/definitions.json     table schemas and layouts, and the SQL for views and functions
    <folder>/_catalog/<table>.<column>/    index from each column value to the data files containing it
    <folder>/_added/<revision>.json        user-defined views and functions

No metastore or server is required. The definitions contain no paths or database names, so the folder
can be moved or copied, and attached under any name.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockwright import policy
from stockwright.functions.periods import lookback_start_date
from stockwright.plans.files import SharedPath
from stockwright.plans.indexes import Index
from stockwright.plans.layouts import Layout
from stockwright.sources.schemas import DATED_TABLES, EXPORTED_TABLES, MONTH, table_path

CATALOG_FOLDER = "_catalog"
_DEFINITIONS = "definitions.json"
_ADDED_FOLDER = "_added"

# Besides tables and catalog objects, a definition may reference the current date and the sales window start date.
DATE_PLACEHOLDERS = ("today", "window_start")
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


class CatalogObject(NamedTuple):
    """A view or function. In `sql`, `{name}` refers to a table, another object or one of `DATE_PLACEHOLDERS`."""

    name: str
    sql: str
    is_function: bool = False

    @property
    def kind(self) -> str:
        return "function" if self.is_function else "view"

    @property
    def uses(self) -> set[str]:
        return set(_PLACEHOLDER.findall(self.sql))


class Additions(NamedTuple):
    """User-defined catalog objects, both active (`members`) and `dropped`. They persist across deployments."""

    revision: int = 0
    members: Sequence[CatalogObject] = ()
    dropped: Sequence[CatalogObject] = ()

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Additions":
        revisions_dir = f"{folder.rstrip('/')}/{_ADDED_FOLDER}"
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in SharedPath(spark, revisions_dir).child_names()
        )
        if not (
            revision := max((int(match[1]) for match in matches if match), default=0)
        ):
            return cls()
        payload = json.loads(
            SharedPath(spark, f"{revisions_dir}/{revision}.json").read_text()
        )
        return cls(
            revision,
            **{
                field: [CatalogObject(**obj) for obj in objects]
                for field, objects in payload.items()
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this revision. Raises `FileExistsError` if a concurrent writer has already saved it."""
        payload = {
            field: [obj._asdict() for obj in getattr(self, field)]
            for field in ("members", "dropped")
        }
        path = SharedPath(
            spark, f"{folder.rstrip('/')}/{_ADDED_FOLDER}/{self.revision}.json"
        )
        path.publish_text(json.dumps(payload, indent=1))


class StoredDatabase(NamedTuple):
    """The tables in `folder` and their catalog definitions. Each deployment has a unique `version`."""

    folder: str
    version: str
    schemas: Mapping[str, str]
    layouts: Mapping[str, Layout]
    members: Sequence[CatalogObject]
    as_of: datetime

    @classmethod
    def new(
        cls,
        folder: str,
        table: Callable[[str], DataFrame],
        members: Sequence[CatalogObject],
        as_of: datetime,
        **layouts: Layout,
    ) -> "StoredDatabase":
        """Build the metadata for tables written to `folder`. Tables without a layout are plain Parquet."""
        table_dtypes = {
            name: table(name).select(*columns).dtypes
            for name, columns in EXPORTED_TABLES.items()
        }
        schemas = {
            name: ", ".join(map(" ".join, dtypes))
            for name, dtypes in table_dtypes.items()
        }
        layouts = dict.fromkeys(EXPORTED_TABLES, Layout()) | layouts
        return cls(folder, uuid.uuid4().hex, schemas, layouts, members, as_of)

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "StoredDatabase | None":
        path = SharedPath(
            spark, f"{folder.rstrip('/')}/{CATALOG_FOLDER}/{_DEFINITIONS}"
        )
        if not path.exists():
            return None
        payload = json.loads(path.read_text())
        layouts = {
            name: Layout(**layout) for name, layout in payload["layouts"].items()
        }
        members = [CatalogObject(**obj) for obj in payload["members"]]
        as_of = datetime.fromisoformat(payload["as_of"])
        return cls(
            folder, payload["version"], payload["schemas"], layouts, members, as_of
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredDatabase":
        if database := cls.find(spark, folder):
            return database
        raise FileNotFoundError(f"No database is stored in {folder}.")

    def save(self, spark: SparkSession, catalog_folder: str) -> None:
        payload = {
            "version": self.version,
            "as_of": self.as_of.isoformat(),
            "schemas": self.schemas,
            "layouts": {
                name: layout._asdict() for name, layout in self.layouts.items()
            },
            "members": [obj._asdict() for obj in self.members],
        }
        SharedPath(spark, f"{catalog_folder}/{_DEFINITIONS}").publish_text(
            json.dumps(payload, indent=1)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. If it is partitioned by month, the partition column comes last."""
        return spark.table(self._files(spark, table))

    def index(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[Index, DataFrame] | None:
        """Return the index on a column and its entries, or None if the column has no index."""
        index = Index(column, self.layouts[table])
        folder = index_folder(
            f"{self.folder.rstrip('/')}/{CATALOG_FOLDER}", table, column
        )
        if column not in index.of.indexes or not SharedPath(spark, folder).exists():
            return None
        return index, index.layout.read(spark, folder, index.schema)

    def built_in(self) -> list[CatalogObject]:
        """Return the table views and deployed objects. `{<table>_files}` refers to a table's data files."""
        views = []
        for table, columns in EXPORTED_TABLES.items():
            select_list = ", ".join(columns)
            placeholder = f"{{{table}_files}}"
            views.append(
                CatalogObject(table, f"AS SELECT {select_list} FROM {placeholder}")
            )
            if MONTH in self.layouts[table].partition_by:
                views.append(
                    by_month(table)._replace(
                        sql=f"AS SELECT {select_list}, {MONTH} FROM {placeholder}"
                    )
                )
            elif table in DATED_TABLES:
                views.append(by_month(table))
        return [*views, *self.members]

    def attach(self, spark: SparkSession, name: str) -> None:
        """Create or replace the tables, views and functions in the session database `name`."""
        additions = Additions.latest(spark, self.folder)
        self.create(spark, name, [*self.built_in(), *additions.members])
        for obj in additions.dropped:
            spark.sql(f"DROP {obj.kind} IF EXISTS {qualified_name(name, obj.name)}")

    def create(
        self, spark: SparkSession, name: str, members: Sequence[CatalogObject]
    ) -> None:
        """Create the given objects in the session database `name`, opening only the tables they reference."""
        dependencies = {dependency for obj in members for dependency in obj.uses}
        file_tables = {
            alias: self._files(spark, table)
            for table in EXPORTED_TABLES
            if (alias := f"{table}_files") in dependencies
        }
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}")
        create_catalog_objects(spark, name, members, self.as_of, **file_tables)

    def _files(self, spark: SparkSession, table: str) -> str:
        layout = self.layouts[table]
        folder = table_path(self.folder, table)
        if not SharedPath(spark, folder).exists():
            raise FileNotFoundError(
                f"The database in {self.folder} lacks its table {table}."
            )
        schema = (
            f"{self.schemas[table]}, {MONTH} date"
            if layout.partition_by
            else self.schemas[table]
        )
        return layout.register(spark, folder, schema, self.version)


def attach_database(
    spark: SparkSession,
    folder: str,
    name: str = "shop",
    *,
    as_of: datetime | None = None,
) -> None:
    """Register a stored database for use in SQL, e.g. `SELECT shop.order_value(id) FROM shop.customer_orders`.

    `as_of` is the current time used by its definitions and defaults to the value set at deployment.
    Nothing is written. Reattach to pick up a newer deployment or newer definitions in the same folder.
    """
    database = StoredDatabase.open(spark, folder)
    database._replace(as_of=as_of or database.as_of).attach(spark, name)


def index_folder(catalog_folder: str, table: str, column: str) -> str:
    return f"{catalog_folder}/{table}.{column}"


def by_month(table: str) -> CatalogObject:
    """Return a view of a dated table with an extra column holding `order_date` truncated to the month."""
    return CatalogObject(
        f"{table}_by_month",
        f"AS SELECT *, trunc(order_date, 'month') AS {MONTH} FROM {{{table}}}",
    )


def sort_by_dependencies(
    members: Sequence[CatalogObject], root_names: Iterable[str]
) -> list[CatalogObject]:
    """Topologically sort the named objects and their transitive dependencies. Raises `ValueError` on a cycle."""
    by_name = {obj.name: obj for obj in members}
    dependencies = {}
    pending = list(root_names)
    while pending:
        if (name := pending.pop()) not in dependencies:
            dependencies[name] = sorted(by_name[name].uses & by_name.keys())
            pending += dependencies[name]
    return [by_name[name] for name in TopologicalSorter(dependencies).static_order()]


def create_catalog_objects(
    spark: SparkSession,
    database: str | None,
    members: Sequence[CatalogObject],
    as_of: datetime,
    **names: str,
) -> None:
    """Create or replace objects in `database`, or as temporary objects if None. Unknown placeholders are left as is."""
    dates = as_of.date(), lookback_start_date(as_of, policy.SALES_WINDOW_DAYS)
    qualified_names = {
        name: qualified_name(database, name)
        for name in (*EXPORTED_TABLES, *(obj.name for obj in members))
    }
    names = (
        qualified_names
        | {name: f"DATE '{day}'" for name, day in zip(DATE_PLACEHOLDERS, dates)}
        | names
    )
    for obj in members:
        sql = _PLACEHOLDER.sub(lambda match: names.get(match[1], match[0]), obj.sql)
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} {obj.kind} {qualified_names[obj.name]} {sql}"
        )


def qualified_name(database: str | None, name: str) -> str:
    """Return the SQL identifier of a catalog object. Temporary objects have no database and stay unqualified."""
    return f"{_quote_identifier(database)}.{name}" if database else name


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
