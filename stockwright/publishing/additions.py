"""Manages user-defined views and functions in a stored database, persisted across applications.

In a definition, `{name}` is a placeholder for a table, view or function in the same database, `{today}` for
the `as_of` date, and `{window_start}` for the first day of the sales window. Definitions are therefore
independent of the database's location, its name and the run date.

Each change is first validated in Spark, together with its dependents, and then saved as a single new
revision. A change that would break a definition is rejected without side effects. No table data is
read or written, and user-defined objects are preserved when the database is rewritten.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.registry import job
from stockwright.sources.database import (
    DATE_PLACEHOLDERS,
    Additions,
    CatalogObject,
    StoredDatabase,
    sort_by_dependencies,
)

_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_LISTING_SCHEMA = (
    "name string, kind string, built_in boolean, uses array<string>, sql string"
)


@job
def define_view(spark: SparkSession, source: str, *, name: str, sql: str) -> DataFrame:
    """Create or replace a view in a stored database, e.g. `SELECT * FROM {monthly_sales} WHERE sales_year = 2025`."""
    return _save_revision(spark, source, name, CatalogObject(name, f"AS {sql}"))


@job
def define_function(
    spark: SparkSession, source: str, *, name: str, sql: str
) -> DataFrame:
    """Create or replace a function in a stored database, e.g. `(wanted BIGINT) RETURN 1.23 * {order_value}(wanted)`.

    `sql` is the text after the name in Spark's `CREATE FUNCTION`. Table-valued functions are allowed, but
    Spark only resolves them by unqualified name, after `USE`, so other definitions cannot depend on them.
    """
    return _save_revision(
        spark, source, name, CatalogObject(name, sql, is_function=True)
    )


@job
def drop_definition(spark: SparkSession, source: str, *, name: str) -> DataFrame:
    """Drop a user-defined view or function from a stored database. Fails if another definition depends on it."""
    return _save_revision(spark, source, name, None)


@job
def list_definitions(spark: SparkSession, source: str) -> DataFrame:
    """List a stored database's views and functions with their dependencies, user-defined objects first."""
    built_in = StoredDatabase.open(spark, source).built_in()
    custom = Additions.latest(spark, source).members
    names = {obj.name for obj in (*custom, *built_in)}
    rows = [
        (obj.name, obj.kind, obj in built_in, sorted(obj.uses & names), obj.sql)
        for obj in (*custom, *built_in)
    ]
    return spark.createDataFrame(rows, _LISTING_SCHEMA)


def _save_revision(
    spark: SparkSession, database_path: str, name: str, new_obj: CatalogObject | None
) -> DataFrame:
    """Save a revision that defines `name` as `new_obj`, or drops it if `new_obj` is None."""
    database = StoredDatabase.open(spark, database_path)
    previous = Additions.latest(spark, database_path)
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A name consists of lower-case letters, digits and underscores, unlike {name!r}."
        )
    if name in (*DATE_PLACEHOLDERS, *(obj.name for obj in database.built_in())):
        raise ValueError(f"{name} is built in and cannot be changed.")

    objects = {obj.name: obj for obj in previous.members}
    old_obj = objects.pop(name, None)
    if new_obj:
        objects[name] = new_obj
        _validate_definition(spark, database, [*objects.values()], name)
    elif old_obj is None:
        raise ValueError(f"Nothing called {name} has been added to {database_path}.")
    elif dependents := [obj.name for obj in objects.values() if name in obj.uses]:
        raise ValueError(f"{name} is still used by {', '.join(dependents)}.")

    dropped = {(obj.name, obj.kind): obj for obj in (*previous.dropped, old_obj) if obj}
    if new_obj:
        dropped.pop((name, new_obj.kind), None)
    updated = Additions(
        previous.revision + 1,
        sort_by_dependencies([*objects.values()], objects),
        [*dropped.values()],
    )
    updated.save(spark, database_path)
    return list_definitions(spark, database_path)


def _validate_definition(
    spark: SparkSession,
    database: StoredDatabase,
    custom: Sequence[CatalogObject],
    changed_name: str,
) -> None:
    """Run Spark's analyzer on the changed object and its transitive dependents in a temporary database."""
    affected = {changed_name}
    for obj in sort_by_dependencies(custom, [obj.name for obj in custom]):
        if obj.uses & affected:
            affected.add(obj.name)
    temp_database = f"stockwright_trial_{uuid.uuid4().hex}"
    try:
        database.create(
            spark,
            temp_database,
            sort_by_dependencies([*database.built_in(), *custom], sorted(affected)),
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {temp_database} CASCADE")
