"""Registers the tables, views and functions in the Spark SQL catalog, as temporary or persistent objects.

The functions are SQL UDFs, not Python UDFs. Spark rewrites a call into a single join with the
`<function>_values` view, regardless of the number of input rows. Unmatched keys get a fallback value.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright import policy
from stockwright.publishing.definitions import (
    AVAILABILITY_CHECK_SQL,
    FUNCTIONS,
    PRICED_PRODUCTS_SQL,
    VIEWS,
)
from stockwright.publishing.folders import Publication, publication
from stockwright.registry import job
from stockwright.sources.database import (
    CATALOG_FOLDER,
    CatalogObject,
    StoredDatabase,
    by_month,
    create_catalog_objects,
    qualified_name,
)
from stockwright.sources.schemas import DATED_TABLES, EXPORTED_TABLES
from stockwright.sources.store import Store
from stockwright.sources.tables import Source, Tables, open_tables


def get_catalog_objects() -> list[CatalogObject]:
    """Return the 13 views and 10 functions, plus their helper views, in dependency order."""
    objects = [
        CatalogObject(name, f"AS {query}")
        for name, query in {"priced_products": PRICED_PRODUCTS_SQL, **VIEWS}.items()
    ]
    for name, function in FUNCTIONS.items():
        values_view = CatalogObject(
            f"{name}_values", f"(key, value) AS {function.values}"
        )
        lookup_sql = f"SELECT if(count(*) = 0, {function.fallback}, max(v.value)) FROM {{{name}_values}} v"
        body = f"(wanted {function.key_type}) RETURNS {function.returns} RETURN ({lookup_sql} WHERE v.key = wanted)"
        objects += [values_view, CatalogObject(name, body, is_function=True)]
    return [
        *objects,
        CatalogObject("check_availability", AVAILABILITY_CHECK_SQL, is_function=True),
    ]


def register_catalog(
    spark: SparkSession, source: Source, *, as_of: datetime = policy.AS_OF
) -> None:
    """Register the 10 tables, 13 views and 10 functions in this session, replacing existing definitions."""
    tables = open_tables(spark, source)
    for name in EXPORTED_TABLES:
        tables[name].createOrReplaceTempView(name)
    create_catalog_objects(
        spark, None, [*map(by_month, DATED_TABLES), *get_catalog_objects()], as_of
    )


def deploy_catalog(
    spark: SparkSession,
    export_path: str,
    database: str,
    *,
    as_of: datetime = policy.AS_OF,
) -> None:
    """Like `register_catalog`, but create the objects in a database shared by all of the application's sessions.

    The export is read in place, so dropping the definitions deletes no data. Without a metastore they
    last only until the application exits; use `store_database` to persist them across applications.
    """
    stored_db = StoredDatabase.find(spark, export_path)
    tables = open_tables(spark, export_path)
    layouts = stored_db.layouts if stored_db else {}
    StoredDatabase.new(
        export_path, tables.__getitem__, get_catalog_objects(), as_of, **layouts
    ).attach(spark, database)


def stage_database(
    published: Publication, tables: Tables, as_of: datetime
) -> StoredDatabase:
    """Stage the ten tables as a plain export, with the catalog metadata other applications need to attach it."""
    published.stage({f"{name}.parquet": tables[name] for name in EXPORTED_TABLES})
    stored_db = StoredDatabase.new(
        published.root, tables.__getitem__, get_catalog_objects(), as_of
    )
    stored_db.save(published.spark, published.reserve(CATALOG_FOLDER))
    return stored_db


@job
def deploy_sql_catalog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    database: str | None = None,
    as_of: datetime = policy.AS_OF,
) -> DataFrame:
    """Deploy the catalog and query the cost, price, average rating and pending quantity of each requested product.

    If `database` is set, the definitions outlive the session. If `output` is also set, they are stored there
    with the tables so other applications can attach them. Without `output`, an export is read in place.
    """
    tables = open_tables(spark, source)
    if not database:
        register_catalog(spark, tables, as_of=as_of)
    elif (
        output is None and isinstance(source, str) and not Store(spark, source).version
    ):
        deploy_catalog(spark, source, database, as_of=as_of)
    else:
        with publication(spark, output, "catalog") as published:
            stored_db = stage_database(published, tables, as_of)
        stored_db.attach(spark, database)

    functions_by_column = {
        "production_cost": "production_cost",
        "current_price": "current_price",
        "average_rating": "product_average_rating",
        "pending_quantity": "pending_production",
    }
    exprs = (
        f"{qualified_name(database, function)}(product_id) AS {column}"
        for column, function in functions_by_column.items()
    )
    return (
        tables["requests"]
        .select("product_id")
        .dropna()
        .distinct()
        .selectExpr("product_id", *exprs)
    )
