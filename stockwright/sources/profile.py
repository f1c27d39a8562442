"""Validate an export against its declared schema and profile it before downstream use."""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import batched
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.lineage import materialize
from stockwright.plans.threads import map_concurrently
from stockwright.registry import job
from stockwright.sources.schemas import (
    EXPORTED_TABLES,
    WIDENED_COLUMN_TYPES,
    table_path,
)
from stockwright.sources.store import Store

_FOOTER_BATCH_SIZE = 256


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


@job
def scan_typed_tables(spark: SparkSession, source: str) -> DataFrame:
    """Return row and null counts per column for every exported table, validated against its declared schema.

    Raises `SchemaMismatch` if a file is missing a declared column or stores it with a different type. By
    default, Spark would read a missing column as nulls. In workflow output, stock may be widened to 64 bits.
    """
    profiles = map_concurrently(
        spark, partial(_profile_table, spark, source), EXPORTED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    store = Store(spark, source)
    columns = list(EXPORTED_TABLES[table])
    allowed_types = {
        name: {declared_type} for name, declared_type in EXPORTED_TABLES[table].items()
    }
    if table in store:
        allowed_types = {
            name: types | {WIDENED_COLUMN_TYPES.get((table, name))} - {None}
            for name, types in allowed_types.items()
        }
        for folder in store.folders(table):
            _validate_and_count(spark, folder, allowed_types)
        counts_df = store.read(table).agg(*_count_expressions(columns))
    else:
        counts_df = _validate_and_count(spark, table_path(source, table), allowed_types)

    return (
        counts_df.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["row_count", *columns]
            )
        )
        .unpivot("row_count", columns, "column_name", "filled")
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )
    )


def _count_expressions(columns: Iterable[str]) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in columns),
    ]


def _validate_and_count(
    spark: SparkSession, path: str, allowed_types: dict[str, set[str]]
) -> DataFrame:
    """Validate the schema of every file and return row and non-null counts per file."""
    df = _read_with_schema_check(spark, path, allowed_types)
    file_counts_df = materialize(
        df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            *_count_expressions(allowed_types)
        )
    )
    # Schema merging hides columns missing from only some files, so recheck any file with an all-null column.
    suspect_files_df = file_counts_df.where(F.least(*allowed_types) == 0).select("file")
    for batch in batched(suspect_files_df.toLocalIterator(), _FOOTER_BATCH_SIZE):
        map_concurrently(
            spark,
            lambda row: _read_with_schema_check(
                spark, unquote(row.file), allowed_types
            ),
            batch,
        )
    return file_counts_df


def _read_with_schema_check(
    spark: SparkSession, path: str, allowed_types: dict[str, set[str]]
) -> DataFrame:
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(
            f"{path}: its files disagree about the type of a column"
        ) from error
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {' or '.join(sorted(types))}"
        for name, types in allowed_types.items()
        if actual_types.get(name) not in types
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return df
