"""Validates tables and splits them into a database that satisfies all constraints, plus quarantined rows.

Parent tables are processed before their children, so rejections cascade through foreign keys. Cross-row
violations (duplicate keys and orphaned references) are detected from the key columns alone. The full
rows are then scanned once to write both outputs and collect row counts. They are shuffled only if
the set of violating keys is too large to broadcast.

An incremental batch is split in the same way, and is also checked against its target database. The batch's
ids are pushed down into the target's scans, and only unique key columns are read from other stored rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright import policy
from stockwright.functions.rules import first_matching_rule
from stockwright.functions.text import normalise_key
from stockwright.operators.constraints import (
    LENGTH_LIMITS,
    OPTIONAL_COLUMNS,
    RANGES,
    UNIQUE_KEYS,
)
from stockwright.plans.files import SharedPath
from stockwright.plans.joins import flag_existing_keys, lookup_join
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.plans.threads import map_concurrently
from stockwright.publishing.folders import publication
from stockwright.registry import RuleViolation, job
from stockwright.sources.keys import KeySet
from stockwright.sources.schemas import EXPORTED_TABLES, FOREIGN_KEYS, table_path
from stockwright.sources.tables import Source, Tables, open_tables, scan_table

KEPT = "kept"
QUARANTINED = "quarantined"
COUNTS = "counts"
REASON = "quarantine_reason"

_FOREIGN_KEYS_BY_TABLE = {
    name: [fk for fk in FOREIGN_KEYS if fk.table == name] for name in EXPORTED_TABLES
}


@job
def quarantine_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rows that violate a constraint or reference a quarantined row, and return each row's outcome.

    The outcome is the first match among `missing_value`, `too_long`, `out_of_range`, `duplicate_key` (a row
    with a lower id has the same unique key, or another row has the same id) and `missing_parent`, otherwise
    `kept`. The valid rows are published unchanged and atomically to `<output>/kept`, which can be used as a
    source. `<output>/quarantined/<table>` holds the invalid rows with their reason, and `<output>/counts`
    the row counts of both. With `strict`, any invalid row fails the job and nothing is published.
    """
    tables = open_tables(spark, source)
    return _split_tables(
        spark, {name: tables[name] for name in EXPORTED_TABLES}, None, output, strict
    )


@job
def quarantine_batch(
    spark: SparkSession,
    source: str | Mapping[str, DataFrame],
    output: str | None = None,
    *,
    into: Source,
    strict: bool = False,
) -> DataFrame:
    """Like `quarantine_export`, but for a batch of new rows to be appended to the database `into`.

    An id or unique key that already exists in `into` is a `duplicate_key`, and a foreign key may reference
    an existing row or a valid new one. The valid rows can therefore be appended without violating a
    constraint; `into` itself is not modified. `source` is a directory with a subset of the tables, or DataFrames
    by table name, such as the `quarantined_rows` of a previous run once they or their parents are fixed.
    """
    if isinstance(source, str):
        table_names = [
            name
            for name in EXPORTED_TABLES
            if SharedPath(spark, table_path(source, name)).exists()
        ]
        if not table_names:
            raise FileNotFoundError(f"{source} holds none of the tables.")
        source = {name: scan_table(spark, source, name) for name in table_names}
    if not source or source.keys() - EXPORTED_TABLES.keys():
        raise ValueError(
            f"A batch consists of some of the tables {[*EXPORTED_TABLES]}, not of {[*source]}."
        )
    return _split_tables(spark, source, open_tables(spark, into), output, strict)


def quarantined_rows(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read a run's quarantined rows, without the reason column, for each table that has any."""
    table_names = (
        spark.read.parquet(f"{output}/{COUNTS}")
        .where("quarantined_rows > 0")
        .select("table_name")
        .collect()
    )
    return {
        name: spark.read.parquet(f"{output}/{QUARANTINED}/{name}").drop(REASON)
        for (name,) in table_names
    }


def _split_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stored_tables: Tables | None,
    output: str | None,
    strict: bool,
) -> DataFrame:
    valid_tables, counts = {}, []
    with scratch_space(spark), publication(spark, output, "quarantine") as published:
        valid_root = published.reserve(KEPT)
        quarantine_root = published.reserve(QUARANTINED)

        def split_table(name: str) -> tuple[str, int, int]:
            labeled_df = with_quarantine_reason(
                name, tables[name], valid_tables, stored_tables
            )
            row_counts = write_valid_and_quarantined(
                labeled_df, table_path(valid_root, name), f"{quarantine_root}/{name}"
            )
            valid_tables[name] = spark.read.schema(tables[name].schema).parquet(
                table_path(valid_root, name)
            )
            return name, *row_counts

        parents = {
            name: [
                fk.parent for fk in _FOREIGN_KEYS_BY_TABLE[name] if fk.parent in tables
            ]
            for name in tables
        }
        sorter = TopologicalSorter(parents)
        sorter.prepare()
        while ready := sorter.get_ready():
            counts += map_concurrently(spark, split_table, ready)
            sorter.done(*ready)
            if strict and (
                violation_counts := {
                    name: num_invalid for name, _, num_invalid in counts if num_invalid
                }
            ):
                raise RuleViolation(
                    f"Rows break the rules, at least these many: {violation_counts}"
                )
        counts_df = spark.createDataFrame(
            counts, "table_name string, kept_rows bigint, quarantined_rows bigint"
        )
        published.stage({COUNTS: counts_df.coalesce(1)})

    def read_outcomes(name: str) -> DataFrame:
        id_schema = StructType([tables[name].schema["id"]])
        valid_df = spark.read.schema(id_schema).parquet(
            table_path(f"{published.root}/{KEPT}", name)
        )
        quarantined_df = spark.read.schema(id_schema.add(REASON, "string")).parquet(
            f"{published.root}/{QUARANTINED}/{name}"
        )
        return (
            valid_df.withColumn(REASON, F.lit(KEPT))
            .union(quarantined_df)
            .select(F.lit(name), "id", REASON)
        )

    return reduce(DataFrame.union, map(read_outcomes, tables)).toDF(
        "table_name", "row_id", "outcome"
    )


def write_valid_and_quarantined(
    labeled_df: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[int, int]:
    """Split rows by `REASON` into two new directories in one scan, and return the valid and quarantined counts."""
    spark = labeled_df.sparkSession
    observation = Observation()
    is_valid = F.col(REASON) == KEPT
    observed_df = labeled_df.observe(
        observation,
        F.count_if(is_valid).alias(KEPT),
        F.count_if(~is_valid).alias(QUARANTINED),
    )
    observed_df.write.partitionBy(REASON).parquet(quarantine_path)
    if (
        valid_partition := SharedPath(spark, f"{quarantine_path}/{REASON}={KEPT}")
    ).exists():
        valid_partition.move_to(valid_path)
    else:
        labeled_df.drop(REASON).limit(0).write.parquet(valid_path)
    return observation.get.get(KEPT, 0), observation.get.get(QUARANTINED, 0)


def with_quarantine_reason(
    table_name: str,
    df: DataFrame,
    valid_tables: Mapping[str, DataFrame],
    stored_tables: Tables | None = None,
) -> DataFrame:
    """Add the `REASON` column, validating `df` against its parents in `valid_tables` and any `stored_tables`."""
    invalid_keys = {"id": _find_duplicate_key_ids(table_name, df)}
    if stored_tables is not None:
        invalid_keys["id"] = (
            invalid_keys["id"]
            .union(_find_ids_conflicting_with_stored(table_name, df, stored_tables))
            .distinct()
        )
    for fk in _FOREIGN_KEYS_BY_TABLE[table_name]:
        unmatched_df = df.select(F.col(fk.column).alias("id")).dropna().distinct()
        if fk.parent in valid_tables:
            unmatched_df = unmatched_df.join(valid_tables[fk.parent], "id", "left_anti")
        if stored_tables is not None:
            lookup_keys = KeySet(unmatched_df)
            unmatched_df = lookup_keys.rows.toDF("id").join(
                lookup_keys.find_in(stored_tables, fk.parent, "id"), "id", "left_anti"
            )
        invalid_keys[fk.column] = unmatched_df
    violations_df = materialize(
        reduce(
            DataFrame.union,
            (
                ids_df.withColumn("of", F.lit(column))
                for column, ids_df in invalid_keys.items()
            ),
        )
    )

    flagged_df = df
    for column in invalid_keys:
        invalid_values_df = violations_df.where(F.col("of") == column).select(
            F.col("id").alias(column)
        )
        flagged_df = flag_existing_keys(flagged_df, invalid_values_df, f"_bad_{column}")
    reason = first_matching_rule(
        missing_value=_has_missing_value(table_name),
        too_long=_exceeds_max_length(table_name),
        out_of_range=_any_of(
            ~F.col(column).between(*bounds)
            for column, bounds in RANGES.get(table_name, {}).items()
        ),
        duplicate_key=F.col("_bad_id"),
        missing_parent=_any_of(
            F.col(f"_bad_{fk.column}") for fk in _FOREIGN_KEYS_BY_TABLE[table_name]
        ),
    )
    return flagged_df.select(*df.columns, reason.otherwise(KEPT).alias(REASON))


def _find_duplicate_key_ids(table_name: str, df: DataFrame) -> DataFrame:
    duplicate_ids_df = df.groupBy("id").count().where(F.col("count") > 1).select("id")
    for key_columns in UNIQUE_KEYS.get(table_name, []):
        keys_df = _select_normalized_keys(df, key_columns)
        key_counts_df = keys_df.groupBy("key").agg(
            F.min("id").alias("first"), F.count("*").alias("holders")
        )
        duplicates_df = lookup_join(
            keys_df, materialize(key_counts_df.where(F.col("holders") > 1)), "key"
        ).where("id > first")
        duplicate_ids_df = duplicate_ids_df.union(duplicates_df.select("id"))
    return duplicate_ids_df.distinct()


def _find_ids_conflicting_with_stored(
    table_name: str, df: DataFrame, stored_tables: Tables
) -> DataFrame:
    """Return the ids of new rows whose id or unique key already exists in the stored table."""
    conflicting_ids_df = (
        KeySet(df.select("id")).find_in(stored_tables, table_name, "id").select("id")
    )
    for key_columns in UNIQUE_KEYS.get(table_name, []):
        new_keys_df = materialize(_select_normalized_keys(df, key_columns))
        existing_keys_df = (
            _select_normalized_keys(stored_tables[table_name], key_columns)
            .join(new_keys_df, "key", "left_semi")
            .select("key")
            .distinct()
        )
        conflicting_ids_df = conflicting_ids_df.union(
            lookup_join(new_keys_df, existing_keys_df, "key", "left_semi").select("id")
        )
    return conflicting_ids_df


def _select_normalized_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return `(id, key)` for rows with a non-null id and key columns, with the key normalized for comparison."""
    non_null_df = df.select("id", *key_columns).dropna()
    normalized_cols = (
        normalise_key(column) if dtype == "string" else column
        for column, dtype in non_null_df.dtypes[1:]
    )
    return non_null_df.select("id", F.struct(*normalized_cols).alias("key"))


def _has_missing_value(table_name: str) -> Column:
    null_checks = [
        F.isnull(column)
        for column in EXPORTED_TABLES[table_name]
        if column not in OPTIONAL_COLUMNS.get(table_name, ())
    ]
    if table_name == "customer_orders":
        null_checks.append(
            F.isnotnull("shipment_id")
            & _any_of(map(F.isnull, ("address_id", "shipper_name", "payment")))
        )
        null_checks.append(F.isnotnull("payment") & F.isnull("payment.transaction_id"))
    return _any_of(null_checks)


def _exceeds_max_length(table_name: str) -> Column:
    string_columns = [
        column
        for column, dtype in EXPORTED_TABLES[table_name].items()
        if dtype == "string"
    ]
    if table_name == "customer_orders":
        string_columns.append("payment.transaction_id")
    limits = {
        column: LENGTH_LIMITS.get(column, policy.MAX_TEXT_LENGTH)
        for column in string_columns
    }
    return _any_of(
        F.length(column) > limit for column, limit in limits.items() if limit
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
