"""Constraint checks for the dump schema, each returning the violating lines.

Each check evaluates all well-formed lines, even those that violate other constraints, and covers all
14 tables in one pass. With `strict=True`, a check raises an error if it finds any violations.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.dumps.folders import read_dump_lines
from stockwright.dumps.schema import DECLARATIONS, DUMP_TABLES, DumpColumn, DumpTable
from stockwright.dumps.syntax import FILE_KEY, LINE_KEY, parse_typed_rows, in_tables
from stockwright.functions.text import normalise_key
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.registry import check
from stockwright.sources.tables import Source

# Map each key's columns to the tables that declare that key.
PRIMARY_KEYS = {("id",): list(DUMP_TABLES)}
UNIQUE_KEYS = {
    key: [
        candidate.name
        for candidate in DUMP_TABLES.values()
        if key in candidate.unique_keys
    ]
    for table in DUMP_TABLES.values()
    for key in table.unique_keys
}

# Maps each constrained column to a predicate that is true when its value violates the constraint.
ViolationConditions = dict[DumpColumn, Column]


def not_null_violations() -> ViolationConditions:
    """Return predicates for required columns that are null after defaults are applied."""
    return _restrict_to_declaring_tables(
        {
            column: F.col(column.name).isNull()
            for column in DECLARATIONS
            if column.required
        }
    )


def max_length_violations() -> ViolationConditions:
    length_limited_columns = [column for column in DECLARATIONS if column.max_length]
    return _restrict_to_declaring_tables(
        {
            column: F.length(column.name) > column.max_length
            for column in length_limited_columns
        }
    )


def range_violations() -> ViolationConditions:
    bounded_columns = [column for column in DECLARATIONS if column.bounds]
    return _restrict_to_declaring_tables(
        {
            column: ~F.col(column.name).between(*column.bounds)
            for column in bounded_columns
        }
    )


def _restrict_to_declaring_tables(
    conditions: ViolationConditions,
) -> ViolationConditions:
    return {
        column: condition & in_tables(DECLARATIONS[column])
        for column, condition in conditions.items()
    }


def _find_violations(
    df: DataFrame,
    conditions: ViolationConditions,
    **detail_fns: Callable[[DumpColumn], object]
) -> DataFrame:
    """Return one row per line and column whose condition holds, with an extra column for each of `detail_fns`."""
    violation_structs = [
        F.when(
            condition,
            F.struct(
                F.lit(column.name).alias("column_name"),
                *(
                    F.lit(detail_fn(column)).alias(name)
                    for name, detail_fn in detail_fns.items()
                ),
            ),
        )
        for column, condition in conditions.items()
    ]
    invalid_df = df.where(reduce(or_, conditions.values()))
    return _explode_non_null_structs(invalid_df, violation_structs).select(
        "line_id", "column_name", *FILE_KEY, *detail_fns
    )


def _explode_non_null_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Return one row per line and non-null struct, with the struct's fields flattened into columns."""
    exploded_df = df.select(*LINE_KEY, F.explode(F.array(*structs)).alias("entry"))
    return exploded_df.where(F.col("entry").isNotNull()).select(*LINE_KEY, "entry.*")


def extract_key_values(
    df: DataFrame, tables_by_key: dict[tuple[str, ...], list[str]]
) -> DataFrame:
    """Return each row's normalised `key_value` for each key of its table, or null if any key column is null."""
    string_columns = {
        column.name for column in DECLARATIONS if column.data_type == "string"
    }

    def build_key_struct(key: tuple[str, ...]) -> Column:
        all_non_null = reduce(and_, (F.col(name).isNotNull() for name in key))
        key_value = F.concat_ws(
            ",",
            *(normalise_key(name) if name in string_columns else name for name in key),
        )
        return F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            F.when(all_non_null, key_value).alias("key_value"),
        )

    return _explode_non_null_structs(
        df,
        [
            F.when(in_tables(tables), build_key_struct(key))
            for key, tables in tables_by_key.items()
        ],
    )


def find_duplicate_keys(key_values_df: DataFrame) -> DataFrame:
    """Return the `extract_key_values` rows that duplicate an earlier key in the same file, with its `first_line_id`.

    Duplicates are usually rare. Materialising them gives Spark their size, so it can join them back
    to their lines without a second shuffle.
    """
    key_cols = [*FILE_KEY, "key_columns", "key_value"]
    key_counts_df = key_values_df.groupBy(key_cols).agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("holders")
    )
    duplicates_df = materialize(key_counts_df.where(F.col("holders") > 1))
    return lookup_join(key_values_df, duplicates_df, key_cols).where(
        F.col("line_id") > F.col("first_line_id")
    )


def find_orphan_foreign_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return the foreign keys in `child_df` whose value (`missing_id`) has no match in `parent_df` in the same dump."""
    fk_conditions = {
        column: F.col(column.name).isNotNull()
        for column in DECLARATIONS
        if column.parent
    }
    references_df = _find_violations(
        child_df,
        fk_conditions,
        parent_table=lambda column: column.parent,
        missing_id=lambda column: F.col(column.name),
    )
    parent_ids_df = (
        parent_df.where(in_tables(column.parent for column in fk_conditions))
        .select(*FILE_KEY, "id")
        .distinct()
    )
    join_keys = ["dump_id", "parent_table", "missing_id"]
    return lookup_join(
        references_df, parent_ids_df.toDF(*join_keys), join_keys, "left_anti"
    ).select(references_df.columns)


def _read_well_formed_rows(
    spark: SparkSession,
    source: Source,
    table_filter: Callable[[DumpTable], object] = bool,
) -> DataFrame:
    """Read the well-formed rows. Files of tables excluded by `table_filter` are not parsed."""
    return parse_typed_rows(
        read_dump_lines(spark, source), list(filter(table_filter, DUMP_TABLES.values()))
    ).where("well_formed")


@check
def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find dump rows whose id is missing or duplicates that of an earlier line in the same file."""
    ids_df = materialize(_read_well_formed_rows(spark, source).select(*LINE_KEY, "id"))
    duplicates_df = find_duplicate_keys(
        extract_key_values(ids_df, PRIMARY_KEYS)
    ).select(
        "line_id",
        *FILE_KEY,
        F.lit("duplicate_id").alias("problem"),
        F.col("key_value").cast("bigint").alias("row_id"),
        "first_line_id",
    )
    missing_ids_df = ids_df.where(F.col("id").isNull()).select(
        *LINE_KEY, F.lit("missing_id").alias("problem")
    )
    return duplicates_df.unionByName(missing_ids_df, allowMissingColumns=True)


@check
def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find dump rows that duplicate a unique key. String comparison ignores case and trailing spaces."""
    key_values_df = materialize(
        extract_key_values(
            _read_well_formed_rows(spark, source, lambda table: table.unique_keys),
            UNIQUE_KEYS,
        )
    )
    return find_duplicate_keys(key_values_df).select(
        "line_id", "key_columns", *FILE_KEY, "first_line_id"
    )


@check
def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find dump rows that reference a parent row missing from their dump."""
    foreign_keys = [column.name for column in DECLARATIONS if column.parent]
    df = materialize(
        _read_well_formed_rows(spark, source).select(*LINE_KEY, "id", *foreign_keys)
    )
    return find_orphan_foreign_keys(df, df)


@check
def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required values in dump rows that are explicitly null, or omitted with no default."""

    def classify_null(column: DumpColumn) -> Column:
        return F.when(
            F.array_contains("column_names", column.name), "explicit_null"
        ).otherwise("omitted")

    return _find_violations(
        _read_well_formed_rows(spark, source),
        not_null_violations(),
        problem=classify_null,
    )


@check
def check_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find ratings, discounts and order quantities in dump rows that are outside their allowed ranges."""
    df = _read_well_formed_rows(
        spark, source, lambda table: any(column.bounds for column in table.columns)
    )
    return _find_violations(
        df, range_violations(), bad_value=lambda column: F.col(column.name)
    )


@check
def check_string_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings in dump rows that exceed their column's maximum length, measured in code points."""
    return _find_violations(
        _read_well_formed_rows(
            spark,
            source,
            lambda table: any(column.max_length for column in table.columns),
        ),
        max_length_violations(),
        actual_length=lambda column: F.length(column.name),
        max_length=lambda column: column.max_length,
    )
