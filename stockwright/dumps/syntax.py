"""Parses INSERT statements into column names and values, line by line, using regular expressions in the JVM."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.dumps.folders import read_dump_lines
from stockwright.dumps.names import DECLARED_NAMES, DumpNames
from stockwright.dumps.schema import (
    DECLARATIONS,
    DUMP_TABLES,
    NOW,
    DumpColumn,
    DumpTable,
)
from stockwright.registry import job
from stockwright.sources.tables import Source

# Key columns that uniquely identify a file and a line within it.
FILE_KEY = ["dump_id", "table_name"]
LINE_KEY = [*FILE_KEY, "line_id"]

# Unbounded quantifiers are possessive to avoid backtracking, so input of any length matches in constant stack space.
_LITERAL = r"(?:('[^']*+(?:''[^']*+)*+'|-?\d++(?:\.\d++)?+)|(?i:null))"
_INSERT_PREFIX = (
    r"(?i)\A *+insert ++into ++\w++ *+\( *+\w++ *+(?:, *+\w++ *+)*+\) *+values"
)
_VALUES_TUPLE = rf"\A *+\( *+{_LITERAL} *+(?:, *+{_LITERAL} *+)*+\) *+; *+\z"
_SKIPPED_LINE = r"(?i)\A *+(?:\z|--|use ++[^ ])"
_BATCH_SEPARATOR = r"(?i)\A *+go *+\z"
_MONTH_FIRST_DATE = r"\A'(\d\d?)/(\d\d?)/((?!0000)\d{4})'\z"
# The capture group in `_LITERAL` yields an empty string for an unquoted NULL.
_NULL = ""


def select_table_lines(
    dump_lines: DataFrame, tables: Iterable[DumpTable] = DUMP_TABLES.values()
) -> DataFrame:
    """Select the lines of the given tables' files, adding `table_name` and a `skipped` flag.

    Empty lines, comments and `USE` statements are flagged as skipped.
    """
    return dump_lines.where(
        F.col("file_name").isin([table.file_name for table in tables])
    ).select(
        "line_id",
        "dump_id",
        F.substring_index("file_name", ".", 1).alias("table_name"),
        "line_text",
        F.col("line_text").rlike(_SKIPPED_LINE).alias("skipped"),
    )


def find_unmatched_lines(unbundled_lines: DataFrame, bundle: str) -> DataFrame:
    """Return the bundle's lines that match no table, excluding skipped lines and the `GO` batch separator."""
    has_content = ~F.col("line_text").rlike(_SKIPPED_LINE) & ~F.col("line_text").rlike(
        _BATCH_SEPARATOR
    )
    unmatched_df = unbundled_lines.where((F.col("file_name") == bundle) & has_content)
    return unmatched_df.select(
        "line_id", "dump_id", F.col("file_name").alias("table_name"), "line_text"
    )


def parse_lines(
    dump_lines: DataFrame,
    tables: Iterable[DumpTable] = DUMP_TABLES.values(),
    names: DumpNames = DECLARED_NAMES,
) -> DataFrame:
    """Parse each non-skipped line into `cells`, a map from column name to value in statement order.

    `cells` is null for a malformed line. All values are strings: string literals are unquoted, numbers
    are kept as written and dates are formatted as yyyy-MM-dd.
    """
    values_clause = F.substr("line_text", F.length("head") + 1)
    tokenized_df = (
        select_table_lines(dump_lines, tables)
        .where(~F.col("skipped"))
        .withColumn("head", F.regexp_extract("line_text", _INSERT_PREFIX, 0))
        .transform(
            _with_columns_no_inline,
            words=F.regexp_extract_all(F.lower("head"), F.lit(r"\w++"), 0),
            literals=F.when(
                values_clause.rlike(_VALUES_TUPLE),
                F.regexp_extract_all(values_clause, F.lit(_LITERAL), 1),
            ),
            declared=_column_metadata_map(lambda column: column.data_type),
        )
        # `words` contains "insert", "into", the table name, the column names and "values".
        .withColumn(
            "names", F.slice("words", 4, F.greatest(F.size("words") - 4, F.lit(0)))
        )
        .withColumn(
            "names", names.declared_columns(F.col("table_name"), F.col("names"))
        )
        .withColumn("types", F.transform("names", lambda name: F.col("declared")[name]))
        .withColumn("values", F.zip_with("types", "literals", _parse_literal))
    )
    is_well_formed = (
        (
            names.file_of_table(F.get("words", 2))
            == F.concat("table_name", F.lit(".sql"))
        )
        & (F.size("names") == F.array_size("literals"))
        & (F.size("names") == F.size(F.array_distinct("names")))
        & F.forall("types", lambda data_type: data_type.isNotNull())
        & (
            F.array_size(F.array_compact("values"))
            == F.array_size(F.array_remove("literals", _NULL))
        )
    )
    cells = F.when(is_well_formed, F.map_from_arrays("names", "values"))
    return _with_columns_no_inline(tokenized_df, cells=cells).select(
        *LINE_KEY, "line_text", "cells"
    )


def parse_typed_rows(
    dump_lines: DataFrame,
    tables: Iterable[DumpTable] = DUMP_TABLES.values(),
    as_of: datetime = policy.AS_OF,
    names: DumpNames = DECLARED_NAMES,
) -> DataFrame:
    """Parse each non-skipped line into a wide typed row, filling omitted columns with their defaults.

    The output schema is the union of all tables' columns, with nulls where a row's table lacks a column.
    This lets one query plan handle all tables, and Parquet stores the nulls with negligible overhead.
    """
    cells = F.col("cells")
    defaults = _column_metadata_map(
        lambda column: as_of if column.default == NOW else column.default
    )
    cells_with_defaults = F.map_concat(
        cells, F.map_filter(defaults, lambda name, _: ~F.map_contains_key(cells, name))
    )
    # Cast the whole row at once. Per-column casts would generate a method too large for the JIT compiler.
    column_types = {column.name: column.data_type for column in DECLARATIONS}
    typed_row = F.to_variant_object(cells_with_defaults).cast(
        f"struct<{','.join(map(':'.join, column_types.items()))}>"
    )
    return parse_lines(dump_lines, tables, names).select(
        *LINE_KEY,
        "line_text",
        cells.isNotNull().alias("well_formed"),
        F.map_keys(cells).alias("column_names"),
        F.inline(F.array(typed_row)),
    )


def in_tables(names: Iterable[str]) -> Column:
    """Return whether a line belongs to one of the named tables."""
    return F.expr(f"table_name IN ({', '.join(map(repr, names))})")


def _column_metadata_map(get_attribute: Callable[[DumpColumn], object]) -> Column:
    """Build a map from column name to `get_attribute(column)`, as a string, for the line's table."""
    entries = []
    for table in DUMP_TABLES.values():
        pairs = ",".join(
            f"{column.name}={get_attribute(column)}"
            for column in table.columns
            if get_attribute(column) is not None
        )
        entries += [
            f"'{table.name}'",
            f"str_to_map('{pairs}', ',', '=')" if pairs else "map()",
        ]
    return F.expr(f"map({', '.join(entries)})[table_name]")


def _with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so Spark does not inline them into each downstream expression."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _parse_literal(data_type: Column, literal: Column) -> Column:
    """Parse a SQL literal, returning null if it is NULL or invalid for `data_type`."""
    unquoted = F.replace(
        literal.substr(F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'")
    )
    iso_date = (
        F.regexp_replace(literal, _MONTH_FIRST_DATE, "$3-$1-$2")
        .try_cast("date")
        .cast("string")
    )
    return (
        F.when(literal == _NULL, None)
        .when(
            data_type == "bigint",
            F.when(literal.try_cast("bigint").isNotNull(), literal),
        )
        .when(data_type == "int", F.when(literal.try_cast("int").isNotNull(), literal))
        .when(data_type == "string", F.when(literal.startswith("'"), unquoted))
        .when(
            data_type == "double",
            F.when(F.abs(literal.try_cast("double")) < float("inf"), literal),
        )
        .when(literal.rlike(_MONTH_FIRST_DATE), iso_date)
    )


@job
def parse_insert_dump(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each statement line into arrays of column names and values, both null if the line is malformed.

    A well-formed line inserts one row into its file's table, lists only declared columns without
    duplicates, and gives each a value of the correct type. Defaults are not applied and constraints
    are not validated.
    """
    return parse_lines(read_dump_lines(spark, source)).select(
        "line_id",
        "dump_id",
        "table_name",
        F.col("cells").isNotNull().alias("well_formed"),
        F.map_keys("cells").alias("column_names"),
        F.map_values("cells").alias("column_values"),
    )
