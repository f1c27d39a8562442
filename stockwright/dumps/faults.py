"""Validate parsed lines against all constraints of the dump schema and report their errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.dumps import checks
from stockwright.dumps.schema import DUMP_TABLES
from stockwright.dumps.syntax import LINE_KEY, in_tables
from stockwright.plans.lineage import materialize

# In order of precedence: a line with several errors is rejected for the first one listed.
_ERROR_TYPES = [
    "malformed",
    "missing_value",
    "too_long",
    "out_of_range",
    "duplicate_key",
    "missing_parent",
]


def find_all_errors(parsed_df: DataFrame) -> DataFrame:
    """Return each line's validation errors as `fault` rows, treating every well-formed line as a valid parent."""
    well_formed_df = parsed_df.where("well_formed")
    return _find_single_file_errors(parsed_df).union(
        _find_foreign_key_errors(well_formed_df, well_formed_df)
    )


def _error_struct(error_type: str, columns: Column | str = "") -> Column:
    """Build a struct of the error type and affected columns that sorts by precedence."""
    fields = {
        "rank": _ERROR_TYPES.index(error_type),
        "outcome": error_type,
        "columns": columns,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _find_single_file_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the errors that can be detected without reading another file."""
    well_formed_df = parsed_df.where("well_formed")
    conditions_by_error_type = {
        "missing_value": checks.not_null_violations(),
        "too_long": checks.max_length_violations(),
        "out_of_range": checks.range_violations(),
    }
    error = F.when(~F.col("well_formed"), _error_struct("malformed"))
    for error_type, conditions in conditions_by_error_type.items():
        for column, condition in conditions.items():
            error = error.when(condition, _error_struct(error_type, column.name))
    duplicates_df = checks.find_duplicate_keys(
        checks.extract_key_values(
            well_formed_df, checks.PRIMARY_KEYS | checks.UNIQUE_KEYS
        )
    )
    row_errors_df = parsed_df.select(*LINE_KEY, error.alias("fault")).where(
        F.col("fault").isNotNull()
    )
    return row_errors_df.union(
        duplicates_df.select(
            *LINE_KEY, _error_struct("duplicate_key", F.col("key_columns"))
        )
    )


def _find_foreign_key_errors(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    return checks.find_orphan_foreign_keys(child_df, parent_df).select(
        *LINE_KEY, _error_struct("missing_parent", F.col("column_name"))
    )


def find_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the highest-precedence error for each line that cannot be loaded.

    Rejections cascade from parents to children, so tables at the same dependency depth are validated
    together against the parent rows that have not been rejected.
    """

    def get_first_error_per_line(errors_df: DataFrame) -> DataFrame:
        return materialize(
            errors_df.groupBy(LINE_KEY).agg(F.min("fault").alias("fault"))
        )

    rejected_df = get_first_error_per_line(_find_single_file_errors(parsed_df))
    for depth in sorted({table.depth for table in DUMP_TABLES.values()} - {0}):
        tables_at_depth = [
            table for table in DUMP_TABLES.values() if table.depth == depth
        ]
        valid_df = parsed_df.join(rejected_df, LINE_KEY, "left_anti")
        child_df = valid_df.where(in_tables(table.name for table in tables_at_depth))
        parent_df = valid_df.where(
            in_tables(
                parent.name for table in tables_at_depth for parent in table.parents
            )
        )
        rejected_df = get_first_error_per_line(
            rejected_df.union(_find_foreign_key_errors(child_df, parent_df))
        )
    return rejected_df
