"""Load dumps into typed tables, either file by file or row by row.

All dumps are loaded together. In the output tables, `dump_id` identifies each row's source database
and `line_id` its source line. Each load is a single commit that records a digest of every file.
Loads are idempotent: unchanged dumps are skipped, so a rerun completes an interrupted load without
duplicating rows. A dump with new or changed files under an already loaded id raises
`DumpConflict`. Use a separate output folder for each of these jobs.

If each dump is a single file with the statements for all tables, pass its file name as `bundle`.
Lines that match no table are reported under the bundle's name. If the dumps use different file,
table or column names, pass a mapping as `names`.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.dumps.faults import find_all_errors, find_rejected_lines
from stockwright.dumps.folders import read_dump_lines, split_bundle_by_table
from stockwright.dumps.names import DumpNames
from stockwright.dumps.schema import DUMP_TABLES
from stockwright.dumps.syntax import (
    FILE_KEY,
    LINE_KEY,
    parse_typed_rows,
    find_unmatched_lines,
    select_table_lines,
)
from stockwright.functions.rules import first_matching_rule
from stockwright.operators.costing import snapshot_line_prices, with_cost_and_price
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.registry import job
from stockwright.sources.changes import Change, append
from stockwright.sources.store import Store, open_output
from stockwright.sources.tables import Source

LOAD_REPORT = "load_report"
QUARANTINE = "quarantine"
IMPORTED_PRODUCTS = "imported_products"
SEEN_FILES = "seen_files"


class DumpConflict(ValueError):
    """Raised when a dump differs from the one already loaded under the same id."""


@job
def load_insert_dumps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = policy.AS_OF,
    bundle: str | None = None,
    names: DumpNames | str | None = None,
) -> DataFrame:
    """Load each dump file atomically, and return the load status of every table in every dump.

    `source` contains a `dump_lines` table or folders of text files. One invalid line fails its file,
    and the failure cascades to every non-empty file that depends on it; other files are still imported.
    Parents are therefore resolved before their children, and order lines are priced only from imported
    bills of materials. The `load_report` output table also records why each file failed.
    """
    store = open_output(spark, output, "dump_load")
    _load_new_dumps(
        store, source, partial(_load_files, as_of=as_of, bundle=bundle), names, bundle
    )
    return store.read(LOAD_REPORT).select(
        *FILE_KEY, "status", "rows_loaded", "price_total"
    )


@job
def load_dumps_with_quarantine(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = policy.AS_OF,
    bundle: str | None = None,
    names: DumpNames | str | None = None,
) -> DataFrame:
    """Load dumps row by row, and return each statement's outcome and the price stored for order lines.

    Invalid rows and the rows that depend on them are written to the `quarantine` table with their raw
    text and rejection reason. Loaded rows satisfy every schema constraint.
    """
    store = open_output(spark, output, "dump_load")
    _load_new_dumps(
        store, source, partial(_load_rows, as_of=as_of, bundle=bundle), names, bundle
    )
    result_df = store.read(QUARANTINE).select(
        "line_id", *FILE_KEY, "outcome", F.lit(None).cast("double").alias("line_price")
    )
    for name in DUMP_TABLES:
        price = F.col("unit_price") if name == "OrderDetails" else F.lit(None)
        result_df = result_df.union(
            store.read(name).select(
                "line_id", "dump_id", F.lit(name), F.lit("loaded"), price
            )
        )
    return result_df


@job
def import_products_with_defaults(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    names: DumpNames | str | None = None,
) -> DataFrame:
    """Append product rows from dumps to a typed table, without validating constraints.

    Omitted columns are filled with their defaults and counted in `defaults_used`. Explicit nulls are preserved.
    """
    store = open_output(spark, output, IMPORTED_PRODUCTS)
    _load_new_dumps(store, source, _import_products, names)
    return store.read(IMPORTED_PRODUCTS)


def _load_new_dumps(
    store: Store,
    source: Source,
    load_fn: Callable[[DataFrame, DumpNames], list[Change]],
    names: DumpNames | str | None,
    bundle: str | None = None,
) -> None:
    """Apply `load_fn` to the lines of all dumps not yet in the store, and commit the resulting changes."""
    names = DumpNames.of(store.spark, names)
    with scratch_space(store.spark):
        lines = read_dump_lines(store.spark, source, names)
        if bundle:
            lines = split_bundle_by_table(lines, bundle, names)
        files_df = (
            lines.where(
                F.col("file_name").isin(
                    bundle, *(table.file_name for table in DUMP_TABLES.values())
                )
            )
            .groupBy("dump_id", "file_name")
            .agg(
                F.count("*").alias("line_count"),
                F.bit_xor(F.xxhash64("line_id", "line_text")).alias("digest"),
            )
        )
        if SEEN_FILES in store:
            files_df = _find_new_dump_files(
                materialize(files_df), store.read(SEEN_FILES)
            )
            if files_df.isEmpty():
                return
            lines = lookup_join(
                lines, files_df.select("dump_id").distinct(), "dump_id", "left_semi"
            )
        source_label = F.lit(source if isinstance(source, str) else "a table")
        store.commit(
            [
                *load_fn(lines, names),
                append(SEEN_FILES, files_df.withColumn("source", source_label)),
            ]
        )


def _find_new_dump_files(files_df: DataFrame, seen_files_df: DataFrame) -> DataFrame:
    """Return the files of dumps not yet loaded. Raise `DumpConflict` if a loaded dump has new or changed files."""
    loaded_dumps_df = seen_files_df.select("dump_id", "source").distinct()
    if (
        conflict := files_df.join(seen_files_df, files_df.columns, "left_anti")
        .join(loaded_dumps_df, "dump_id")
        .first()
    ):
        raise DumpConflict(
            f"Dump {conflict.dump_id} was loaded from {conflict.source} without this version of {conflict.file_name}. "
            "Put the dump in a folder with a new number, or load it into another output."
        )
    return files_df.join(loaded_dumps_df, "dump_id", "left_anti")


def _load_files(
    lines: DataFrame, names: DumpNames, as_of: datetime, bundle: str | None
) -> list[Change]:
    parsed_df = materialize(
        parse_typed_rows(lines, as_of=as_of, names=names).drop(
            "line_text", "column_names"
        ),
        "table_name",
    )
    statuses_df = materialize(_compute_file_statuses(lines, parsed_df))
    imported_files_df = statuses_df.where(F.col("status") == "imported").select(
        FILE_KEY
    )
    tables = build_typed_tables(
        lookup_join(parsed_df, imported_files_df, FILE_KEY, "left_semi")
    )
    price_totals_df = (
        tables["OrderDetails"]
        .groupBy("dump_id", F.lit("OrderDetails").alias("table_name"))
        .agg(F.sum("unit_price").alias("price_total"))
    )
    if bundle:
        reason = F.format_string(
            "%d lines name no known table, from line %d", F.count("*"), F.min("line_id")
        )
        statuses_df = statuses_df.union(
            find_unmatched_lines(lines, bundle)
            .groupBy(FILE_KEY)
            .agg(F.lit("failed"), F.lit(0), reason)
        )
    return [
        *map(append, tables, tables.values()),
        append(LOAD_REPORT, statuses_df.join(price_totals_df, FILE_KEY, "left")),
    ]


def _load_rows(
    lines: DataFrame, names: DumpNames, as_of: datetime, bundle: str | None
) -> list[Change]:
    parsed_df = materialize(
        parse_typed_rows(lines, as_of=as_of, names=names).drop("column_names"),
        "table_name",
    )
    rejected_df = find_rejected_lines(parsed_df)
    tables = build_typed_tables(parsed_df.join(rejected_df, LINE_KEY, "left_anti"))
    quarantine_df = parsed_df.join(rejected_df, LINE_KEY).select(
        *LINE_KEY, "line_text", "fault.outcome", "fault.columns"
    )
    if bundle:
        unmatched_df = find_unmatched_lines(lines, bundle).withColumns(
            {"outcome": F.lit("malformed"), "columns": F.lit("")}
        )
        quarantine_df = quarantine_df.unionByName(unmatched_df)
    return [*map(append, tables, tables.values()), append(QUARANTINE, quarantine_df)]


def _import_products(lines: DataFrame, names: DumpNames) -> list[Change]:
    table = DUMP_TABLES["Products"]
    columns_with_defaults = F.lit(
        [column.name for column in table.columns if column.default is not None]
    )
    well_formed_df = parse_typed_rows(lines, [table], names=names).where("well_formed")
    products_df = well_formed_df.select(
        "line_id",
        "dump_id",
        *table.column_names,
        F.size(F.array_except(columns_with_defaults, "column_names")).alias(
            "defaults_used"
        ),
    )
    return [
        append(IMPORTED_PRODUCTS, products_df.withColumnRenamed("id", "product_id"))
    ]


def _compute_file_statuses(lines: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Compute `status`, `rows_loaded` and the failure `reason` for all 14 tables of each dump."""
    reason = F.rtrim(
        F.concat_ws(" ", F.lit("line"), "line_id", "fault.outcome", "fault.columns")
    )
    first_errors_df = (
        find_all_errors(parsed_df)
        .groupBy(FILE_KEY)
        .agg(F.min_by(reason, F.struct("line_id", "fault")).alias("reason"))
    )
    statement_counts_df = (
        select_table_lines(lines)
        .groupBy(FILE_KEY)
        .agg(F.count_if(~F.col("skipped")).alias("statements"))
    )
    map_entry = F.struct("table_name", F.struct("statements", "reason"))
    dumps_df = (
        statement_counts_df.join(first_errors_df, FILE_KEY, "left")
        .groupBy("dump_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("files"))
    )
    lineages = [F.lit([table.name, *table.ancestors]) for table in DUMP_TABLES.values()]
    dump_tables_df = dumps_df.withColumn(
        "lineage", F.explode(F.array(*lineages))
    ).withColumn("table_name", F.col("lineage")[0])

    # Every foreign key is NOT NULL, so a non-empty file fails if it or any ancestor file has an error.
    file_stats = F.col("files")[F.col("table_name")]
    first_failed_table = F.get(
        F.filter("lineage", lambda name: F.col("files")[name]["reason"].isNotNull()), 0
    )
    is_failed = (file_stats["statements"] > 0) & first_failed_table.isNotNull()
    return dump_tables_df.select(
        *FILE_KEY,
        first_matching_rule(skipped=file_stats.isNull(), failed=is_failed)
        .otherwise("imported")
        .alias("status"),
        F.coalesce(F.when(~is_failed, file_stats["statements"]), F.lit(0)).alias(
            "rows_loaded"
        ),
        F.when(
            is_failed,
            F.coalesce(
                file_stats["reason"],
                F.concat(F.lit("depends on failed "), first_failed_table),
            ),
        ).alias("reason"),
    )


def build_typed_tables(valid_df: DataFrame) -> dict[str, DataFrame]:
    """Split valid rows into the 14 typed tables. Order lines priced at 0 get their product's price."""
    tables = {
        name: valid_df.where(F.col("table_name") == name).select(
            "line_id", "dump_id", *table.column_names
        )
        for name, table in DUMP_TABLES.items()
    }
    product_key = ["dump_id", "product_id"]
    components_df = tables["Components"].select(
        "dump_id", F.col("id").alias("component_id"), "unit_price"
    )
    components_cost_df = (
        lookup_join(
            tables["ProductElements"], components_df, ["dump_id", "component_id"]
        )
        .groupBy(product_key)
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("components_cost"))
    )
    products_df = (
        tables["Products"]
        .withColumnRenamed("id", "product_id")
        .join(components_cost_df, product_key, "left")
    )
    prices_df = with_cost_and_price(products_df).select(*product_key, "current_price")
    return tables | {
        "OrderDetails": materialize(
            snapshot_line_prices(tables["OrderDetails"], prices_df)
        )
    }
