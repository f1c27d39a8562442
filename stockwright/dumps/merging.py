"""Merge valid dumps into one database with new surrogate keys, and deploy it for SQL users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.dumps.branches import build_exported_tables
from stockwright.dumps.faults import find_all_errors
from stockwright.dumps.folders import read_dump_lines
from stockwright.dumps.loading import build_typed_tables
from stockwright.dumps.names import DumpNames
from stockwright.dumps.schema import DUMP_TABLES
from stockwright.dumps.syntax import FILE_KEY, LINE_KEY, parse_typed_rows, in_tables
from stockwright.functions.text import normalise_key
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.plans.ordered import running_total
from stockwright.publishing.catalog import stage_database
from stockwright.publishing.folders import publication
from stockwright.registry import job, raise_on_violations
from stockwright.sources.database import qualified_name
from stockwright.sources.tables import Source

MERGED = "merged"
FAULTS = "faults"
LINE_OUTCOMES = "line_outcomes"

# The natural key used to deduplicate each of these tables across dumps.
_DEDUP_KEYS = {"Categories": "category_name", "Customers": "email"}
# The deployed SQL function that computes `amount` for each table's rows.
_AMOUNT_COLUMNS = {"Orders": "order_value", "Customers": "customer_total_spent"}


@job
def deploy_merged_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    database: str = "shop",
    names: DumpNames | str | None = None,
    strict: bool = False,
    as_of: datetime = policy.AS_OF,
) -> DataFrame:
    """Merge all valid dumps into one database, deploy it, and return the outcome of each line.

    One invalid line rejects its entire dump and, with `strict`, fails the job before anything is
    published. Rows from the remaining dumps get sequential ids, starting at 1 in each table and ordered
    by `dump_id` and `line_id`. Categories and customers are deduplicated across dumps, keeping the
    earliest row.

    `output` receives the ten exported tables, the 14 merged tables under `merged/`, and the `faults` of
    rejected dumps. The views and functions in `database` read this output and are stored with it, so
    that later applications can attach them. A rerun overwrites both. `amount` is an order's value, or a
    customer's total spend across all branches, as computed by the deployed functions.
    """
    names = DumpNames.of(spark, names)
    with scratch_space(spark), publication(
        spark, output, "merged_database"
    ) as publisher:
        lines_df = read_dump_lines(spark, source, names)
        parsed_df = materialize(
            parse_typed_rows(lines_df, as_of=as_of, names=names).drop(
                "line_text", "column_names"
            ),
            "table_name",
        )
        errors_df = find_all_errors(parsed_df).select(
            *LINE_KEY, "fault.outcome", "fault.columns"
        )
        staged_errors_df = publisher.stage({FAULTS: errors_df})[FAULTS]
        if strict:
            raise_on_violations(staged_errors_df, "The dumps have faults")
        rejected_dumps_df = materialize(staged_errors_df.select("dump_id").distinct())
        valid_df = lookup_join(parsed_df, rejected_dumps_df, "dump_id", "left_anti")
        id_mapping_df = materialize(_assign_new_ids(valid_df), "table_name")

        merged_tables = {
            f"{MERGED}/{name}": _remap_ids(name, df, id_mapping_df)
            for name, df in build_typed_tables(valid_df).items()
        }
        rejected_lines_df = lookup_join(
            parsed_df, rejected_dumps_df, "dump_id", "left_semi"
        ).select(*LINE_KEY, F.lit("refused").alias("outcome"))
        outcomes_df = id_mapping_df.drop("id").unionByName(
            rejected_lines_df, allowMissingColumns=True
        )
        staged_tables = publisher.stage(merged_tables | {LINE_OUTCOMES: outcomes_df})
        stored_database = stage_database(
            publisher,
            build_exported_tables(lambda name: staged_tables[f"{MERGED}/{name}"]),
            as_of,
        )

    stored_database.attach(spark, database)
    outcomes_df = publisher.read(LINE_OUTCOMES).select(
        "line_id", *FILE_KEY, "outcome", "new_id"
    )
    has_amount = F.col("new_id").isNotNull() & F.col("table_name").isin(
        *_AMOUNT_COLUMNS
    )
    result_df = outcomes_df.where(~has_amount).withColumn(
        "amount", F.lit(None).cast("double")
    )
    for table, function_name in _AMOUNT_COLUMNS.items():
        table_outcomes_df = outcomes_df.where(
            has_amount & (F.col("table_name") == table)
        )
        result_df = result_df.union(
            table_outcomes_df.selectExpr(
                "*", f"{qualified_name(database, function_name)}(new_id)"
            )
        )
    return result_df


def _assign_new_ids(df: DataFrame) -> DataFrame:
    """Return each line's original `id`, its `new_id`, and its outcome (`added` or `merged`)."""
    dedup_key = F.coalesce(
        *(
            F.when(in_tables([table]), normalise_key(key))
            for table, key in _DEDUP_KEYS.items()
        )
    )
    lines_df = df.select(
        *LINE_KEY,
        "id",
        dedup_key.alias("shared_key"),
        F.struct("dump_id", "line_id").alias("place"),
    )
    dedup_cols = ["table_name", "shared_key"]
    has_dedup_key = F.col("shared_key").isNotNull()
    first_occurrences_df = (
        lines_df.where(has_dedup_key)
        .groupBy(dedup_cols)
        .agg(F.min("place").alias("place"))
    )
    added_df = (
        lines_df.where(~has_dedup_key)
        .unionByName(first_occurrences_df, allowMissingColumns=True)
        .withColumn("one", F.lit(1))
    )
    numbered_df = materialize(
        running_total(added_df, ["table_name"], "place", "one", "new_id")
    )

    canonical_ids_df = numbered_df.where(has_dedup_key).select(
        *dedup_cols, "new_id", F.col("place").alias("first_place")
    )
    resolved_df = lookup_join(
        lines_df.where(has_dedup_key), canonical_ids_df, dedup_cols
    )
    resolved_df = resolved_df.unionByName(
        numbered_df.where(~has_dedup_key), allowMissingColumns=True
    )
    outcome = F.when(F.col("place") != F.col("first_place"), "merged").otherwise(
        "added"
    )
    return resolved_df.select(*LINE_KEY, "id", outcome.alias("outcome"), "new_id")


def _remap_ids(table_name: str, df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Return a table's added rows with their primary and foreign keys remapped to the new ids."""
    table = DUMP_TABLES[table_name]
    pk_mapping_df = id_mapping_df.where(
        (F.col("table_name") == table_name) & (F.col("outcome") == "added")
    )
    fk_mappings = {
        column.name: id_mapping_df.where(in_tables([column.parent]))
        for column in table.columns
        if column.parent
    }
    for column, mapping_df in {"id": pk_mapping_df, **fk_mappings}.items():
        lookup_df = mapping_df.select("dump_id", F.col("id").alias(column), "new_id")
        df = (
            lookup_join(df, lookup_df, ["dump_id", column])
            .withColumn(column, F.col("new_id"))
            .drop("new_id")
        )
    return df.select(table.column_names)
