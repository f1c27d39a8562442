"""Read dumps from folders of text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.dumps.names import DECLARED_NAMES, DumpNames
from stockwright.plans.files import SharedPath
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.plans.ordered import running_total
from stockwright.sources.schemas import table_path
from stockwright.sources.store import Store
from stockwright.sources.tables import Source, Tables, open_tables


def read_dump_lines(
    spark: SparkSession, source: Source, names: DumpNames = DECLARED_NAMES
) -> DataFrame:
    """Read the `dump_lines` table of `source`, falling back to its text files, and map file names to the declared ones."""
    has_table = (
        isinstance(source, Tables)
        or SharedPath(spark, table_path(source, "dump_lines")).exists()
        or "dump_lines" in Store(spark, source)
    )
    lines_df = (
        open_tables(spark, source)["dump_lines"]
        if has_table
        else read_dump_folders(spark, source)
    )
    return lines_df.withColumn("file_name", names.declared_file(F.col("file_name")))


def read_dump_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the `*.sql` files under `root` into the `dump_lines` schema.

    Each folder is one dump. Its `dump_id` is 0 for `root` itself, the folder name if that is a positive
    integer directly under `root`, and otherwise a hash of its path relative to `root`. `line_id` is the
    line number within the file. Large files are split across multiple tasks.
    """
    relative_path = F.substr(
        _decode_uri("_metadata.file_path"), F.lit(len(SharedPath(spark, root).uri) + 2)
    )
    lines_df = materialize(
        spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.sql").select(
            relative_path.alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.count("*").alias("size"), F.max("position").alias("last_position")
    )
    with_offsets_df = lookup_join(
        lines_df,
        running_total(splits_df, ["path"], "split", "size", "last_line"),
        ["path", "split"],
    )

    folder = F.regexp_extract("path", r"\A(.*)/", 1)
    folder_number = F.when(folder == "", 0).when(
        folder.rlike(r"\A[1-9]\d*\z"), folder.try_cast("bigint")
    )
    return with_offsets_df.select(
        (F.col("last_line") - F.col("last_position") + F.col("position")).alias(
            "line_id"
        ),
        F.coalesce(folder_number, F.xxhash64(folder)).alias("dump_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "line_text",
    )


def split_bundle_by_table(
    lines_df: DataFrame, bundle: str, names: DumpNames = DECLARED_NAMES
) -> DataFrame:
    """Split the multi-table files named `bundle` into one file per table, dropping all other files.

    Each line is routed to the target table of its INSERT. Lines with no known target stay in `bundle`.
    """
    target_table = F.lower(
        F.regexp_extract("line_text", r"(?i)\A *insert +into +(\w+)", 1)
    )
    file_name = F.coalesce(names.file_of_table(target_table), "file_name")
    return lines_df.where(F.col("file_name") == bundle).withColumn(
        "file_name", file_name
    )


def _decode_uri(uri_col: str) -> Column:
    """Percent-decode a file URI. Unlike in a URL query string, a plus sign is literal."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
