"""Helpers for reading corpus tables, materialising results, and joining annotations back to documents."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.text import text_or_empty
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize

ROW_KEY = "row_key"
# With 96 bits, the probability of any hash collision among 100 billion documents is below 1e-7.
_ROW_KEY_BYTES = 12

# Default limit on the number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 20_000

# Upstream shuffle files are not needed once a table is written. Spark only exposes this cleanup per session.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def fingerprint_table_files(df: DataFrame) -> int:
    """Return a hash that changes when any of the table's non-empty data files is added, removed or rewritten."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        df.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
        or 0
    )


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def row_key(by_text: bool = False) -> Column:
    """Hash the id and text into a key that distinguishes documents even if ids are null or reused.

    Only rows with the same id and text share a key. With `by_text`, all rows with the same text do.
    """
    id_and_text = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        F.lit(":"),
        text_or_empty(),
    )
    return (
        F.unhex(F.md5(text_or_empty() if by_text else id_and_text))
        .substr(1, _ROW_KEY_BYTES)
        .alias(ROW_KEY)
    )


def select_keyed_texts(docs: DataFrame, by_text: bool = False) -> DataFrame:
    """Select `(row_key, doc_id, text)`, replacing null text with an empty string."""
    return docs.select(row_key(by_text), "doc_id", text_or_empty().alias("text"))


def pack_documents(docs: DataFrame, by_text: bool = False) -> DataFrame:
    """Return `(row_key, doc)`, nesting the input columns in a struct to avoid name collisions with an operator's columns."""
    return docs.select(row_key(by_text), F.struct("*").alias("doc"))


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    columns: Mapping[str, Column],
    by_text: bool = False,
) -> DataFrame:
    """Add `columns` to the documents, replacing existing columns of the same name.

    The expressions may reference `text`, which is never null, and the columns of `annotations`, which
    must have at most one row per `row_key`.
    """
    joined_df = lookup_join(
        pack_documents(docs, by_text), annotations, ROW_KEY, "left"
    ).withColumn("text", text_or_empty("doc.text"))
    computed_df = joined_df.select(
        "doc",
        F.struct(*(column.alias(name) for name, column in columns.items())).alias(
            "new"
        ),
    )
    output_columns = {
        name.lower(): computed_df["doc"][name].alias(name) for name in docs.columns
    }
    output_columns |= {name: computed_df["new"][name].alias(name) for name in columns}
    return computed_df.select(*output_columns.values())


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` distinct label rows by a hash of `doc_id` and join them to their documents.

    The limit keeps the sample small enough to broadcast, so no text is shuffled.
    """
    matched_labels = lookup_join(
        labels.distinct(), docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id"), *labels.columns
    ).limit(max_examples)
    return docs.join(F.broadcast(sampled_labels), "doc_id")


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to the cluster's shared folder, clean up its upstream shuffle files, and read it back."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(conf.unset, _SHUFFLE_CLEANUP_CONF)
        return materialize(df, *partition_by, compression="zstd")
