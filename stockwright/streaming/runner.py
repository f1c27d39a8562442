"""Writes a file stream to a store with exactly-once semantics.

Spark's checkpoint, kept under the store's root, records which files belong to each micro-batch. The
batch id is committed atomically with the batch's changes, so a batch that is replayed after a restart
is detected and skipped.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockwright.plans.files import SharedPath
from stockwright.plans.lineage import materialize, scratch_space
from stockwright.sources.changes import Change
from stockwright.sources.schemas import schema_of, table_path
from stockwright.sources.store import Store


class Pace(NamedTuple):
    """Stream trigger settings. Setting `interval`, such as "1 minute", keeps the stream polling for new files."""

    max_files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, base_dir: str, table: str, pace: Pace
) -> DataFrame:
    """Stream an exported table's Parquet files, oldest first, using its declared schema.

    A missing table raises an error. An empty directory is valid, since files may arrive later.
    """
    # With the default maxFileAge, Spark would ignore a late file that is over a week older than the newest one.
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", "36500d")
    if pace.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.max_files_per_batch)
    path = _resolve_source_path(spark, base_dir, table)
    if not SharedPath(spark, path).is_folder():
        # The file source accepts a single file only as a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _resolve_source_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Resolve a table's input path. In a workflow's output, only tables unchanged since export can be streamed."""
    store = Store(spark, base_dir)
    path = (
        store.exported_folder(table) if table in store else table_path(base_dir, table)
    )
    if path is None:
        raise ValueError(
            f"Workflows have changed {table} in {base_dir}, so it cannot be read as a stream of new files."
        )
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    return path


def run_stream(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    build_changes: Callable[[DataFrame], list[Change]],
    pace: Pace,
    output_mode: str = "append",
    read_once: bool = False,
) -> None:
    """Commit `build_changes(batch)` for each micro-batch of `stream_df` until the query terminates.

    Each batch is materialized first unless `read_once` is set. Set it only if the stream is stateless
    and `build_changes` scans the batch a single time.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(store.spark):
            if not read_once:
                # Even a replayed batch must be fully computed so that Spark updates its state store.
                # Read it back in the main session, because a stateful stream's session has AQE disabled.
                batch = materialize(batch, reader=store.spark)
            if batch_id > store.marks.get(stream_name, -1):
                store.commit(build_changes(batch), **{stream_name: batch_id})

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if stream_name not in store.marks:
        # No files have arrived yet. Commit an empty batch so that the output tables exist for readers.
        store.commit(
            build_changes(store.spark.createDataFrame([], stream_df.schema)),
            **{stream_name: -1},
        )
