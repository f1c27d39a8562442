"""Materialize and checkpoint intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockwright.plans.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session without separate executors may do without the setting. It gets a temporary folder
    that is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        temp_folder = ScratchFolder(spark, Path(tempfile.gettempdir()).as_uri())
        temp_folder.discard_at_exit()
        folder = temp_folder.uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/stockwright-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the `with` block when it exits."""
    folder = ScratchFolder(spark, get_shared_folder(spark))
    token = _current_scratch.set(folder)
    try:
        yield
    finally:
        _current_scratch.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame,
    *partition_by: str,
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and return a DataFrame that reads it back.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column
    and partition pruning downstream. Outside a `scratch_space`, the files are kept until the
    application exits.
    """
    spark = reader or rows.sparkSession
    folder = _current_scratch.get()
    if folder is None:
        folder = ScratchFolder(spark, get_shared_folder(spark))
        folder.discard_at_exit()
    path = f"{folder.uri}/{uuid.uuid4().hex}"
    rows.write.partitionBy(list(partition_by)).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
