"""Build a SparkSession with the recommended configuration for these jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from stockwright.sources.database import attach_database

# Config prefix: `spark.stockwright.database.shop=/data/shop` attaches a stored database to every session built here.
DATABASE_SETTING = "spark.stockwright.database."
# As-of timestamp that functions in those databases use as the current time, e.g. 2026-03-01T08:00.
AS_OF_SETTING = "spark.stockwright.asOf"

RECOMMENDED_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime statistics show the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Avoid re-sorting pre-sorted buckets in sort-merge joins.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Iterative jobs repeat the same plans, and the default cache is too small for their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stockwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    databases: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration override the recommended settings.

    `databases` maps names to stored database directories, which are attached for immediate use in SQL.
    """
    overrides = list((settings or {}).items())
    # Settings from spark-submit and spark-defaults.conf are only readable after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides).setAppName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    configured_databases = {
        key: folder for key, folder in conf.getAll() if key.startswith(DATABASE_SETTING)
    }
    as_of = (
        datetime.fromisoformat(conf.get(AS_OF_SETTING))
        if conf.contains(AS_OF_SETTING)
        else None
    )
    for name, folder in (configured_databases | dict(databases or {})).items():
        attach_database(spark, folder, name.removeprefix(DATABASE_SETTING), as_of=as_of)
    return spark
