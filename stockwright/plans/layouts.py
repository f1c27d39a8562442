"""Read and write partitioned, bucketed and sorted Parquet directories.

Spark gets bucketing and sort metadata only from a catalog. A layout is therefore a plain value that can
be stored alongside the files. Any session can register it as an external table, which never owns the data.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.files import SharedPath


class Layout(NamedTuple):
    """A physical table layout: partitioned by `partition_by` and hashed into `buckets` on `bucket_by`.

    Tables with the same bucket count join on their bucket columns without a shuffle, and filters on a
    few values get bucket pruning. `sort_by` and `bloom_filters` enable data skipping within a bucket.
    The directory's owner maintains a value-to-file secondary index for each column in `indexes`.
    """

    bucket_by: str | None = None
    buckets: int = 1
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    indexes: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return the bucket id that Spark assigns to a row."""
        return F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))

    def write(
        self,
        df: DataFrame,
        folder: str,
        rows_per_file: int = 0,
        keys_per_file: int = 0,
        **options,
    ) -> None:
        """Write `df` to a new bucketed directory. Each task writes a file for every bucket it has rows for.

        Bloom filters are sized for `keys_per_file`, falling back to `rows_per_file`.
        """
        options |= {
            "path": SharedPath(df.sparkSession, folder).uri,
            "maxRecordsPerFile": rows_per_file,
        }
        for column in self.bloom_filters:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            if expected_ndv := keys_per_file or rows_per_file:
                options[f"parquet.bloom.filter.expected.ndv#{column}"] = expected_ndv
        writer = df.write.options(**options).bucketBy(self.buckets, self.bucket_by)
        table_name = _table_name(uuid.uuid4().hex)
        writer.sortBy(*self._order()).saveAsTable(
            table_name, "parquet", partitionBy=[*self.partition_by]
        )
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def register(
        self, spark: SparkSession, folder: str, schema: str, version: str
    ) -> str:
        """Register `folder` as an external table and return its name. Rewriting it requires a new `version`."""
        uri = SharedPath(spark, folder).uri
        table_name = _table_name(
            hashlib.sha256(f"{version} {uri}".encode()).hexdigest()[:32]
        )
        if not spark.catalog.tableExists(table_name):
            location = uri.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {self._clauses()} LOCATION '{location}'"
            )
        if self.partition_by:
            spark.catalog.recoverPartitions(table_name)
        return table_name

    def read(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read an unpartitioned directory, which needs a catalog entry only until the table is resolved."""
        table_name = self.register(spark, folder, schema, uuid.uuid4().hex)
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _order(self) -> list[str]:
        return [*self.sort_by] or [self.bucket_by]

    def _clauses(self) -> str:
        clauses = (
            [f"PARTITIONED BY ({', '.join(self.partition_by)})"]
            if self.partition_by
            else []
        )
        if self.bucket_by:
            sort_cols = ", ".join(self._order())
            clauses.append(
                f"CLUSTERED BY ({self.bucket_by}) SORTED BY ({sort_cols}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)


def _table_name(suffix: str) -> str:
    return f"spark_catalog.default.stockwright_{suffix}"
