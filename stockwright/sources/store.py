"""Versioned Parquet store with atomic multi-table commits.

    <root>/<table>/<version>-<token>/*.parquet    data segments, written by Spark as plain Parquet
    <root>/_versions/<version>.json               manifest listing the segments of each table

A commit writes new segments first and the manifest last, so readers never see a partially written
table and an interrupted job has no visible effect. Unchanged data, including the initial export, is
referenced rather than copied; deletes are copy-on-write and rewrite only the affected files.
Files are never overwritten or deleted. A single writer is assumed; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.files import SharedPath
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import new_temp_path
from stockwright.plans.threads import map_concurrently
from stockwright.sources.changes import Change, upsert_rows
from stockwright.sources.schemas import INPUT_TABLES, MONTH, schema_of, table_path

# Number of same-tier delta segments that are compacted into one segment of the next tier. This keeps
# a table's segment count logarithmic in the number of commits.
MERGE_FANOUT = 8
# Readers filter out a segment's rewritten files by name. Above this limit, the whole segment is rewritten.
MAX_REWRITTEN_FILES = 10_000


def _file_name() -> Column:
    """Return the file name, prefixed with any partition directory because names repeat across partitions."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    return F.when(path_suffix.startswith(f"{MONTH}="), path_suffix).otherwise(
        F.col("_metadata.file_name")
    )


class _Segment(NamedTuple):
    """One Parquet directory of a table, excluding its `rewritten` files. If `key` is set, its rows are upserts."""

    path: str
    schema: str
    key: Sequence[str] = ()
    tier: int = 0
    rewritten: Sequence[str] = ()


class Store:
    """Reads the latest version of an output directory and commits new versions.

    `marks` holds progress metadata, such as a stream's last batch id, committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version()
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self.marks: dict = manifest.get("marks", {})
        self._parts: dict[str, list[_Segment]] = {
            table: [_Segment(**entry) for entry in entries]
            for table, entries in manifest.get("tables", {}).items()
        }

    def start_from(self, source: str) -> "Store":
        """Initialize the store from an export or another store, unless it already has a committed version."""
        if not self.version:
            source_store = Store(self.spark, SharedPath(self.spark, source).uri)
            exported = {
                name: [_Segment(table_path(source_store.root, name), schema_of(name))]
                for name in INPUT_TABLES
            }
            self._parts = {
                table: [
                    segment._replace(path=source_store._located(segment))
                    for segment in segments
                ]
                for table, segments in (exported | source_store._parts).items()
            }
        return self

    def __contains__(self, table: str) -> bool:
        return table in self._parts

    @property
    def table_names(self) -> list[str]:
        return sorted(self._parts)

    def folders(self, table: str) -> list[str]:
        """Return a table's segment directories, oldest first."""
        return [self._located(segment) for segment in self._parts[table]]

    def exported_folder(self, table: str) -> str | None:
        """Return a table's path in the initial export, or None if the table has since been modified."""
        base, *deltas = self._parts[table]
        return (
            base.path
            if base.path.endswith(f"/{table}.parquet")
            and not deltas
            and not base.rewritten
            else None
        )

    def superseded_folders(self) -> list[str]:
        """List segment directories that this version does not reference, for cleanup by a retention job.

        They may belong to older versions, failed commits or a commit that is still in progress.
        """
        return [
            path
            for table in self.table_names
            for name in SharedPath(self.spark, f"{self.root}/{table}").child_names()
            if (path := f"{self.root}/{table}/{name}") not in self.folders(table)
        ]

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of a table at this store's version. Later commits do not affect the result."""
        if table not in self:
            raise KeyError(f"{self.root} holds no table {table!r}.")
        base, *deltas = self._parts[table]
        if not deltas:
            return self._scan(base)
        return upsert_rows(
            self._scan(base), self._combine(deltas), _get_merge_key(deltas)
        )

    def commit(self, changes: Sequence[Change], **marks) -> None:
        """Write the changes, then atomically publish them and `marks` as a new version."""
        by_table = {
            change.table: [other for other in changes if other.table == change.table]
            for change in changes
        }
        segments = self._parts | dict(
            zip(
                by_table,
                map_concurrently(self.spark, self._parts_after, by_table.values()),
            )
        )
        marks = self.marks | marks
        tables = {
            table: [segment._asdict() for segment in entries]
            for table, entries in segments.items()
        }
        self._version_file(self.version + 1).publish_text(
            json.dumps({"marks": marks, "tables": tables})
        )
        self.version, self.marks, self._parts = self.version + 1, marks, segments

    def _parts_after(self, changes: list[Change]) -> list[_Segment]:
        """Write one table's changes in order and return its resulting segments."""
        segments = self._parts.get(changes[0].table, [])
        for change in changes:
            if change.deletes:
                segments = list(
                    chain(
                        *map_concurrently(
                            self.spark, partial(self._without, change), segments
                        )
                    )
                )
            else:
                retained = [] if change.replaces else segments
                segments = self._merge_small_parts(
                    change.table, [*retained, self._write(change)]
                )
        return segments

    def _without(self, deletion: Change, segment: _Segment) -> list[_Segment]:
        df, file_col = self._scan(segment), _file_name()
        matches = lookup_join(
            df.select(*deletion.key, file_col.alias("_file")),
            deletion.rows,
            deletion.key,
            "left_semi",
        )
        affected_files = [
            name
            for (name,) in matches.select("_file")
            .distinct()
            .take(MAX_REWRITTEN_FILES + 1)
        ]
        if not affected_files:
            return [segment]
        retained = segment._replace(rewritten=[*segment.rewritten, *affected_files])
        is_partial_rewrite = len(retained.rewritten) <= min(
            MAX_REWRITTEN_FILES, len(df.inputFiles()) - 1
        )
        rewrite_df = (
            df.where(file_col.isin(affected_files)) if is_partial_rewrite else df
        )
        new_segment = self._write(
            Change(deletion.table, deletion.applied_to(rewrite_df), key=segment.key)
        )
        return [
            *([retained] if is_partial_rewrite else []),
            new_segment._replace(tier=segment.tier),
        ]

    def _write(self, change: Change) -> _Segment:
        segment = _Segment(
            f"{change.table}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}",
            ", ".join(
                f"`{name}` {data_type}" for name, data_type in change.rows.dtypes
            ),
            change.key,
        )
        change.rows.write.parquet(self._located(segment))
        return segment

    def _merge_small_parts(
        self, table: str, segments: list[_Segment]
    ) -> list[_Segment]:
        while (
            len(segments) > MERGE_FANOUT
            and segments[-MERGE_FANOUT].tier == segments[-1].tier
        ):
            to_merge = segments[-MERGE_FANOUT:]
            merged = self._write(
                Change(
                    table,
                    self._combine(to_merge).hint("rebalance"),
                    key=_get_merge_key(to_merge),
                )
            )
            segments = [
                *segments[:-MERGE_FANOUT],
                merged._replace(tier=to_merge[-1].tier + 1),
            ]
        return segments

    def _combine(self, segments: Sequence[_Segment]) -> DataFrame:
        """Union consecutive segments, keeping the latest row per merge key if they have one."""
        dfs = [self._scan(segment) for segment in segments]
        key = _get_merge_key(segments)
        if len(dfs) == 1 or not key:
            return reduce(DataFrame.unionByName, dfs)
        unioned = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(dfs)),
        )
        return (
            unioned.groupBy(*key)
            .agg(F.min_by(F.struct(*dfs[0].columns), "_age").alias("row"))
            .select("row.*")
        )

    def _scan(self, segment: _Segment) -> DataFrame:
        df = self.spark.read.schema(segment.schema).parquet(self._located(segment))
        df = df if MONTH in segment.schema else df.drop(MONTH)
        return (
            df.where(~_file_name().isin(*segment.rewritten))
            if segment.rewritten
            else df
        )

    def _located(self, segment: _Segment) -> str:
        return segment.path if ":/" in segment.path else f"{self.root}/{segment.path}"

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        latest, stride = 0, 1
        while self._version_file(latest + stride).exists():
            latest, stride = latest + stride, stride * 2
        while stride := stride // 2:
            if self._version_file(latest + stride).exists():
                latest += stride
        return latest


def _get_merge_key(segments: Sequence[_Segment]) -> tuple[str, ...]:
    return next((tuple(segment.key) for segment in segments if segment.key), ())


def open_output(spark: SparkSession, output: str | None, label: str) -> Store:
    """Open the store at `output`, or a new one in the cluster's shared directory if no path is given."""
    return Store(spark, output or new_temp_path(spark, label))
