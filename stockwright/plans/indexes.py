"""Secondary indexes that map each value of a column to the data files containing it.

A table can be bucketed by only one key, so a lookup on any other column has to read at least every
file's footer. An index is a narrow table of values and their files, bucketed by value. A lookup reads
one index bucket per key and then filters on file name, so Spark prunes files without opening them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.plans.layouts import Layout

# Skip the index when a lookup matches more files than this, to bound what is collected to the driver.
MAX_LISTED_FILES = 10_000


class Index(NamedTuple):
    """A secondary index on an id `column`. `of` is the layout of the indexed table."""

    column: str
    of: Layout

    @property
    def layout(self) -> Layout:
        return Layout(self.column, self.of.buckets)

    @property
    def schema(self) -> str:
        return f"{self.column} bigint, file int, written_by int"

    def write(self, table: DataFrame, folder: str, **options) -> None:
        """Write one index entry per distinct id and file of `table`. Null ids are not indexed."""
        key = F.col(self.column).cast("bigint")
        entries = (
            table.select(
                key, self._file().alias("file"), _writer_job_id().alias("written_by")
            )
            .dropna()
            .distinct()
        )
        self.layout.write(
            entries.repartition(self.layout.buckets, self.column), folder, **options
        )

    def narrow(self, table: DataFrame, entries: DataFrame) -> DataFrame:
        """Prune `table` to the files referenced by the given index `entries`. Other files may be included too.

        If the table has been rewritten since it was indexed, all of its new files are read.
        """
        matched_files = (
            entries.select("file", "written_by").distinct().take(MAX_LISTED_FILES + 1)
        )
        if len(matched_files) > MAX_LISTED_FILES:
            return table
        if not matched_files:
            return table.where(F.lit(False))
        file_hashes, job_ids = (sorted(set(values)) for values in zip(*matched_files))
        return table.where(
            self._file().isin(file_hashes) | ~_writer_job_id().isin(job_ids)
        )

    def _file(self) -> Column:
        """Hash the table-relative file path, so the table can be moved. A collision only reads an extra file."""
        return F.hash(
            F.substring_index(
                "_metadata.file_path", "/", -1 - len(self.of.partition_by)
            )
        )


def _writer_job_id() -> Column:
    """Hash the write job id, which Spark puts in each file name before the bucket id."""
    return F.hash(
        F.substring_index(F.substring_index("_metadata.file_name", "_", 1), "-", -1)
    )
