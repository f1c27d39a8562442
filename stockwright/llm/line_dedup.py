"""Removes boilerplate lines using LSM-style levels of sorted runs of line hashes.

The corpus is ingested in batches. Each batch is anti-joined (sort-merge) against the existing runs to
skip known boilerplate, and the counts of its remaining lines are written as a new run. Full levels
are compacted into the next level, so each hash is rewritten only a logarithmic number of times and
earlier documents are never rescanned for counting.

All runs share the same bucketing by line hash and are sorted within buckets. A batch is repartitioned
into those buckets once and then merge-joined with each run in turn, so only compaction shuffles a run.
"""

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    read_texts,
    materialise,
    join_annotations,
)
from stockwright.llm.expressions import indices, let
from stockwright.llm.text import WHITESPACE, lower_ascii
from stockwright.plans.files import ScratchFolder
from stockwright.plans.joins import lookup_join
from stockwright.plans.layouts import Layout
from stockwright.plans.lineage import get_shared_folder
from stockwright.sources.store import Store

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3
NUM_BATCHES = 3

_RUN_SCHEMA = "line_hash binary, n_docs bigint"


def hash_lines(docs: DataFrame, *, by_text: bool = False) -> DataFrame:
    """Return `(row_key, line_number, line_hash)` for each non-blank line, using the MD5 of its trimmed, ASCII-lowercased text."""
    lines = select_keyed_texts(docs, by_text).select(
        ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(
        F.col("line") != ""
    )
    return trimmed.select(
        ROW_KEY,
        "line_number",
        F.unhex(F.md5(lower_ascii(F.col("line")))).alias("line_hash"),
    )


class LineCountStore:
    """Tracks the number of documents containing each line, persisted in `folder` across jobs.

    A line is boilerplate once it has appeared in `min_documents` documents. With a threshold of 1,
    dropping a batch's boilerplate before adding the batch keeps only lines not seen in earlier batches.
    The first batch fixes the number of `buckets`, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
        buckets: int | None = None,
    ):
        self._store = Store(spark, folder)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        buckets = self._store.marks.get(
            "buckets", buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._layout = Layout("line_hash", buckets)
        if runs_per_level < 2:
            raise ValueError("A level has to hold at least two runs.")
        if self._store.marks.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"The runs in {folder} were counted for another min_documents."
            )
        if self._store.version and "runs" not in self._store.marks:
            raise ValueError(f"{folder} holds something other than bucketed runs.")

    @property
    def level_sizes(self) -> list[int]:
        """The number of runs at each level, newest level first."""
        sizes = Counter(self._levels.values())
        return [sizes[level] for level in range(max(sizes, default=0) + 1)]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add the line counts for a batch of new documents, given their `hash_lines` output.

        Retries are idempotent: a known `batch_id` with the same lines is skipped. Different lines raise `ValueError`.
        """
        batch_digests = self._store.marks.get("batches", {})
        checksum = F.sum(
            F.xxhash64(ROW_KEY, "line_number", "line_hash").cast("decimal(38,0)")
        )
        digest = str(lines.agg(checksum).first()[0])
        if batch_digests.get(batch_id, digest) != digest:
            raise ValueError(
                f"A batch with other lines was already added as {batch_id!r}."
            )
        if batch_id not in batch_digests:
            store_config = {
                "min_documents": self._min_documents,
                "buckets": self._layout.buckets,
            }
            self._add_run(
                self.unsettled_counts(lines),
                0,
                self._levels,
                batches=batch_digests | {batch_id: digest},
                **store_config,
            )
        self._compact()

    def unsettled_counts(self, lines: DataFrame) -> DataFrame:
        """Aggregate `hash_lines` output into the `(line_hash, n_docs)` rows of a new run, excluding known boilerplate."""
        counts = self._in_buckets(
            lines.groupBy("line_hash").agg(F.count_distinct(ROW_KEY).alias("n_docs"))
        )
        for run in map(self._read, self._levels):
            known_boilerplate = run.where(F.col("n_docs") >= self._min_documents)
            counts = counts.join(
                known_boilerplate.hint("merge"), "line_hash", "left_anti"
            )
        return counts

    def boilerplate_among(self, lines: DataFrame) -> DataFrame:
        """Filter `hash_lines` output to the lines seen in at least `min_documents` documents."""
        totals = self._in_buckets(lines.select("line_hash").distinct()).withColumn(
            "seen", F.lit(0)
        )
        for run in map(self._read, self._levels):
            merged = totals.join(run.hint("merge"), "line_hash", "left")
            totals = merged.select(
                "line_hash",
                (F.col("seen") + F.coalesce("n_docs", F.lit(0))).alias("seen"),
            )
        return lookup_join(
            lines,
            totals.where(F.col("seen") >= self._min_documents),
            "line_hash",
            "left_semi",
        )

    @property
    def _levels(self) -> dict[str, int]:
        """The level of each run, keyed by the run's relative path."""
        return self._store.marks.get("runs", {})

    def _read(self, run: str) -> DataFrame:
        return self._layout.read(
            self._store.spark, f"{self._store.root}/{run}", _RUN_SCHEMA
        )

    def _in_buckets(self, hashes: DataFrame) -> DataFrame:
        return hashes.repartition(self._layout.buckets, "line_hash")

    def _compact(self) -> None:
        while full_levels := [
            level
            for level, size in enumerate(self.level_sizes)
            if size >= self._runs_per_level
        ]:
            retained_runs = {
                run: level
                for run, level in self._levels.items()
                if level != full_levels[0]
            }
            input_paths = [
                f"{self._store.root}/{run}"
                for run in self._levels
                if run not in retained_runs
            ]
            merged = self._in_buckets(
                self._store.spark.read.schema(_RUN_SCHEMA).parquet(*input_paths)
            )
            self._add_run(
                merged.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs")),
                full_levels[0] + 1,
                retained_runs,
            )

    def _add_run(
        self, counts: DataFrame, level: int, retained_runs: dict[str, int], **marks
    ) -> None:
        """Write `counts` as a new run, which becomes visible only once the updated run list is committed."""
        run = f"level_{level}/{uuid.uuid4().hex}"
        self._layout.write(counts, f"{self._store.root}/{run}")
        self._store.commit([], runs=retained_runs | {run: level}, **marks)


def drop_lines(
    docs: DataFrame,
    lines: DataFrame,
    *,
    by_text: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """Remove `lines` (rows from `hash_lines`) from each `text`, adding `n_lines` and `n_dropped` if `with_counts` is set."""
    dropped = lines.groupBy(ROW_KEY).agg(F.collect_set("line_number").alias("dropped"))

    def rebuild_text(original_lines: Column) -> Column:
        retained_indices = F.array_except(indices(F.size(original_lines)), "dropped")
        return F.concat_ws(
            "\n",
            F.transform(
                retained_indices, lambda line_number: original_lines[line_number]
            ),
        )

    text = F.when(F.isnull("dropped"), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    count_exprs = {
        "n_lines": F.size(F.split("text", "\n")),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)),
    }
    count_columns = {
        name: expr.cast("long") for name, expr in count_exprs.items() if with_counts
    }
    return join_annotations(
        docs, materialise(dropped), {"text": text, **count_columns}, by_text
    )


def drop_boilerplate(
    docs: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
    by_text: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """Remove every line that appears in at least `min_documents` documents.

    All batches are counted before any line is removed, so `batches` does not affect the result. All
    rows and other columns are preserved, and empty input produces empty output. Blank lines are kept,
    null text becomes one empty line, and rows with the same id and text count as one document. With
    `by_text`, all copies of a text count as one, so a heavily duplicated text is not mistaken for boilerplate.
    """
    lines = materialise(hash_lines(docs, by_text=by_text))
    folder = ScratchFolder(docs.sparkSession, get_shared_folder(docs.sparkSession))
    try:
        count_store = LineCountStore(docs.sparkSession, folder.uri, min_documents)
        for batch in range(batches):
            count_store.add(
                str(batch),
                lines.where(F.pmod(F.xxhash64(ROW_KEY), F.lit(batches)) == batch),
            )
        return drop_lines(
            docs,
            count_store.boilerplate_among(lines),
            by_text=by_text,
            with_counts=with_counts,
        )
    finally:
        folder.discard()


def boilerplate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's total and dropped line counts, with the SHA-256 of its cleaned text."""
    cleaned = drop_boilerplate(read_texts(spark, folder), with_counts=True)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


BOILERPLATE_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
