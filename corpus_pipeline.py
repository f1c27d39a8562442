"""Convert raw documents to token ids: `python corpus_pipeline.py FOLDER OUTPUT [--work FOLDER]`.

The input folder contains the `documents` and `labels` tables. Each stage takes `(spark, docs, folder)`
and processes the full output of the previous stage. All stages but the last preserve the columns
of `docs`. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import build_session
from stockwright.llm import bpe, line_dedup, mixing, quality_rules, simhash
from stockwright.llm.corpus import fingerprint_table_files, read_table
from stockwright.llm.text import WORD_PATTERN
from stockwright.plans.files import ScratchFolder
from stockwright.plans.lineage import scratch_space, get_shared_folder
from stockwright.sources.changes import replace
from stockwright.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with the base quality rules and those learned from `labels`. Null and empty texts are dropped."""
    rules = quality_rules.learn_decision_list(docs, read_table(spark, folder, "labels"))
    return quality_rules.filter_by_quality(docs, rules)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove lines that appear in ten or more distinct texts, and recompute `n_chars`.

    Exact duplicates count once, so a frequently repeated text is not mistaken for boilerplate. Rows
    with no words left are dropped, as are null and empty texts.
    """
    cleaned_df = line_dedup.drop_boilerplate(docs, by_text=True).where(
        F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. All texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample languages that exceed their target share of the corpus, and keep the others in full.

    Sampling is without replacement, so it does not reintroduce duplicates. Languages are learned from
    the non-null `lang` values of the documents in `labels`; if there are none, all rows are kept. Null
    and empty texts are sampled according to the language priors, and duplicate rows are kept or
    dropped together.
    """
    rates = mixing.compute_language_rates(
        docs, read_table(spark, folder, "labels"), max_rate=1.0, fill_up=False
    )
    return mixing.resample(docs, rates)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's `token_ids`, the token count, and digests of the ids and the decoded text.

    Null and empty texts produce no tokens, duplicate rows are tokenised separately, and other columns are dropped.
    """
    return bpe.round_trip_documents(docs, bpe.load_tokenizer(), keep_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("bpe", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared folder and reading it back.

    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = read_table(spark, folder, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = ScratchFolder(spark, get_shared_folder(spark))
        stage_output.discard_at_exit()
        with scratch_space(spark):
            stage(spark, docs, folder).write.parquet(
                f"{stage_output.uri}/{name}", compression="zstd"
            )
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(f"{stage_output.uri}/{name}")
        previous_output = stage_output
    return docs


def run_with_checkpoints(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work` so that a rerun resumes after the last completed stage.

    Use `Store(spark, work).read(name)` to read a stage's output. Raises `ValueError` if the checkpoints
    were built from different input files, since resuming from them would omit the new documents.
    """
    store = Store(spark, work)
    docs = read_table(spark, folder, "documents")
    fingerprints = [
        fingerprint_table_files(docs),
        fingerprint_table_files(read_table(spark, folder, "labels")),
    ]
    if store.marks.get("inputs", fingerprints) != fingerprints:
        raise ValueError(
            f"The stages in {work} were made from other input files. Name a new folder."
        )
    for name, stage in STAGES:
        if name not in store:
            with scratch_space(spark):
                store.commit(
                    [replace(name, stage(spark, docs, folder))], inputs=fingerprints
                )
        docs = store.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder that receives the token ids as Parquet"
    )
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's result, so that a stopped job can go on",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    tokens_df = (
        run_with_checkpoints(spark, args.folder, args.work)
        if args.work
        else run(spark, args.folder)
    )
    tokens_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
