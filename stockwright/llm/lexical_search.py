"""Ranks documents for queries by BM25, using integer arithmetic so scores do not depend on summation order.

The search is pipelined over a term-partitioned index (Moffat, Webber, Zobel and Baeza-Yates, 2007).
Each term is assigned to one of a few stages. A batch of queries, called a *bundle*, passes through
the stages in order: each stage cogroups it with that stage's postings and adds their contributions
to its sparse accumulators. Rare terms are processed first to keep the shuffled state small. The most
frequent terms fill nearly every accumulator, but their stage runs last and emits only each query's top k.

Documents are indexed in *shards* of bounded size, and each bundle is scored once per shard. Regardless
of term frequency, a task holds only the accumulators of one bundle in one shard.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import read_table, read_texts, materialise
from stockwright.llm.expressions import indices, total
from stockwright.llm.text import Words, lower_ascii, text_or_empty, rebatch_by_text_size
from stockwright.plans.joins import lookup_join
from stockwright.plans.ordered import top_per_group

# Terms are delimited by ASCII punctuation, whitespace and control characters. Only A-Z is lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NON_TERM_TO_SPACE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
)

DOCUMENTS_PER_SHARD = 8192
QUERIES_PER_BATCH = 256
# Maximum document frequency of each stage's terms, as a fraction of the corpus. More frequent terms go to a final stage.
STAGE_FRACTIONS = (1 / 512, 1 / 32)
# Query terms up to this total size are broadcast so that only they are indexed. Above it, all terms are indexed.
MAX_FILTER_BYTES = 4 << 20

_POSTINGS_TYPE = "array<struct<term: string, docs: array<int>, counts: array<int>>>"
_SHARD_SCHEMA = (
    f"doc_ids array<bigint>, lengths array<bigint>, postings {_POSTINGS_TYPE}"
)
_QUERY_BATCH_SCHEMA = (
    "shard bigint, bundle int, doc_ids array<bigint>, norms array<bigint>, "
    "items array<bigint>, cells array<bigint>, sums array<bigint>"
)


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25


def build_index(
    docs: DataFrame,
    *,
    only_terms: pa.Array | None = None,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Build an inverted index of `(shard, doc_ids, lengths, postings)` without a shuffle.

    The index can be stored and reused. Every row with a `doc_id` is indexed, including duplicates.
    Null text is treated as empty.
    """
    term_filter = (
        None
        if only_terms is None
        else docs.sparkSession.sparkContext.broadcast(only_terms)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    shards = texts.mapInArrow(
        partial(_build_inverted_shards, term_filter, documents_per_shard), _SHARD_SCHEMA
    )
    return materialise(
        shards.select(F.monotonically_increasing_id().alias("shard"), "*")
    )


def further_shards(
    index: DataFrame, docs: DataFrame, *, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> DataFrame:
    """Return the shards to append to a stored index to add `docs`, which are handled as in `build_index`.

    Shards store no corpus-level statistics, so existing shards need no update, and the extended index
    produces the same scores as a full rebuild.
    """
    next_shard_id = index.agg(F.coalesce(F.max("shard") + 1, F.lit(0))).first()[0]
    return build_index(docs, documents_per_shard=documents_per_shard).withColumn(
        "shard", F.col("shard") + next_shard_id
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scoring: Bm25Params = Bm25Params(),
    queries_per_bundle: int = QUERIES_PER_BATCH,
    stage_shares: Sequence[float] = STAGE_FRACTIONS,
) -> DataFrame:
    """Return `(item_id, rank, doc_id, score)` for the top `k` documents of each `(item_id, text)` query.

    Only positive scores are returned, and ties are broken by `doc_id`. Terms are weighted by their
    frequency in the query. Query rows are deduplicated, different texts with the same id form one query,
    and queries with no id or no terms return no rows. Other columns are ignored, and the result is empty
    if either input is empty. Raises `ValueError` if the index has duplicate shard ids.
    """
    if not index.groupBy("shard").count().where(F.col("count") > 1).isEmpty():
        raise ValueError(
            "Two shards of the index have the same number. Add documents through `further_shards`."
        )
    shard_stats = index.select(
        F.size(F.array_remove("lengths", 0)).alias("n_docs"),
        total(F.col("lengths")).alias("n_terms"),
    )
    n_docs, n_terms = (
        max(value or 0, 1) for value in shard_stats.groupBy().sum().first()
    )
    n_bundles = max(
        math.ceil(queries.select("item_id").distinct().count() / queries_per_bundle), 1
    )
    postings = index.select("shard", F.inline("postings"))
    query_weights = materialise(
        _compute_query_term_weights(
            _extract_query_terms(queries), postings, n_docs, n_bundles, stage_shares
        )
    )
    staged_postings = materialise(
        lookup_join(postings, query_weights.select("term", "stage").distinct(), "term"),
        "stage",
    )

    def compute_length_norm(length):
        scaled_length = F.call_function(
            "div",
            length.cast("decimal(38,0)") * scoring.b_percent * n_docs,
            F.lit(n_terms),
        )
        return scoring.k1_tenths * (100 - scoring.b_percent + scaled_length)

    def cogroup_with_postings(stage: int, bundles: DataFrame):
        weighted_postings = lookup_join(
            *(
                df.where(F.col("stage") == stage).drop("stage")
                for df in (staged_postings, query_weights)
            ),
            "term",
        )
        return bundles.groupBy("shard", "bundle").cogroup(
            weighted_postings.drop("term").groupBy("shard", "bundle")
        )

    empty_accumulators = (
        F.array().cast("array<bigint>").alias(name)
        for name in ("items", "cells", "sums")
    )
    shards = index.select(
        "shard",
        "doc_ids",
        F.transform("lengths", compute_length_norm).alias("norms"),
        *empty_accumulators,
    )
    partial_scores = shards.select(
        "shard",
        F.explode(indices(F.lit(n_bundles))).alias("bundle"),
        *shards.columns[1:],
    )
    for stage in range(len(stage_shares)):
        partial_scores = cogroup_with_postings(stage, partial_scores).applyInArrow(
            _update_partial_scores, _QUERY_BATCH_SCHEMA
        )
    last_stage = cogroup_with_postings(len(stage_shares), partial_scores)
    shard_top_k = last_stage.applyInArrow(
        partial(_select_top_k, k=k), "item_id bigint, doc_id bigint, score bigint"
    )
    ranked = top_per_group(
        shard_top_k, ["item_id"], [F.desc("score"), "doc_id"], k, "rank"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int, *, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Run `search` on a single-use index, restricted to the query terms if they are small enough to broadcast."""
    terms = materialise(_extract_query_terms(queries).select("term").distinct())
    can_broadcast = (
        terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    ) <= MAX_FILTER_BYTES
    index = build_index(
        docs,
        only_terms=terms.toArrow()["term"].combine_chunks() if can_broadcast else None,
    )
    return search(index, queries, k, scoring=scoring)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    distinct_queries = (
        queries.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    )
    terms = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERM_PATTERN), 0)
    return distinct_queries.select("item_id", F.explode(terms).alias("term"))


def _compute_query_term_weights(
    query_terms: DataFrame,
    postings: DataFrame,
    n_docs: int,
    n_bundles: int,
    stage_shares: Sequence[float],
) -> DataFrame:
    """Return one row per term and bundle with its `stage`, the queries (`items`) containing it and their TF-IDF `weights`."""
    doc_frequencies = postings.groupBy("term").agg(
        F.sum(F.size("docs")).alias("holders")
    )
    idf = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("holders") + 1)))
    stage = sum(
        (
            (F.col("holders") > fraction * n_docs).cast("int")
            for fraction in stage_shares
        ),
        F.lit(0),
    )
    return (
        lookup_join(
            query_terms.groupBy("item_id", "term").count(), doc_frequencies, "term"
        )
        .withColumns(
            {"stage": stage, "bundle": F.pmod(F.hash("item_id"), F.lit(n_bundles))}
        )
        .groupBy("term", "stage", "bundle")
        .agg(
            F.collect_list(
                F.struct("item_id", (idf * F.col("count")).alias("weights"))
            ).alias("asking")
        )
        .select(
            "term",
            "stage",
            "bundle",
            F.col("asking.item_id").alias("items"),
            "asking.weights",
        )
    )


def _build_inverted_shards(
    wanted: Broadcast | None, shard_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard. Postings reference documents by their index in `doc_ids`."""
    shards = (
        batch.slice(offset, shard_size)
        for batch in rebatch_by_text_size(batches)
        for offset in range(0, len(batch), shard_size)
    )
    for shard in shards:
        cleaned_texts = [
            text.translate(_NON_TERM_TO_SPACE)
            for text in shard["text"].cast(pa.binary()).to_pylist()
        ]
        tokens = Words.of(
            pa.array(cleaned_texts, pa.binary()).view(pa.string()), lowercase=True
        )
        lengths = np.diff(tokens.offsets)
        encoded = tokens.flat.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        term_doc_keys = term_ids * len(shard) + np.repeat(
            np.arange(len(shard)), lengths
        )
        if wanted is not None:
            term_doc_keys = term_doc_keys[
                np.asarray(pc.is_in(encoded.dictionary, wanted.value))[term_ids]
            ]
        term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
        unique_term_ids, starts = np.unique(
            term_doc_keys // len(shard), return_index=True
        )
        list_offsets = np.append(starts, len(term_doc_keys))
        posting_lists = (
            pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
            for values in (term_doc_keys % len(shard), counts)
        )
        postings = pa.StructArray.from_arrays(
            [encoded.dictionary.take(unique_term_ids), *posting_lists],
            ["term", "docs", "counts"],
        )
        yield pa.record_batch(
            _to_single_row(doc_ids=shard["doc_id"], lengths=lengths, postings=postings)
        )


def _to_single_row(**columns: pa.Array | np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def _flatten_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().astype(np.int64)


def _accumulate_scores(
    bundle: pa.Table, postings: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bundle's query ids and its query-by-document score matrix for the shard after adding `postings`."""
    norms = _flatten_to_numpy(bundle, "norms")
    previous_items = _flatten_to_numpy(bundle, "items")
    posting_items = _flatten_to_numpy(postings, "items")
    items = np.union1d(previous_items, posting_items)
    scores = np.zeros((len(items), len(norms)), np.int64)
    rows, columns = np.divmod(_flatten_to_numpy(bundle, "cells"), len(norms))
    scores[items.searchsorted(previous_items)[rows], columns] = _flatten_to_numpy(
        bundle, "sums"
    )

    def split_by_term(values: np.ndarray, list_column: str) -> list[np.ndarray]:
        return np.split(
            values, pc.list_value_length(postings[list_column]).to_numpy().cumsum()
        )

    docs = _flatten_to_numpy(postings, "docs")
    counts = _flatten_to_numpy(postings, "counts")
    impacts = 1_000_000_000 * counts // (1000 * counts + norms[docs])
    queries_by_term = zip(
        split_by_term(items.searchsorted(posting_items), "items"),
        split_by_term(_flatten_to_numpy(postings, "weights"), "items"),
    )
    for (rows, weights), columns, impact in zip(
        queries_by_term, split_by_term(docs, "docs"), split_by_term(impacts, "docs")
    ):
        scores[rows[:, None], columns] += weights[:, None] * impact
    return items, scores


def _update_partial_scores(bundle: pa.Table, postings: pa.Table) -> pa.Table:
    items, scores = _accumulate_scores(bundle, postings)
    nonzero_indices = np.flatnonzero(scores)
    passthrough_columns = {
        name: bundle[name] for name in ("shard", "bundle", "doc_ids", "norms")
    }
    return pa.table(
        passthrough_columns
        | _to_single_row(
            items=items, cells=nonzero_indices, sums=scores.take(nonzero_indices)
        )
    )


def _select_top_k(bundle: pa.Table, postings: pa.Table, *, k: int) -> pa.Table:
    (items, scores), doc_ids = _accumulate_scores(bundle, postings), _flatten_to_numpy(
        bundle, "doc_ids"
    )
    kth_index = max(len(doc_ids) - k, 0)
    thresholds = np.maximum(np.partition(scores, kth_index)[:, [kth_index]], 1)
    rows, columns = np.nonzero(scores >= thresholds)
    columns = columns[np.lexsort((doc_ids[columns], -scores[rows, columns], rows))]
    top_k_mask = np.arange(len(rows)) - rows.searchsorted(rows) < k
    rows = rows[top_k_mask]
    columns = columns[top_k_mask]
    return pa.table(
        {
            "item_id": items[rows],
            "doc_id": doc_ids[columns],
            "score": scores[rows, columns],
        }
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, as candidates for benchmark contamination."""
    return rank_documents(
        read_texts(spark, folder), read_table(spark, folder, "benchmark"), k=20
    )


BENCHMARK_MATCHES_SQL = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark),
counted AS (
    SELECT is_item, id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
           count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS run FROM texts) GROUP BY ALL),
postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE NOT is_item),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
scored AS (
    SELECT q.id AS item_id, doc_id,
           sum(q.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * n_docs // n_terms))))::BIGINT AS score
    FROM counted q JOIN postings p USING (term), corpus WHERE q.is_item GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
