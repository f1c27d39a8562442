"""Exact top-k search by inner product, using branch-and-bound over vectors stored in columnar layout.

Scores are accumulated a few dimensions at a time. The remaining dimensions can contribute at most
the product of the two residual norms, so candidates that cannot reach the k-th best score are pruned
without reading their other dimensions (BOND: de Vries et al., SIGMOD 2002).

Candidates are materialised once and never replicated. Queries are broadcast in bounded-size batches
(*waves*), and for each wave a fixed number of tasks scans the candidates block by block. Each task
keeps a running top-k per query across blocks, so the pruning threshold starts tight and only those
top-k results are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import read_table, materialise
from stockwright.plans.ordered import top_per_group

# Approximate number of vector components plus top-k entries per wave. Bounds broadcast size and per-task state.
VALUES_PER_WAVE = 1 << 21
CANDIDATES_PER_BLOCK = 16_384
DIMENSIONS_PER_STEP = 16

# Widens the bounds enough to cover floating-point rounding error.
_BOUND_SAFETY_FACTOR = 1 + 1e-9
_SCORE_SENTINEL = np.iinfo(np.int64).min


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `(vec_id, vector)`, mapping each component `x` of `embedding` to `floor(scale * x)`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    values_per_wave: int = VALUES_PER_WAVE,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` candidates; ties go to the smaller id.

    Both inputs are vectors from `quantise_embeddings`. A query never matches its own id, duplicate
    rows count once, and shorter vectors are zero-padded. If either input is empty, so is the output.
    Raises an error if the score of a query and a candidate overflows 64 bits.
    """
    sc = queries.sparkSession.sparkContext
    num_partitions = sc.defaultParallelism
    candidates = materialise(
        candidates.select("vec_id", "vector").distinct().repartition(num_partitions)
    ).coalesce(num_partitions)
    queries = materialise(queries.select("vec_id", "vector").distinct())
    num_waves = math.ceil(
        (queries.agg(F.sum(F.size("vector") + k)).first()[0] or 1) / values_per_wave
    )

    def search_wave(wave: int) -> DataFrame:
        query_broadcast = sc.broadcast(
            queries.where(
                F.pmod(F.hash("vec_id", "vector"), F.lit(num_waves)) == wave
            ).toArrow()
        )
        search_fn = partial(_search_partition, query_broadcast, k, candidates_per_block)
        local_top_k = candidates.mapInArrow(
            search_fn, "query_id bigint, vec_id bigint, score bigint"
        )
        ranked = materialise(
            top_per_group(
                local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
        )
        query_broadcast.unpersist()
        return ranked.drop("rank")

    wave_results = reduce(DataFrame.union, map(search_wave, range(num_waves)))
    ranked = top_per_group(
        wave_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class VerticalBlock:
    """Candidate vectors stored in slices of a few dimensions, with each vector's residual norm after every slice."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self._norms = _column_norms(vectors.T)
        # Order dimensions by descending sum of squares so the bounds tighten as early as possible.
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = _downcast_if_safe(
            np.ascontiguousarray(vectors.T[self._order]), self._norms.max()
        )
        self._starts = range(0, vectors.shape[1], DIMENSIONS_PER_STEP)
        self._norms_left = [
            _column_norms(self._columns[start + DIMENSIONS_PER_STEP :])
            for start in self._starts
        ]

    def contenders(
        self, query_id: int, query: np.ndarray, k: int, threshold: int = _SCORE_SENTINEL
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates that may reach `threshold` and rank in the top `k`."""
        query = np.append(query, np.zeros_like(self._order))[self._order]
        active_idx = np.flatnonzero(self.ids != query_id)
        score_bound = (
            _column_norms(query)
            * self._norms[active_idx].max(initial=1)
            * _BOUND_SAFETY_FACTOR
        )
        if score_bound >= 2**63:
            return self.ids[active_idx], _exact_inner_products(
                query, self._columns[:, active_idx]
            )
        query = _downcast_if_safe(query, score_bound)
        scores = np.zeros(len(active_idx), np.int64)
        for start, residual_norms in zip(self._starts, self._norms_left):
            end = start + DIMENSIONS_PER_STEP
            scores += _partial_inner_products(
                query[start:end], self._columns[start:end], active_idx
            )
            if len(active_idx) > k:
                # Fully scoring the current top k gives a lower bound on the true k-th best score.
                top_idx = np.argpartition(scores, -k)[-k:]
                full_scores = (
                    scores[top_idx]
                    + query[end:] @ self._columns[end:, active_idx[top_idx]]
                )
                threshold = max(threshold, full_scores.min())
            residual_bound = (
                residual_norms[active_idx]
                * (_column_norms(query[end:]) * _BOUND_SAFETY_FACTOR)
            ).astype(np.int64)
            keep_mask = scores + residual_bound >= threshold
            active_idx = active_idx[keep_mask]
            scores = scores[keep_mask]
        return self.ids[active_idx], scores


def _downcast_if_safe(values: np.ndarray, max_magnitude: float) -> np.ndarray:
    return values.astype(np.int32) if max_magnitude < 2**31 else values


def _exact_inner_products(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute scores with arbitrary-precision integers, for a query whose partial sums might overflow."""
    scores = query.astype(object) @ columns.astype(object)
    if not all(-(2**63) <= score < 2**63 for score in scores):
        raise OverflowError(
            "These vectors are too long for 64-bit scores; quantise them with a smaller scale."
        )
    return scores.astype(np.int64)


def _partial_inner_products(
    query: np.ndarray, dim_slice: np.ndarray, active_idx: np.ndarray
) -> np.ndarray:
    """Score the active candidates on one slice. Gathering their columns first is faster only once most are pruned."""
    if 2 * len(active_idx) > dim_slice.shape[1]:
        return np.einsum("d,dn->n", query, dim_slice)[active_idx]
    return np.einsum("d,dn->n", query, dim_slice.take(active_idx, axis=1))


def _column_norms(columns: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(columns, dtype=float).sum(axis=0))


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_partition(
    asking: Broadcast, k: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids = asking.value["vec_id"].to_numpy()
    queries = [vector.values.to_numpy() for vector in asking.value["vector"]]
    # Running top-k ids and scores for each query, in rank order.
    top_k = [np.empty((2, 0), np.int64)] * len(queries)
    for chunk in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        block = VerticalBlock(
            chunk["vec_id"].to_numpy(), _to_padded_matrix(chunk["vector"])
        )
        for i, (query_id, query, query_top_k) in enumerate(
            zip(query_ids, queries, top_k)
        ):
            threshold = (
                query_top_k[1, -1] if query_top_k.shape[1] == k else _SCORE_SENTINEL
            )
            ids, scores = merged = np.hstack(
                [query_top_k, block.contenders(query_id, query, k, threshold)]
            )
            top_k[i] = merged[:, np.lexsort((ids, ~scores))[:k]]
    if top_k:
        result_query_ids = np.repeat(
            query_ids, [query_top_k.shape[1] for query_top_k in top_k]
        )
        yield pa.record_batch(
            [result_query_ids, *np.hstack(top_k)], names=["query_id", "vec_id", "score"]
        )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    vectors = quantise_embeddings(read_table(spark, folder, "embeddings"), scale=64)
    return top_k_by_inner_product(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
