"""Tests the branch-and-bound top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwright.llm import top_k
from stockwright.llm.corpus import read_table
from tests.llm.support import run_duckdb_query, stored
from tests.support.compare import assert_rows


def write_embeddings(folder, rows: list[tuple]) -> str:
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    }
    conflicting_columns = {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in ("vector", "score", "rank", "row")
    }
    pq.write_table(
        pa.table(columns | conflicting_columns), folder / "embeddings.parquet"
    )
    return str(folder)


def edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    ternary_rows = [
        (n, (rng.integers(-1, 2, 40) / 64).tolist()) for n in range(-30, 150)
    ]
    invalid_rows = [
        (200, None),
        (220, [1.0, None]),
        (240, [math.nan]),
        (260, [-math.inf]),
        (None, [1.0]),
    ]
    return [
        *ternary_rows,
        *invalid_rows,
        *((n, [0.5] * 40) for n in range(300, 345)),
        (400, []),
        (420, [-0.001, 9.0]),
    ]


def test_sample_matches_reference_sql(spark, sample):
    result = top_k.nearest_embeddings(spark, sample)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert_rows(
        result, run_duckdb_query(sample, "embeddings", top_k.NEAREST_EMBEDDINGS_SQL)
    )


@pytest.mark.parametrize(
    "rows", [edge_case_vectors(), edge_case_vectors()[28:33], [(0, [1.0])], []], ids=len
)
def test_ties_and_invalid_vectors_match_reference_sql(spark, tmp_path, rows):
    folder = write_embeddings(tmp_path, rows)
    assert_rows(
        top_k.nearest_embeddings(spark, folder),
        run_duckdb_query(folder, "embeddings", top_k.NEAREST_EMBEDDINGS_SQL),
    )


def test_small_blocks_and_duplicate_rows_do_not_affect_results(
    spark, tmp_path, many_blocks
):
    folder = write_embeddings(tmp_path, edge_case_vectors())
    vectors_df = top_k.quantise_embeddings(read_table(spark, folder, "embeddings"), 64)
    duplicated_df = vectors_df.union(vectors_df)
    result = top_k.top_k_by_inner_product(
        duplicated_df.where("vec_id % 20 = 0"),
        duplicated_df,
        20,
        values_per_wave=200,
        candidates_per_block=7,
    )
    assert_rows(
        result, run_duckdb_query(folder, "embeddings", top_k.NEAREST_EMBEDDINGS_SQL)
    )


def test_scores_beyond_double_precision_are_exact():
    vectors = np.full((50, 40), 2**27, np.int64)
    vectors[:, -1] = np.arange(50)
    ids, scores = top_k.VerticalBlock(np.arange(50), vectors).contenders(
        1, vectors[1], 3
    )
    assert (ids.tolist(), (scores - 39 * 2**54).tolist()) == (
        [47, 48, 49],
        [47, 48, 49],
    )


def test_score_overflow_raises(spark, tmp_path):
    with pytest.raises(Exception, match="too long for 64-bit"):
        top_k.nearest_embeddings(
            spark, write_embeddings(tmp_path, [(0, [1e12]), (1, [1e12])])
        ).collect()


def test_large_norm_vector_is_not_paired_with_itself(spark, tmp_path):
    rows = [(0, [1e8, 0.0]), (20, [0.5, 0.5]), (40, [0.25, 1.0]), (60, [0.0, 1e8])]
    result = top_k.nearest_embeddings(spark, write_embeddings(tmp_path, rows)).where(
        "query_id = 0"
    )
    assert_rows(
        result,
        [(0, 1, 20, 64 * 10**8 * 32), (0, 2, 40, 64 * 10**8 * 16), (0, 3, 60, 0)],
    )


def test_pruning_across_many_blocks_matches_numpy(spark, sample):
    ids, embeddings = map(
        np.array, zip(*stored(sample, "embeddings", "vec_id", "embedding"))
    )
    matrix = np.floor(64 * embeddings).astype(np.int64)
    expected = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[query]
        top_rows = [row for row in np.lexsort((ids, -scores)) if row != query][:3]
        expected += [
            (int(ids[query]), rank, int(ids[row]), int(scores[row]))
            for rank, row in enumerate(top_rows, 1)
        ]
    vectors_df = top_k.quantise_embeddings(read_table(spark, sample, "embeddings"), 64)
    result = top_k.top_k_by_inner_product(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 3, candidates_per_block=10
    )
    assert_rows(result, expected)
