"""Test the pipelined BM25 search against brute-force scoring of every query-document pair. All texts are synthetic."""

import math
from collections import Counter

import pytest

from stockwright.llm import lexical_search
from stockwright.llm.lexical_search import (
    BENCHMARK_MATCHES_SQL,
    Bm25Params,
    benchmark_matches,
    build_index,
    further_shards,
    rank_documents,
    search,
)
from tests.llm.brute_force import extract_terms
from tests.llm.support import (
    run_duckdb_query,
    schema_string,
    documents,
    edge_case_rows,
    random_text,
)

RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
DOCUMENTS = [
    *edge_case_rows(),
    *((100 + n, random_text(n, 5 + n % 60, "abc")) for n in range(300)),
    *((900 - n, "A tie, and a TIE again") for n in range(30)),
]
QUERIES = [
    *((n, random_text(1000 + n, 1 + n, "abc")) for n in range(12)),
    *[(20, "tie tie"), (20, "tie tie"), (21, "word"), (21, "ÉCOLE école 12 it_s 😀😀")],
    *[
        (22, None),
        (23, ""),
        (24, "unheard-of"),
        (None, "tie"),
        (25, random_text(0, 3000)),
    ],
]


def brute_force_bm25(
    docs, queries, k: int, k1_tenths: int = 12, b: int = 25
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = {}
    ranked = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(queries):
        query_terms.setdefault(item_id, []).extend(extract_terms(text))

    def score(counts: Counter, terms: list[str]) -> int:
        length_norm = k1_tenths * (100 - b + b * counts.total() * n_docs // n_terms)
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
            for t in terms
            if t in counts
        )

    for item_id in query_terms.keys() - {None}:
        top_k = sorted(
            (-score(counts, query_terms[item_id]), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(ranked)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_bytes", [0, lexical_search.MAX_FILTER_BYTES])
def test_ranking_matches_brute_force(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(lexical_search, "MAX_FILTER_BYTES", filter_bytes)
    result = rank_documents(documents(spark, DOCUMENTS), items(spark, QUERIES), k=7)
    assert sorted(map(tuple, result.collect())) == brute_force_bm25(
        DOCUMENTS, QUERIES, 7
    )


@pytest.mark.parametrize("stage_shares", [(), (0.01, 0.1, 0.5)])
def test_scores_are_independent_of_sharding_query_batching_and_stages(
    spark, output, capsys, stage_shares
):
    build_index(documents(spark, DOCUMENTS), documents_per_shard=40).write.parquet(
        output
    )
    options = {
        "scoring": Bm25Params(20, 75),
        "queries_per_bundle": 5,
        "stage_shares": stage_shares,
    }
    result = search(spark.read.parquet(output), items(spark, QUERIES), 50, **options)
    result.explain()
    assert (
        capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == len(stage_shares) + 1
    )
    assert sorted(map(tuple, result.collect())) == brute_force_bm25(
        DOCUMENTS, QUERIES, 50, 20, 75
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = [(n, "everywhere" + " seldom" * (n == 5)) for n in range(600)]
    result = rank_documents(
        documents(spark, docs),
        items(spark, [(1, "everywhere"), (2, "everywhere seldom")]),
        k=3,
    )
    assert [row[:3] for row in result.collect()] == [(2, 1, 5)]


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], QUERIES), (DOCUMENTS, []), ([(1, None), (2, "")], QUERIES)],
)
def test_empty_corpus_or_queries_return_no_results(spark, docs, queries):
    result = rank_documents(documents(spark, docs), items(spark, queries), k=3)
    assert schema_string(result) == RESULT_SCHEMA and result.collect() == []


def test_benchmark_matches_agree_with_reference_sql(spark, sample):
    result = benchmark_matches(spark, sample)
    assert schema_string(result) == RESULT_SCHEMA
    assert sorted(map(tuple, result.collect())) == sorted(
        run_duckdb_query(sample, "documents benchmark", BENCHMARK_MATCHES_SQL)
    )


def test_incremental_index_scores_match_full_build(spark, output):
    build_index(documents(spark, [])).write.parquet(output)
    for batch in (DOCUMENTS[:100], DOCUMENTS[100:]):
        new_shards_df = further_shards(
            spark.read.parquet(output), documents(spark, batch), documents_per_shard=60
        )
        new_shards_df.write.parquet(output, mode="append")
    result = search(spark.read.parquet(output), items(spark, QUERIES), 7)
    assert sorted(map(tuple, result.collect())) == brute_force_bm25(
        DOCUMENTS, QUERIES, 7
    )
    with pytest.raises(ValueError, match="same number"):
        search(
            spark.read.parquet(output).union(new_shards_df), items(spark, QUERIES), 7
        )
