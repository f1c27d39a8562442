"""Test single-job and incremental line deduplication against SQL and brute-force references."""

import string
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwright.llm import line_dedup
from stockwright.llm.line_dedup import LineCountStore, drop_lines, hash_lines
from tests.llm.support import (
    assert_no_python_udfs,
    run_duckdb_query,
    documents,
    edge_case_rows,
)
from tests.support.compare import assert_rows


def key_of(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    doc_freqs = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(key_of, text.split("\n")))
        if key
    )
    return [
        (
            doc_id,
            "\n".join(
                line
                for line in (text or "").split("\n")
                if doc_freqs[key_of(line)] < min_documents
            ),
        )
        for doc_id, text in rows
    ]


def test_report_matches_reference_sql(spark, without_python, sample, capsys):
    report = line_dedup.boilerplate_report(spark, sample)
    assert (
        report.schema.simpleString()
        == "struct<doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string>"
    )
    assert_no_python_udfs(report, capsys)
    assert_rows(
        report, run_duckdb_query(sample, "documents", line_dedup.BOILERPLATE_REPORT_SQL)
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_case_rows_match_reference_for_any_batch_count(
    spark, many_blocks, batches
):
    rows = edge_case_rows() + [
        (20, "SAME line\t\nÉ\n\nonce\nonce\nonce"),
        (21, "same line"),
        (22, "é\n"),
        (23, "é\n\xa0"),
    ]
    docs = documents(spark, rows)
    result = line_dedup.drop_boilerplate(docs, min_documents=3, batches=batches)
    assert result.columns == docs.columns
    assert_rows(
        result.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in reference_line_dedup(rows, 3)],
    )


def test_empty_table(spark):
    assert line_dedup.drop_boilerplate(documents(spark, [])).isEmpty()


def test_store_persists_and_compacts_sorted_runs_across_jobs(spark, output):
    batches = [[(n, f"footer\nown {n}\nshared {n // 2}")] for n in range(5)]
    for batch_index, expected_sizes in [
        (0, [1]),
        (1, [0, 1]),
        (1, [0, 1]),
        (2, [1, 1]),
        (3, [0, 0, 1]),
        (4, [1, 0, 1]),
    ]:
        store = LineCountStore(spark, output, min_documents=3, runs_per_level=2)
        store.add(
            f"day {batch_index}", hash_lines(documents(spark, batches[batch_index]))
        )
        assert store.level_sizes == expected_sizes

    rows = [row for batch in batches for row in batch]
    docs = documents(spark, rows)
    result = drop_lines(docs, store.boilerplate_among(hash_lines(docs)))
    assert_rows(result.select("doc_id", "text"), reference_line_dedup(rows, 3))
    for file in Path(output).rglob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    with pytest.raises(ValueError, match="min_documents"):
        LineCountStore(spark, output, min_documents=4)
    with pytest.raises(ValueError, match="other lines"):
        store.add("day 0", hash_lines(docs))


def test_incremental_dedup_keeps_only_unseen_lines(spark, output, capsys):
    store = LineCountStore(spark, output, min_documents=1)
    for batch_name, text, expected in [
        ("first", "a\nb", "a\nb"),
        ("second", "B\nc", "c"),
    ]:
        docs = documents(spark, [(1, text)])
        seen_lines_df = store.boilerplate_among(hash_lines(docs))
        assert drop_lines(docs, seen_lines_df).first().text == expected
        store.add(batch_name, hash_lines(docs))

    # Each run's bucketed scan must feed the right side of its sort-merge join without an exchange or a sort.
    for joined_df in (
        store.boilerplate_among(hash_lines(docs)),
        store.unsettled_counts(hash_lines(docs)),
    ):
        joined_df.explain()
        plan_nodes = [
            (line.index("- "), line)
            for line in capsys.readouterr().out.splitlines()
            if "- " in line
        ]
        scan_indices = [
            i for i, (_, line) in enumerate(plan_nodes) if "Bucketed: true" in line
        ]
        assert len(scan_indices) == 2
        for scan_index in scan_indices:
            depth = plan_nodes[scan_index][0]
            for node_depth, line in reversed(plan_nodes[:scan_index]):
                if node_depth < depth and "SortMergeJoin" in line:
                    break
                assert node_depth >= depth or "- Filter" in line or "- Project" in line
                depth = min(depth, node_depth)


def test_by_text_counts_duplicate_texts_as_one_document(spark):
    rows = [(n, "popular\nfooter") for n in range(30)] + [
        (50, "a\nfooter"),
        (51, "b\nfooter"),
    ]
    result = line_dedup.drop_boilerplate(
        documents(spark, rows), min_documents=3, by_text=True
    )
    assert_rows(
        result.select("doc_id", "text"),
        [(doc_id, text.removesuffix("\nfooter")) for doc_id, text in rows],
    )
