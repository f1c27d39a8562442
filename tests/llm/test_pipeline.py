"""Tests that every corpus pipeline stage takes effect and handles edge-case and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwright.llm.bpe import load_tokenizer
from stockwright.llm.corpus import read_table, materialise
from tests.llm.support import (
    documents,
    labels,
    edge_case_rows,
    random_text,
    stored,
    split_words,
)


def write_corpus(spark, folder, rows: list[tuple], label_rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels(spark, label_rows).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def results_by_stage(spark, folder: str) -> list[list]:
    docs = read_table(spark, folder, "documents")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, folder))
        results.append(docs.collect())
    return results


def test_each_stage_takes_effect_on_sample(spark, sample):
    stage_outputs = [
        {row.doc_id: row for row in rows} for rows in results_by_stage(spark, sample)
    ]
    filtered, line_deduped, near_deduped, mixed, encoded = stage_outputs
    confusion = Counter(
        (quality, key in filtered)
        for key, quality in stored(sample, "labels", "doc_id", "quality")
    )
    assert (
        confusion[1, True] > 30 * confusion[1, False]
        and confusion[0, False] > 30 * confusion[0, True]
    )

    assert line_deduped.keys() == filtered.keys() and all(
        row.n_chars == len(row.text) for row in line_deduped.values()
    )
    line_doc_counts = Counter(
        line
        for row in line_deduped.values()
        for line in set(row.text.split("\n"))
        if line
    )
    assert max(line_doc_counts.values()) < 10

    assert (
        len({row.text for row in near_deduped.values()})
        == len(near_deduped)
        < len({row.text for row in line_deduped.values()})
    )

    def count_words_by_language(docs: dict) -> Counter:
        return Counter(row.lang for row in docs.values() for _ in split_words(row.text))

    # English is downsampled to its target share of the corpus, while the rarer languages are kept in full.
    before = count_words_by_language(near_deduped)
    english_target = (
        before.total()
        * before["en"] ** 0.5
        / sum(size**0.5 for size in before.values())
    )
    assert mixed.keys() < near_deduped.keys() and english_target < 0.8 * before["en"]
    after = count_words_by_language(mixed)
    assert after.pop("en") == pytest.approx(english_target, rel=0.1) and all(
        after[lang] > 0.99 * before[lang] for lang in after
    )

    tokenizer = load_tokenizer()
    expected = {
        key: tokenizer.encode(row.text, add_special_tokens=False).ids
        for key, row in mixed.items()
    }
    assert {key: row.token_ids for key, row in encoded.items()} == expected


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, tmp_path):
    rows = edge_case_rows() + [
        (100 + n, f"{random_text(n, 50)}\nall rights reserved", "en")
        for n in range(1, 11)
    ]
    *_, mixed, encoded = results_by_stage(
        spark, write_corpus(spark, tmp_path, rows, [(101, 1), (None, None)])
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        [5, 6, 7, None, 10, *range(101, 111)]
    )
    assert all(
        row.copies == row.doc == "mine" and "reserved" not in row.text for row in mixed
    )


def test_failed_run_resumes_from_last_checkpoint_unless_input_changed(
    spark, tmp_path, output, monkeypatch
):
    rows = [(n, random_text(n, 50), "en") for n in range(1, 5)] + [
        (5, random_text(1, 50), "en"),
        (6, None),
    ]
    folder = write_corpus(spark, tmp_path, rows, [(1, 1)])
    stages = corpus_pipeline.STAGES

    def run_with_only(*working_stages: str):
        def failing_stage(spark, docs, folder):
            return docs.where(F.raise_error("stopped").isNull())

        patched_stages = [
            (name, stage if name in working_stages else failing_stage)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run_with_checkpoints(spark, folder, output)

    with pytest.raises(Exception, match="stopped"):
        run_with_only("quality_rules", "line_dedup")
    resumed_rows = sorted(
        run_with_only("simhash_near_dedup", "mixing", "bpe")
        .select("doc_id", "token_ids")
        .collect()
    )
    tokenizer = load_tokenizer()
    assert resumed_rows == [
        (key, tokenizer.encode(text, add_special_tokens=False).ids)
        for key, text, _ in rows[:4]
    ]
    assert run_with_only().count() == 4

    documents(spark, [(7, random_text(7, 50), "en")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input files"):
        run_with_only()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "nothing survives"])
def test_corpus_without_usable_text_returns_no_rows(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert result.columns[0] == "doc_id" and result.isEmpty()


def test_heavily_duplicated_text_keeps_one_intact_copy_and_empty_text_is_not_tokenised(
    spark, tmp_path
):
    boilerplate, *duplicated_texts = (
        f"{random_text(seed, 30)}\n{random_text(seed + 1, 30)}"
        for seed in (100, 200, 300)
    )
    rows = [(n, f"{boilerplate}\n{random_text(n, 40)}", "en") for n in range(1, 11)] + [
        (11, boilerplate, "en")
    ]
    rows += [
        (copies * 10 + n, text, "en")
        for copies, text in zip((10, 1000), duplicated_texts)
        for n in range(copies)
    ]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, 1)])
    ).collect()
    texts = {n: random_text(n, 40) for n in range(1, 11)} | dict(
        zip((100, 10_000), duplicated_texts)
    )
    tokenizer = load_tokenizer()
    expected = [
        (key, tokenizer.encode(text, add_special_tokens=False).ids)
        for key, text in texts.items()
    ]
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
