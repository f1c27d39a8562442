"""Tests text statistics against a brute-force reference and both quality models against held-out labels."""

import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm import quality_ranking, quality_rules
from stockwright.llm.content_features import extract_content_features
from stockwright.llm.corpus import read_texts
from stockwright.llm.quality_rules import Condition, DecisionList
from stockwright.llm.text_statistics import FEATURES
from tests.llm.support import (
    assert_no_python_udfs,
    schema_string,
    documents,
    labels,
    edge_case_rows,
    random_text,
    stored,
    split_words,
)
from tests.support.compare import assert_rows


def reference_quality_result(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def reference_features(text: str) -> dict[str, float]:
    _, n_words, word_chars, symbols, dup_lines, repeated_words, _ = (
        reference_quality_result(None, text)
    )
    char_counts = [symbols, sum(map(str.isupper, text)), text.count("!")]
    word_counts = [
        repeated_words,
        sum(left == right for left, right in pairwise(split_words(text))),
        dup_lines,
    ]
    ratios = [
        *(count / max(word_chars, 1) for count in char_counts),
        *(count / max(n_words, 1) for count in word_counts),
    ]
    return dict(
        zip(
            FEATURES,
            [*ratios, n_words / max(word_chars, 1), np.log1p(n_words)],
            strict=True,
        )
    )


def test_statistics_for_edge_case_and_repetitive_texts(spark, capsys):
    rows = edge_case_rows() + [
        (100 + n, random_text(n, 5 + 9 * n, "a")) for n in range(40)
    ]
    result = quality_rules.apply_quality_rules(documents(spark, rows), DecisionList())
    assert_no_python_udfs(result, capsys)
    assert_rows(
        result.drop("rejected_by"),
        [(*(base := reference_quality_result(*row)), not base[-1]) for row in rows],
    )


def test_sample_verdicts_match_reference(spark, without_python, tiny):
    result = quality_rules.quality_verdicts(spark, tiny)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 6 + [
        "boolean",
        "boolean",
        "string",
    ]
    expected = [
        reference_quality_result(*row)
        for row in stored(tiny, "documents", "doc_id", "text")
    ]
    assert_rows(result.drop("kept", "rejected_by"), expected)

    docs = read_texts(spark, tiny)
    rules = quality_rules.learn_decision_list(
        docs, labels(spark, stored(tiny, "labels", "doc_id", "quality"))
    ).rules
    texts = dict(docs.collect())
    for row in result.collect():
        features = reference_features(texts[row.doc_id])
        rejected = any(
            all((features[c.feature] > c.threshold) == c.above for c in rule)
            for rule in rules
        )
        assert row.kept == (not row.base_failed and not rejected)


def test_learned_rules_generalise_to_held_out_labels(spark, sample):
    label_rows = stored(sample, "labels", "doc_id", "quality")
    docs = read_texts(spark, sample)
    rules = quality_rules.learn_decision_list(docs, labels(spark, label_rows[::2]))
    verdicts = {
        row.doc_id: row
        for row in quality_rules.apply_quality_rules(docs, rules).collect()
    }
    outcomes = [
        (verdicts[key].kept, quality)
        for key, quality in label_rows[1::2]
        if not verdicts[key].base_failed
    ]
    assert np.mean([kept for kept, quality in outcomes if quality]) > 0.995
    assert np.mean([kept for kept, quality in outcomes if not quality]) < 0.1


def test_sequential_covering_finds_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = rng.random((3000, len(FEATURES)))
    is_bad = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5) | (features[:, 2] > 0.9)
    rules = quality_rules.fit_sequential_covering(
        features, is_bad ^ (rng.random(3000) < 0.02)
    ).rules
    first, second, third, *_ = FEATURES
    rounded_rules = {
        frozenset((c.feature, c.above, round(c.threshold, 1)) for c in rule)
        for rule in rules
    }
    assert rounded_rules == {
        frozenset({(first, True, 0.6), (second, False, 0.5)}),
        frozenset({(third, True, 0.9)}),
    }


def test_first_matching_rule_is_reported_and_filter_preserves_columns(spark):
    rules = DecisionList(
        (
            (Condition("symbol_share", True, 0.5),),
            (Condition("symbol_share", True, 0.1),),
        )
    )
    docs = documents(
        spark,
        [
            (n, random_text(n, 20) + "#" * n_symbols)
            for n, n_symbols in enumerate([0, 20, 200])
        ],
    )
    reasons_df = quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", "rejected_by"
    )
    assert_rows(
        reasons_df, enumerate([None, "symbol_share > 0.1", "symbol_share > 0.5"])
    )
    assert_rows(
        quality_rules.filter_by_quality(docs, rules), docs.where("doc_id = 0").collect()
    )


@pytest.mark.parametrize(
    ("rows", "known", "predicted"),
    [
        ([], [(1, 1)], None),
        (edge_case_rows(), [], 1),
        (edge_case_rows(), [(7, 1), (7, 1), (1, 1), (None, 0), (4, None), (999, 0)], 1),
        (edge_case_rows(), [(4, 0)], 0),
    ],
    ids=["no documents", "no labels", "only good", "only bad"],
)
def test_training_with_fewer_than_two_classes(spark, rows, known, predicted):
    docs = documents(spark, rows)
    assert (
        quality_rules.learn_decision_list(docs, labels(spark, known)) == DecisionList()
    )
    scored_df = quality_ranking.classify_by_labels(docs, labels(spark, known))
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(key, predicted) for key, _ in rows]
    )


def test_ranking_is_accurate_on_held_out_labels(spark, sample):
    result = quality_ranking.quality_scores(spark, sample)
    assert (
        schema_string(result)
        == "doc_id bigint, held_out boolean, score double, predicted int, strength double"
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for key, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(key).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    label_rows = stored(sample, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows_by_id[key].predicted == quality
                for key, quality in label_rows
                if rows_by_id[key].held_out
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, tiny, tmp_path):
    read_texts(spark, tiny).write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = stored(tiny, "labels", "doc_id", "quality")
    flipped = [
        (key, 1 - quality if zlib.crc32(str(key).encode()) % 3 == 1 else quality)
        for key, quality in label_rows
    ]
    labels(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    expected = quality_ranking.quality_scores(spark, tiny).collect()
    assert_rows(quality_ranking.quality_scores(spark, str(tmp_path)), expected)


def test_preferences_determine_ranking_and_quantile_sets_threshold(spark):
    docs = documents(
        spark,
        [(n, random_text(n, 200) + "#" * 15 * n) for n in range(40)] + [(40, None)],
    )
    pairs = [(n, n + gap) for gap in (2, 9) for n in range(40 - gap)] + [
        (1, 777),
        (None, 1),
    ]
    ranker = quality_ranking.fit_ranker_from_preferences(
        docs, spark.createDataFrame(pairs, ["winner_id", "loser_id"])
    )
    rejected_df = quality_ranking.score_documents(
        docs.where("doc_id < 40"), ranker, 0.25
    ).where("predicted = 0")
    count, min_doc_id = rejected_df.agg(F.count("*"), F.min("doc_id")).first()
    assert count == 10 and min_doc_id >= 27


def test_gibberish_and_empty_texts_score_below_good_prose(spark, sample):
    rows = stored(sample, "documents", "doc_id", "text")
    label_rows = stored(sample, "labels", "doc_id", "quality")
    rng = random.Random(0)
    good_rows = [(key, text) for key, text in rows if (key, 1) in label_rows][:100]
    gibberish = [
        (-1 - key, re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text))
        for key, text in good_rows
    ]
    extra_rows = [
        (10**6, None),
        (10**6 + 1, ""),
        (10**6 + 2, "\n".join(text for _, text in good_rows)),
    ]
    scored_df = quality_ranking.classify_by_labels(
        documents(spark, rows + gibberish + extra_rows), labels(spark, label_rows)
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert all(scores[-1 - key] < scores[key] for key, _ in good_rows)
    assert np.mean([scores[key] < 0.5 for key, _ in gibberish]) > 0.9
    assert scores[10**6] == scores[10**6 + 1] < 0.5 < scores[10**6 + 2]


def test_ranker_weights_match_reference_gradient_descent():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 5)) * [1, 3, 0.5, 1, 2]
    pairs = rng.integers(0, 60, (400, 2))
    noisy_scores = (features @ rng.normal(size=5))[pairs] + rng.normal(size=pairs.shape)
    losers, winners = np.take_along_axis(pairs, noisy_scores.argsort(), axis=1).T
    differences = (features[winners] - features[losers]) / features.std(axis=0)
    weights = np.zeros(5)
    for _ in range(20_000):
        weights += (
            1 / (1 + np.exp(differences @ weights))
        ) @ differences / 400 - quality_ranking.L2_PENALTY * weights
    fitted_weights = quality_ranking.fit_ranker(features, winners, losers).weights
    assert np.allclose(fitted_weights * features.std(axis=0), weights, atol=1e-3)


def test_content_features_distinguish_words_and_average_over_text():
    on, no, both, blank, uppercase = extract_content_features(
        [b"on", b"no", b"on\tno no\n\nno", b" \n", b"ON " * 999]
    )
    assert on @ no == 0 and on.sum() == 2 and not blank.any()
    assert np.allclose(both, (on + 3 * no) / 4) and np.allclose(uppercase, on)
