"""Tests that domain mixing classifies documents and fits sampling rates that meet the target token counts."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm import mixing
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    labels,
    edge_case_rows,
    random_text,
    stored,
    split_words,
)
from tests.support.compare import assert_rows

DOMAINS = ["code", "law", "news"]


def make_soft_membership_df(spark, posteriors: np.ndarray, tokens: np.ndarray):
    doc_ids = np.arange(len(tokens))
    columns = {
        "row_key": [str(n).encode() for n in doc_ids],
        "doc_id": doc_ids,
        "n_rows": np.ones_like(doc_ids),
    }
    return spark.createDataFrame(
        pa.table(columns | {"n_tokens": tokens, "posteriors": posteriors.tolist()})
    )


def collect_rates(mixture) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.array(mixture.rated.orderBy("doc_id").select("rate", "copies").collect()).T
    )


def test_sample_languages_reach_target_shares(spark, without_python, sample, capsys):
    result = mixing.mixing_rates(spark, sample)
    assert_no_python_udfs(result, capsys)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    doc_rows = stored(sample, "documents", "doc_id", "lang", "text")
    assert np.mean([rows_by_id[key].domain == lang for key, lang, _ in doc_rows]) > 0.97
    assert all(
        rows_by_id[key].n_tokens == len(split_words(text)) for key, _, text in doc_rows
    )

    by_language = [
        [rows_by_id[key] for key, lang, _ in doc_rows if lang == name]
        for name in ("de", "en", "es", "fr")
    ]
    before = np.array([sum(row.n_tokens for row in rows) for rows in by_language])
    after = np.array(
        [sum(row.n_tokens * row.rate for row in rows) for rows in by_language]
    )
    assert np.allclose(
        after, before.sum() * np.sqrt(before) / np.sqrt(before).sum(), rtol=0.05
    )


def test_overlapping_domains_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.2, 0.2, 0.9], 4000)
    tokens = rng.integers(0, 200, 4000)
    targets = {"code": 9, "law": 4, "news": 7}
    mixture = mixing.fit_mixture(
        make_soft_membership_df(spark, posteriors, tokens),
        DOMAINS,
        targets,
        total_tokens=2e5,
        max_rate=2,
    )
    rates, copies = collect_rates(mixture)
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.allclose(rates * tokens @ posteriors, [9e4, 4e4, 7e4], rtol=0.01)
    assert (np.abs(copies - rates) < 1).all()
    assert np.allclose(copies * tokens @ posteriors, [9e4, 4e4, 7e4], rtol=0.06)


def test_same_profile_shares_a_rate_and_exact_posteriors_meet_targets(spark):
    rng = np.random.default_rng(1)
    posteriors = (
        np.repeat(np.eye(3), [1000, 100, 10], axis=0) * 0.9996
        + rng.dirichlet([1, 1, 1], 1110) * 0.0004
    )
    tokens = np.full(1110, 10**6)
    memberships_df = make_soft_membership_df(spark, posteriors, tokens)
    targets = {"code": 50, "law": 20, "news": 1}
    rates, _ = collect_rates(
        mixing.fit_mixture(
            memberships_df, DOMAINS, targets, total_tokens=71e7, tolerance=1e-6
        )
    )
    assert len(set(rates)) == 3
    assert np.allclose(rates * tokens @ posteriors, [5e8, 2e8, 1e7], rtol=1e-5)


def test_infeasible_target_is_approximated(spark):
    memberships_df = make_soft_membership_df(
        spark, np.eye(3), np.array([100, 100, 100])
    )
    rates, _ = collect_rates(
        mixing.fit_mixture(
            memberships_df,
            DOMAINS,
            {"code": 9, "law": 1},
            total_tokens=500,
            fill_up=False,
        )
    )
    assert np.allclose(rates, [4, 0.5, 0])
    filled_mixture = mixing.fit_mixture(
        memberships_df, DOMAINS, {"code": 9, "law": 1}, total_tokens=500
    )
    assert np.allclose(collect_rates(filled_mixture)[0], [4, 1, 0])
    assert np.allclose(
        [total[1:] for total in filled_mixture.totals],
        [(100, 450, 400, 400), (100, 50, 100, 100), (100, 0, 0, 0)],
    )
    with pytest.warns(UserWarning, match="still moving"):
        mixing.fit_mixture(memberships_df, DOMAINS, {"code": 1}, max_steps=1)
    with pytest.raises(ValueError, match="Targets"):
        mixing.fit_mixture(memberships_df, DOMAINS, {"poetry": 1})


def test_mixed_text_belongs_to_both_domains_and_duplicate_rows_are_resampled_equally(
    spark, capsys
):
    labelled_df = documents(
        spark,
        [(1, "x " * 9, "one"), (2, "y " * 9, "two"), (3, "z", None)],
        clashing=False,
    )
    classifier = mixing.fit_domain_classifier(
        labelled_df.withColumnRenamed("lang", "domain")
    )
    docs = documents(spark, [(1, "x x x"), (1, "x x x"), (2, "x y"), (None, None)])
    memberships_df = mixing.predict_domain_memberships(docs, classifier)
    assert_no_python_udfs(memberships_df, capsys)
    summary_df = memberships_df.select(
        "doc_id", "n_rows", "n_tokens", F.round(F.col("posteriors")[0], 2)
    )
    assert_rows(summary_df, [(1, 2, 3, 1.0), (2, 1, 2, 0.5), (None, 1, 0, 0.5)])
    resampled_df = mixing.resample(
        docs, memberships_df.withColumn("copies", F.col("n_tokens"))
    )
    assert_rows(
        resampled_df.select("doc_id", "copies"), [(1, "mine")] * 6 + [(2, "mine")] * 2
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_sampled_once_without_labelled_domains(spark, rows):
    docs = documents(spark, [*rows, *((50, random_text(0, 9), "en") for _ in rows[:1])])
    rates_df = mixing.compute_language_rates(docs, labels(spark, [(4, 1), (None, 1)]))
    assert_rows(mixing.resample(docs, rates_df), docs.collect())


def test_totals_for_infeasible_targets_match_brute_force_solver(spark):
    rng = np.random.default_rng(2)
    posteriors = rng.dirichlet([2, 2, 2], 6).round(3)
    tokens = rng.integers(10**6, 10**7, 6)
    memberships_df = make_soft_membership_df(spark, posteriors, tokens)
    targets = {"code": 8, "law": 1, "news": 1}
    totals = mixing.fit_mixture(
        memberships_df, DOMAINS, targets, max_rate=2, tolerance=1e-4
    ).totals
    available, _, target_tokens, achieved_tokens = np.array(
        [total[1:] for total in totals]
    ).T
    matrix = (posteriors * tokens[:, None] / np.sqrt(available)).T
    rhs = target_tokens / np.sqrt(available)

    # At the optimum, each rate is either at a bound or free, and the free rates solve an ordinary least-squares problem.
    def solve_free_rates(bounds: tuple) -> np.ndarray:
        rates = np.nan_to_num(bounds)
        is_free = np.isnan(bounds)
        rates[is_free] = np.linalg.lstsq(matrix[:, is_free], rhs - matrix @ rates)[
            0
        ].clip(0, 2)
        return rates

    best_rates = min(
        map(solve_free_rates, product([0.0, 2.0, np.nan], repeat=6)),
        key=lambda r: np.linalg.norm(matrix @ r - rhs),
    )
    assert np.allclose(
        achieved_tokens, best_rates * tokens @ posteriors, rtol=0.01
    ) and not np.allclose(achieved_tokens, target_tokens, rtol=0.1)


def test_posteriors_match_reference_naive_bayes(spark):
    examples = {"one": "x x x y z", "two": "y y w"}
    labelled_df = spark.createDataFrame(
        [*examples.items(), ("two", "")], "domain string, text string"
    )
    texts = ["x y", "w z z unseen", "y " * 70 + "x " * 30]
    result = mixing.predict_domain_memberships(
        documents(spark, list(enumerate(texts))),
        mixing.fit_domain_classifier(labelled_df),
    )
    for row in result.collect():
        words = texts[row.doc_id].split()
        by_domain = map(str.split, examples.values())
        likelihoods = [
            [
                (domain_words.count(word) + 1) / (len(domain_words) + 4)
                for word in words
                if word in "wxyz"
            ]
            for domain_words in by_domain
        ]
        odds = np.array([1, 2]) * np.exp(
            min(len(words), mixing.EVIDENCE_WORDS) * np.log(likelihoods).mean(axis=1)
        )
        assert np.allclose(row.posteriors, odds / odds.sum())


@pytest.mark.parametrize(
    "options",
    [{}, {"max_rate": 1.0, "fill_up": False}],
    ids=["same size", "no repeats"],
)
def test_single_rare_language_document_barely_changes_total_tokens(
    spark, sample, options
):
    rows = stored(sample, "documents", "doc_id", "text", "lang")
    label_rows = stored(sample, "labels", "doc_id", "quality")

    def compute_expected_tokens(*extra_rows: tuple) -> float:
        rates_df = mixing.compute_language_rates(
            documents(spark, [*rows, *extra_rows]),
            labels(spark, [*label_rows, (-1, 1)]),
            **options
        )
        return rates_df.agg(F.sum(F.col("n_tokens") * F.col("rate"))).first()[0]

    assert compute_expected_tokens(
        (-1, random_text(0, 60, "kqvxz"), "xx")
    ) == pytest.approx(compute_expected_tokens(), rel=0.01)
