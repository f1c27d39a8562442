"""Test the language model's token counts, normalisation and held-out gain over a unigram baseline."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from stockwright.llm import language_model
from stockwright.llm.corpus import read_texts
from stockwright.llm.language_model import (
    END,
    UNKNOWN,
    Network,
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tests.llm.support import documents, edge_case_rows, stored, split_words
from tests.support.compare import assert_rows


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), " end"]


def unigram_scores(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score_document(doc_id, tokens):
        score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), score

    return [score_document(doc_id, tokenize(text)) for doc_id, text in rows]


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(spark, sample):
    rows = stored(sample, "documents", "doc_id", "text")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = language_model.language_model_scores(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    assert_rows(
        result.select("doc_id", "n_tokens", "n_known", "base_score"),
        unigram_scores(training_rows, rows),
    )

    held_out = result.where("held_out").collect()
    assert len(held_out) == len(rows) - len(training_rows)
    assert held_out[0].train_tokens == sum(
        len(tokenize(text)) for _, text in training_rows
    )
    assert sum(row.score - row.base_score for row in held_out) > 0.05 * sum(
        row.n_tokens for row in held_out
    )


@pytest.mark.parametrize(
    ("training", "scored"),
    [
        (edge_case_rows()[:12], edge_case_rows()),
        (edge_case_rows(), edge_case_rows()),
        ([], edge_case_rows()),
        (edge_case_rows()[:3], []),
    ],
    ids=["odd", "very long", "untrained", "empty"],
)
def test_edge_case_rows(spark, many_blocks, training, scored):
    model = train_language_model(
        documents(spark, training), TrainingConfig(own_words=5)
    )
    result = score_texts(documents(spark, scored), model, common_words=3)
    assert_rows(result.drop("score"), unigram_scores(training, scored))
    assert all(-math.inf < row.score < 0.01 for row in result.collect())


def test_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    # A synthetic language with two sentences, in which the third word depends on the first.
    rows = [(n, rng.choice(["a b c", "d b a"])) for n in range(150_000)]
    model = train_language_model(
        documents(spark, rows, clashing=False), TrainingConfig(own_words=2)
    )
    texts = [
        " ".join(words)
        for length in range(6)
        for words in product(["a", "b", "c", "d", "new"], repeat=length)
    ]
    scored = score_texts(
        documents(spark, list(enumerate(texts)), clashing=False), model
    ).collect()
    probabilities = {texts[row.doc_id]: 10**row.score for row in scored}
    assert 0.97 < sum(probabilities.values()) < 1.0001
    assert min(probabilities["a b c"], probabilities["d b a"]) > max(
        0.35, 10 * probabilities["a b a"], 10 * probabilities["d b c"]
    )


def test_gradient_matches_finite_differences_of_contrastive_objective():
    rng = np.random.default_rng(0)
    config = TrainingConfig(dimensions=3)
    contexts = rng.integers(0, 5, (64, 2))
    targets = rng.integers(0, 5, 64)
    noise = rng.integers(0, 5, (2, 4))
    weights = Network.untrained(5, config).weights * 10

    def log_likelihood(perturbed_weights: np.ndarray) -> float:
        network = Network(perturbed_weights, 5, config)
        hidden = network.inputs[contexts].reshape(64, -1).astype(float) @ network.mixers
        log_odds = (
            hidden @ network.outputs[:, :-1].T + network.outputs[:, -1] - math.log(4)
        )
        noise_log_odds = np.take_along_axis(log_odds, noise.repeat(32, axis=0), axis=1)
        return (
            -np.logaddexp(0, -log_odds[np.arange(64), targets]).sum()
            - np.logaddexp(0, noise_log_odds).sum()
        )

    steps = 0.01 * np.eye(len(weights))
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 0.02
        for step in steps
    ]
    assert np.allclose(
        Network(weights, 5, config).gradient(contexts, targets, noise),
        numerical_gradient,
        atol=0.01,
    )


def test_model_is_independent_of_partitioning_and_scores_match_reference_softmax(
    spark, sample
):
    docs = read_texts(spark, sample)
    config = TrainingConfig(shard_tokens=100_000)
    model, repartitioned_model = (
        train_language_model(docs.where("doc_id % 7 > 0").repartition(n), config)
        for n in (1, 32)
    )
    assert np.array_equal(model.network.weights, repartitioned_model.network.weights)
    scored = score_texts(docs.where("doc_id % 7 = 0"), repartitioned_model).collect()
    assert sum(row.score - row.base_score for row in scored) > 0.15 * sum(
        row.n_tokens for row in scored
    )

    texts = dict(stored(sample, "documents", "doc_id", "text"))
    network = model.network
    vocabulary = {
        word: (count, unit) for word, count, unit in model.counts.collect()
    } | {" end": (model.texts, END)}
    for row in scored[:20]:
        context, expected_score = [END, END], 0.0
        for count, unit in (
            vocabulary.get(token, (0, UNKNOWN)) for token in tokenize(texts[row.doc_id])
        ):
            hidden = network.inputs[context].astype(float).ravel() @ network.mixers
            unnormalised_probs = model.masses * np.exp(
                network.outputs[:, :-1] @ hidden + network.outputs[:, -1]
            )
            expected_score += math.log10(
                unnormalised_probs[unit]
                / unnormalised_probs.sum()
                * (count + 1)
                / model.masses[unit]
            )
            context = [unit, context[0]]
        assert row.score == pytest.approx(expected_score, rel=1e-5)
