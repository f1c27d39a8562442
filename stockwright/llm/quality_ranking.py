"""Quality scoring learned from pairwise preferences between documents (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and the probability that it is
preferred to another is the logistic function of the difference in strengths. This defines a ranking
but no decision threshold, so the threshold is set at a quantile of the strengths of the whole corpus.

The features are surface statistics of the text, and hashed word and trigram frequencies. The given
preferences are augmented with synthetic negatives: every winner is preferred to a scrambled copy of
itself and to an empty text, since labels rarely cover either case.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.content_features import (
    NUM_CONTENT_FEATURES,
    extract_content_features,
    scrambled,
)
from stockwright.llm.corpus import (
    MAX_EXAMPLES,
    in_fold,
    sample_labelled_documents,
    read_table,
    read_texts,
    materialise,
)
from stockwright.llm.text import text_or_empty, rebatch_by_text_size
from stockwright.llm.text_statistics import FEATURES, feature_vector

NUM_FEATURES = len(FEATURES) + NUM_CONTENT_FEATURES

# Each labelled document appears in at least this many pairs with documents of the opposite label.
PAIRS_PER_EXAMPLE = 4
L2_PENALTY = 1e-3
# Features are scaled by their standard deviation. This floor avoids amplifying near-constant features.
MIN_FEATURE_STD = 0.01
NEWTON_STEPS = 25

# Quantiles come from an exact histogram with this bin width. Features and weights are bounded, so the bin count is too.
BIN_WIDTH = 1 / 256

_BATCH_BYTES = 1 << 19


class Ranker(NamedTuple):
    """Linear ranking model with one weight per feature."""

    weights: np.ndarray


class Examples(NamedTuple):
    """Training examples sorted by id, each with a `features` row and a `gibberish` row for its scrambled text."""

    ids: np.ndarray
    features: np.ndarray
    gibberish: np.ndarray

    @classmethod
    def of(cls, sample_df: DataFrame) -> "Examples":
        """Collect a bounded sample to the driver, at 2 kB per id. If an id has several texts, only one is kept."""
        inputs_df = _add_text_statistics(sample_df)
        features_df = inputs_df.mapInArrow(
            _featurise_batches,
            inputs_df.select("doc_id").schema.add("features", "binary"),
        )
        table = (
            features_df.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_pairs = np.frombuffer(
            b"".join(table["features"].to_pylist()), np.float16
        ).reshape(-1, 2, NUM_FEATURES)
        return cls(table["doc_id"].to_numpy(), feature_pairs[:, 0], feature_pairs[:, 1])

    def ranker(self, winners: np.ndarray, losers: np.ndarray) -> Ranker:
        """Fit a ranker on pairs of row indices, also pairing each winner with its scrambled text and an empty text."""
        unique_winners = np.unique(winners)
        features = np.vstack(
            [
                self.features,
                self.gibberish[unique_winners],
                np.zeros((1, NUM_FEATURES), np.float32),
            ]
        )
        synthetic_losers = len(self.features) + np.append(
            np.arange(len(unique_winners)),
            np.full(len(unique_winners), len(unique_winners)),
        )
        return fit_ranker(
            features,
            np.concatenate([winners, unique_winners, unique_winners]),
            np.concatenate([losers, synthetic_losers]),
        )


class Quantiles(NamedTuple):
    """Ascending strength thresholds (`marks`) and the fraction of documents below each (`shares`)."""

    marks: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, strengths_df: DataFrame) -> "Quantiles":
        histogram = sorted(
            strengths_df.groupBy(F.floor(F.col("strength") / BIN_WIDTH))
            .count()
            .collect()
        )
        bins, counts = np.array(histogram or [(0, 1)]).T
        edges = np.concatenate(
            [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
        )
        return cls(
            edges * BIN_WIDTH, np.concatenate([[0], counts.cumsum()]) / counts.sum()
        )

    def mark_at(self, share: float) -> float:
        """Return the threshold whose rejection rate is closest to `share`. Tied strengths are never split."""
        return float(self.marks[np.abs(self.shares - share).argmin()])

    def best_share(self, strengths: np.ndarray, is_good: np.ndarray) -> float:
        """Return the rejection rate whose threshold misclassifies the fewest examples, or 0 if there are none.

        Ties go to the threshold closest to the midpoint of the tied range.
        """
        if not len(strengths):
            return 0.0
        good_strengths = np.sort(strengths[is_good])
        bad_strengths = np.sort(strengths[~is_good])
        errors = (
            np.searchsorted(good_strengths, self.marks)
            + len(bad_strengths)
            - np.searchsorted(bad_strengths, self.marks)
        )
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = self.marks[best_indices[[0, -1]]].mean()
        return float(
            self.shares[
                best_indices[np.abs(self.marks[best_indices] - midpoint).argmin()]
            ]
        )


def fit_ranker(features: np.ndarray, winners: np.ndarray, losers: np.ndarray) -> Ranker:
    """Minimise the pairwise logistic loss using Newton's method.

    Pairwise feature differences are never materialised: a pair's margin is the difference of two strengths.
    """
    weights = np.zeros(features.shape[1])
    if not len(winners):
        return Ranker(weights)
    feature_std = np.maximum(features.std(axis=0), MIN_FEATURE_STD)

    def compute_margins(direction: np.ndarray) -> np.ndarray:
        strengths = features @ (direction / feature_std).astype(features.dtype)
        return strengths[winners] - strengths[losers]

    def weighted_mean_difference(pair_weights: np.ndarray) -> np.ndarray:
        row_weights = np.bincount(winners, pair_weights, len(features)) - np.bincount(
            losers, pair_weights, len(features)
        )
        return (
            row_weights.astype(features.dtype) @ features / feature_std / len(winners)
        )

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return L2_PENALTY * direction + weighted_mean_difference(
            variances * compute_margins(direction)
        )

    for _ in range(NEWTON_STEPS):
        misrank_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        gradient = L2_PENALTY * weights - weighted_mean_difference(misrank_probs)
        if np.linalg.norm(gradient) < L2_PENALTY / 1000:
            break
        step = _conjugate_gradient(
            partial(hessian_vector_product, misrank_probs * (1 - misrank_probs)),
            gradient,
        )
        weights -= step / max(1.0, np.linalg.norm(step))
    return Ranker(weights / feature_std)


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradients, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > rhs @ rhs / 100:
        product = matvec(direction)
        prev_residual_sq = residual @ residual
        step_size = prev_residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / prev_residual_sq * direction
    return solution


def fit_ranker_from_preferences(
    docs: DataFrame, preferences: DataFrame, *, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Fit on at most `max_pairs` rows of `(winner_id, loser_id)`, dropping those that reference an unknown document."""
    id_cols = ("winner_id", "loser_id")
    sample_df = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    referenced_ids_df = F.broadcast(
        sample_df.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    )
    examples = Examples.of(docs.join(referenced_ids_df, "doc_id", "left_semi"))
    pairs = np.reshape(sample_df.collect(), (-1, 2))
    return examples.ranker(
        *examples.ids.searchsorted(pairs[np.isin(pairs, examples.ids).all(axis=1)]).T
    )


def score_documents(docs: DataFrame, ranker: Ranker, fail_share: float) -> DataFrame:
    """Return `(doc_id, score, predicted, strength)`, calibrated so the lowest `fail_share` of rows score below 0.5.

    Only the text is used for scoring, and a null text is treated as empty. Every row is scored,
    including duplicates, and identical texts get the same score. Empty input returns an empty DataFrame.
    """
    strengths_df = _compute_strengths(docs, ranker)
    return _calibrate_scores(
        strengths_df, Quantiles.of(strengths_df).mark_at(fail_share)
    )


def classify_by_labels(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score like `score_documents`, deriving the preferences and rejection rate from `labels(doc_id, quality)`.

    At most `max_examples` labels are used, and a document with conflicting labels counts as bad. Unless
    both classes are present, all documents tie: they fail if the examples are bad, and pass otherwise.
    """
    valid_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_df = materialise(
        sample_labelled_documents(
            docs.select("doc_id", "text"), valid_labels_df, max_examples
        )
    )
    examples = Examples.of(sample_df)
    quality_by_id = dict(sample_df.select("doc_id", "quality").distinct().collect())
    is_good = np.array([quality_by_id[doc_id] == 1 for doc_id in examples.ids], bool)
    ranker = examples.ranker(
        *_build_preference_pairs(np.flatnonzero(is_good), np.flatnonzero(~is_good))
    )
    strengths_df = _compute_strengths(docs, ranker)
    quantiles = Quantiles.of(strengths_df)
    return _calibrate_scores(
        strengths_df,
        quantiles.mark_at(
            quantiles.best_share(examples.features @ ranker.weights, is_good)
        ),
    )


def _build_preference_pairs(
    good_indices: np.ndarray, bad_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear number of (good, bad) pairs that together cover every example."""
    if not len(good_indices) or not len(bad_indices):
        return good_indices[:0], bad_indices[:0]
    pair_ids = np.arange(PAIRS_PER_EXAMPLE * max(len(good_indices), len(bad_indices)))
    return (
        good_indices[pair_ids % len(good_indices)],
        bad_indices[np.random.default_rng(0).permutation(pair_ids) % len(bad_indices)],
    )


def _add_text_statistics(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        feature_vector(text_or_empty()).alias("statistics"),
    )


def _build_feature_matrix(
    batch: pa.RecordBatch, transform_text: Callable[[bytes], bytes] = bytes
) -> np.ndarray:
    """Concatenate text statistics and content features. The statistics are square-rooted to spread out small ratios."""
    statistics = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
    texts = [
        transform_text(text) for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    return np.hstack([np.sqrt(statistics), extract_content_features(texts)]).astype(
        np.float32
    )


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        feature_pairs = np.hstack(
            [_build_feature_matrix(batch), _build_feature_matrix(batch, scrambled)]
        ).astype(np.float16)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "features": pa.array([row.tobytes() for row in feature_pairs]),
            }
        )


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            strengths = (_build_feature_matrix(batch) * ranker.weights).sum(axis=1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strengths})

    inputs_df = _add_text_statistics(docs)
    return materialise(
        inputs_df.mapInArrow(
            score_batches, inputs_df.select("doc_id").schema.add("strength", "double")
        )
    )


def _calibrate_scores(strengths_df: DataFrame, threshold: float) -> DataFrame:
    """Convert each strength to the probability of being preferred to a document exactly at `threshold`."""
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    return strengths_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "strength",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's quality score, holding out the labels of a third of them for evaluation."""
    is_held_out = in_fold(1, 3)
    scored_df = classify_by_labels(
        read_texts(spark, folder),
        read_table(spark, folder, "labels").where(~is_held_out),
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )
