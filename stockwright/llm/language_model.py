"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The model (Mnih and Teh, ICML 2012) predicts a vector from the previous few *units* and compares it with
each unit's output embedding. A unit is either one of the most frequent words or a class of other words
grouped by suffix; within a class, probability is split according to corpus counts. This keeps the
network small while giving every word of an unbounded vocabulary its own normalised probability.

A text is tokenised into words with ASCII letters lowercased, followed by one end token. Every training
text is used. Texts are hash-partitioned into *shards* of similar size, and shards are grouped into
*waves* that grow geometrically. All shards in a wave train from the same weights, and Spark averages
the results. The first waves, in which the weights change most, are therefore nearly serial, and the
model does not depend on how the input is split into files.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import in_fold, read_texts, materialise
from stockwright.llm.text import Words, text_or_empty, rebatch_by_text_size
from stockwright.llm.word_table import (
    MAX_COMMON_WORD_BYTES,
    MAX_COMMON_WORDS,
    aggregate_word_values,
)

# Unit ids for the end token, which also pads the context before a text's first word, and for out-of-vocabulary words.
END, UNKNOWN = 0, 1
_FIRST_WORD_ID = 2

# The examples in a minibatch share noise samples in groups of this size.
_GROUP_SIZE = 32
_CONTEXT_BATCH_SIZE = 1024
# Weights are quantised to multiples of this before averaging, so the result is independent of summation order.
_WEIGHT_STEP = 2.0**-24


class TrainingConfig(NamedTuple):
    """Hyperparameters for the network and its training."""

    own_words: int = 254
    endings: int = 256
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    minibatch: int = 2048
    learning_rate: float = 0.2
    epochs: int = 1
    shard_tokens: int = 500_000
    wave_growth: int = 3


class UnitEncoder(NamedTuple):
    """Maps words to unit ids."""

    own_words: list[str]
    endings: int

    @property
    def size(self) -> int:
        return _FIRST_WORD_ID + len(self.own_words) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        word_ids = (
            pc.index_in(words, value_set=pa.array(self.own_words, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        suffixes = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
        suffix_hashes = np.array(
            [
                int.from_bytes(suffix) * 40503 >> 8
                for suffix in suffixes.dictionary.to_pylist()
            ],
            np.int64,
        )
        class_ids = (
            len(self.own_words)
            + suffix_hashes[suffixes.indices.to_numpy()] % self.endings
        )
        return _FIRST_WORD_ID + np.where(word_ids >= 0, word_ids, class_ids)


class Network:
    """A log-bilinear network whose parameters are views into one flat weight array, which Spark averages."""

    def __init__(self, weights: np.ndarray, units: int, settings: TrainingConfig):
        self.weights = weights.astype(np.float32)
        dim = settings.dimensions
        input_weights, output_weights, context_weights = np.split(
            self.weights, [units * dim, units * (2 * dim + 1)]
        )
        self.inputs = input_weights.reshape(units, dim)
        # Each row is a unit's output embedding, followed by its bias relative to the noise distribution.
        self.outputs = output_weights.reshape(units, dim + 1)
        self.mixers = context_weights.reshape(settings.context * dim, dim)

    @classmethod
    def untrained(cls, units: int, settings: TrainingConfig) -> "Network":
        num_weights = (
            units * (2 * settings.dimensions + 1)
            + settings.context * settings.dimensions**2
        )
        return cls(
            np.random.default_rng(0).normal(0, 0.05, num_weights), units, settings
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a 1 appended for the bias."""
        context_vectors = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self.mixers)
        )
        return context_vectors, np.pad(
            context_vectors @ self.mixers, ((0, 0), (0, 1)), constant_values=1
        )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood, contrasting each target with its group's row of `noise`."""
        context_vectors, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), _GROUP_SIZE, -1)
        target_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs.take(noise, axis=0)
        log_odds_of_noise = np.float32(np.log(noise.shape[1]))
        target_error = _sigmoid(
            log_odds_of_noise - np.einsum("nd,nd->n", predicted, target_vectors)
        )[:, None]
        noise_error = _sigmoid(grouped @ noise_vectors.mT - log_odds_of_noise)
        grad_predicted = (
            target_error * target_vectors
            - (noise_error @ noise_vectors).reshape(target_vectors.shape)
        )[:, :-1]
        num_units = len(self.inputs)
        grad_inputs = _sum_by_unit(contexts, grad_predicted @ self.mixers.T, num_units)
        grad_outputs = _sum_by_unit(
            targets, target_error * predicted, num_units
        ) - _sum_by_unit(noise, noise_error.mT @ grouped, num_units)
        return np.concatenate(
            [grad_inputs, grad_outputs, (context_vectors.T @ grad_predicted).ravel()]
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, log_noise: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalising over all units once per distinct context."""
        context_keys, inverse = np.unique(
            np.ravel_multi_index(contexts.T, self._grid(contexts)), return_inverse=True
        )
        _, predicted = self._predict(
            np.column_stack(np.unravel_index(context_keys, self._grid(contexts)))
        )
        outputs = self.outputs.copy()
        outputs[:, -1] += log_noise
        log_normalisers = np.empty(len(context_keys))
        for start in range(0, len(context_keys), _CONTEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _CONTEXT_BATCH_SIZE)
            logits = outputs @ predicted[batch_slice].T
            max_logits = logits.max(axis=0)
            log_normalisers[batch_slice] = max_logits + np.log(
                np.exp(logits - max_logits, out=logits).sum(axis=0)
            )
        return (
            np.einsum(
                "nd,nd->n",
                predicted.take(inverse, axis=0),
                outputs.take(targets, axis=0),
            )
            - log_normalisers[inverse]
        )

    def _grid(self, contexts: np.ndarray) -> tuple[int, ...]:
        return (len(self.inputs),) * contexts.shape[1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_unit(units: np.ndarray, vectors: np.ndarray, num_units: int) -> np.ndarray:
    """Scatter-add one vector per entry of `units` into a flattened matrix with one row per unit."""
    dim = vectors.size // units.size
    return np.bincount(
        (units.reshape(-1, 1) * dim + np.arange(dim)).ravel(),
        vectors.ravel(),
        num_units * dim,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is the distributed table `(word, count, unit)`; the other fields have a fixed size."""

    counts: DataFrame
    network: Network
    context: int
    # The number of training texts (equal to the end token's count) and the total number of training tokens.
    texts: int
    tokens: int
    # Add-one smoothed count per unit: the sum of count + 1 over its distinct tokens.
    masses: np.ndarray


def train_language_model(
    docs: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the full `text` of every row. The resulting weights do not depend on input partitioning.

    Null text is treated as empty. Rows with the same id and text all contribute to the word counts, but
    are deduplicated for network training. An empty table gives a model that treats every token as unknown.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    ranked_words = counts.where(
        F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    ).orderBy(F.desc("count"), "word")
    units = UnitEncoder(
        [row.word for row in ranked_words.limit(settings.own_words).collect()],
        settings.endings,
    )

    token_counts, type_counts = np.zeros((2, units.size), np.int64)
    token_counts[END] = texts.count()
    type_counts[END], type_counts[UNKNOWN] = min(token_counts[END], 1), 1
    counts = materialise(
        counts.mapInArrow(
            partial(_add_unit_ids, units), "word string, count bigint, unit bigint"
        )
    )
    for unit, *totals in (
        counts.groupBy("unit").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[unit], type_counts[unit] = totals
    masses = token_counts + type_counts

    num_shards = max(math.ceil(token_counts.sum() / settings.shard_tokens), 1)
    network = _train_network(texts, num_shards, units, masses / masses.sum(), settings)
    return LanguageModel(
        counts,
        network,
        settings.context,
        int(token_counts[END]),
        int(token_counts.sum()),
        masses,
    )


def _train_network(
    texts: DataFrame,
    num_shards: int,
    units: UnitEncoder,
    noise_probs: np.ndarray,
    settings: TrainingConfig,
) -> Network:
    wave_starts = [0]
    while (start := wave_starts[-1] * settings.wave_growth + 1) < num_shards:
        wave_starts.append(start)
    hashed_df = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    encoded_df = hashed_df.mapInArrow(
        partial(_encode_texts, units), "draw bigint, units binary"
    )
    sharded_df = encoded_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
    wave = (
        F.size(
            F.filter(
                F.lit(wave_starts), lambda first_shard: first_shard <= F.col("shard")
            )
        )
        - 1
    )
    sharded_df = materialise(sharded_df.withColumn("wave", wave), "wave")

    network = Network.untrained(units.size, settings)

    def train(shard: pa.Table) -> pa.Table:
        return _train_on_shard(network.weights, noise_probs, settings, iteration, shard)

    for iteration in range(settings.epochs * len(wave_starts)):
        # Deduplicate before shuffling by shard, so repeated rows cannot cause skew.
        deduplicated_df = sharded_df.where(
            F.col("wave") == iteration % len(wave_starts)
        ).distinct()
        shard_weights_df = deduplicated_df.groupBy("shard").applyInArrow(
            train, "slot bigint, steps bigint, tokens bigint"
        )
        weighted_sum = F.sum(F.col("steps").cast("decimal(18,0)") * F.col("tokens"))
        for weight_index, weighted_steps, num_tokens in (
            shard_weights_df.groupBy("slot")
            .agg(weighted_sum, F.sum("tokens"))
            .collect()
        ):
            network.weights[weight_index] = (
                int(weighted_steps) / num_tokens * _WEIGHT_STEP
            )
    return network


def score_texts(
    docs: DataFrame, model: LanguageModel, *, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score)` for every row. Null text is scored as just the end token.

    `score` is the model's log10 probability of the whole text, with all unseen words mapped to one token.
    `base_score` is the log10 probability under a unigram baseline with add-one smoothing. Empty input
    gives an empty result.
    """
    score_fn = partial(
        _score_batch, model.network, model.context, model.texts, model.masses
    )
    output_schema = "n_tokens bigint, n_known bigint, base_score double, score double"
    lookup_df = model.counts.withColumn(
        "value", F.col("count") * len(model.masses) + F.col("unit")
    )
    return aggregate_word_values(
        docs,
        lookup_df,
        score_fn,
        output_schema,
        lowercase=True,
        common_words=common_words,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            Words.of(batch["text"], lowercase=True).flat.value_counts().flatten(),
            ["word", "count"],
        )


def _add_unit_ids(
    units: UnitEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("unit", pa.array(units.of(batch["word"])))


def _build_contexts(targets: np.ndarray, context_size: int) -> np.ndarray:
    """Return the unit ids preceding each token, nearest first. Contexts never cross text boundaries."""
    lags = [np.roll(targets, 1)]
    while len(lags) < context_size:
        lags.append(np.where(lags[0] == END, END, np.roll(lags[-1], 1)))
    return np.column_stack(lags)


def _encode_texts(
    units: UnitEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as the unit ids of its tokens, packed using the smallest integer type that fits."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"], lowercase=True)
        unit_ids = np.insert(units.of(words.flat), words.offsets[1:], END).astype(
            np.min_scalar_type(units.size)
        )
        ids_by_text = np.split(unit_ids, words.offsets[1:-1] + np.arange(1, len(batch)))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "units": pa.array([ids.tobytes() for ids in ids_by_text]),
            }
        )


def _train_on_shard(
    weights: np.ndarray,
    noise_probs: np.ndarray,
    settings: TrainingConfig,
    iteration: int,
    texts: pa.Table,
) -> pa.Table:
    """Run one AdaGrad pass over a shard. The example order and seed are deterministic, so a retry gives the same result."""
    num_units = len(noise_probs)
    network = Network(weights, num_units, settings)
    rng = np.random.default_rng([iteration, texts["shard"][0].as_py()])
    packed_ids = b"".join(
        texts.sort_by([("draw", "ascending"), ("units", "ascending")])[
            "units"
        ].to_pylist()
    )
    targets = np.frombuffer(packed_ids, np.min_scalar_type(num_units)).astype(np.int64)
    contexts = _build_contexts(targets, settings.context)
    learning_rate = settings.learning_rate / (1 + iteration) ** 0.5
    squared_grad_sum = np.full_like(weights, _GROUP_SIZE)
    for group_starts in batched(
        rng.permutation(np.arange(0, len(targets), _GROUP_SIZE)),
        max(settings.minibatch // _GROUP_SIZE, 1),
    ):
        batch_indices = np.add.outer(
            group_starts, np.arange(_GROUP_SIZE)
        ).ravel() % len(targets)
        noise = rng.choice(
            num_units, (len(group_starts), settings.noise_samples), p=noise_probs
        )
        grad = network.gradient(
            contexts.take(batch_indices, axis=0), targets.take(batch_indices), noise
        ).astype(np.float32)
        squared_grad_sum += grad * grad
        network.weights += learning_rate * grad / np.sqrt(squared_grad_sum)
    weight_indices = np.arange(len(weights))
    quantised_weights = np.rint(network.weights / _WEIGHT_STEP).astype(np.int64)
    return pa.table(
        {
            "slot": weight_indices,
            "steps": quantised_weights,
            "tokens": np.full_like(weight_indices, len(targets)),
        }
    )


def _score_batch(
    network: Network, context: int, texts: int, masses: np.ndarray, words: pa.ListArray
) -> dict[str, np.ndarray]:
    """Score a batch of texts. `words` holds one list per text, with each word's count and unit id packed into one integer."""
    offsets = words.offsets.to_numpy()
    num_units = len(masses)
    packed_tokens = np.insert(
        words.values.fill_null(UNKNOWN).to_numpy(), offsets[1:], texts * num_units + END
    )
    counts, targets = np.divmod(packed_tokens, num_units)
    contexts = _build_contexts(targets, context)
    targets = np.where(counts > 0, targets, UNKNOWN)
    log_masses = np.log(masses, out=np.full(len(masses), -1e4), where=masses > 0)
    unit_log_probs = network.log_probabilities(
        contexts, targets, log_masses - np.log(masses.sum())
    )
    log_smoothed_counts = np.log10(counts + 1)
    token_metrics = {
        "n_tokens": np.ones_like(counts),
        "n_known": np.minimum(counts, 1),
        "base_score": log_smoothed_counts - np.log10(masses.sum()),
        "score": log_smoothed_counts
        + (unit_log_probs - log_masses[targets]) / np.log(10),
    }
    text_starts = offsets[:-1] + np.arange(len(words))
    return {
        name: np.add.reduceat(values, text_starts)
        for name, values in token_metrics.items()
    }


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds. The remaining fold is flagged `held_out`."""
    docs = read_texts(spark, folder)
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
