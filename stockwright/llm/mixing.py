"""Resamples a corpus to match target token shares per domain, without hard domain labels.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the
domains. A document sampled `rate` times adds `rate * tokens * posterior` to each domain's expected
tokens. Projected gradient descent with Nesterov momentum finds the non-negative rates whose totals
are closest to the targets; each step is one aggregation that returns one value per domain.

A rate update depends only on the document's *profile*, its rounded posteriors. Gradient descent
therefore runs on token counts aggregated by profile, and the documents are read twice regardless of
the number of steps: once to build the aggregates, and once to apply all the steps.

Tokens here are whitespace-separated words.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    MAX_EXAMPLES,
    ROW_KEY,
    select_keyed_texts,
    sample_labelled_documents,
    pack_documents,
    read_table,
    materialise,
)
from stockwright.llm.expressions import indices, let
from stockwright.llm.text import words
from stockwright.plans.joins import lookup_join

# The classifier has one weight per word bucket and domain. These two limits keep it small enough to broadcast.
WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 256

# Words are not independent, so cap the effective word count. This keeps posteriors soft for mixed-domain texts.
EVIDENCE_WORDS = 20

MAX_RATE = 4.0
# Rounding only determines which documents share a rate. Expected tokens use the exact posteriors.
PROFILE_DECIMAL_PLACES = 3
_CHECKPOINT_INTERVAL = 16


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `weights` maps each word `bucket` to an array of log-likelihoods, one per domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domain_classifier(labelled_df: DataFrame) -> DomainClassifier:
    """Fit on the `(text, domain)` rows with a non-null domain. If there are none, use one domain, "unlabelled"."""
    examples_df = labelled_df.select("text", F.col("domain").cast("string")).dropna(
        subset="domain"
    )
    domain_sizes = dict(
        sorted(examples_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect())
    ) or {"unlabelled": 1}
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"The labelled table names more than {MAX_DOMAINS} domains.")
    counts_df = materialise(
        examples_df.select("domain", F.explode(words(F.col("text"))).alias("word"))
        .groupBy(_word_bucket())
        .agg(
            F.array(
                *(F.count_if(F.col("domain") == domain) + 1 for domain in domain_sizes)
            ).alias("counts")
        )
    )
    totals = counts_df.agg(
        *(
            F.coalesce(F.sum(F.col("counts")[i]), F.lit(1))
            for i in range(len(domain_sizes))
        )
    ).first()
    log_likelihoods = F.array(
        *(F.log(F.col("counts")[i] / total) for i, total in enumerate(totals))
    )
    log_priors = [
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    ]
    return DomainClassifier(
        list(domain_sizes),
        log_priors,
        counts_df.select("bucket", log_likelihoods.alias("weights")),
    )


def _word_bucket() -> Column:
    return F.when(
        F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))
    ).alias("bucket")


def predict_domain_memberships(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return `(row_key, doc_id, n_rows, n_tokens, posteriors)` per document.

    `n_rows` is the document's row count, including duplicates. A null or blank text has no tokens,
    and its posteriors equal the priors.
    """
    tokens_df = select_keyed_texts(docs).select(
        ROW_KEY, "doc_id", F.posexplode_outer(words(F.col("text"))).alias("at", "word")
    )
    mean_log_likelihoods = (
        F.coalesce(F.avg(F.col("weights")[i]), F.lit(0.0))
        for i in range(len(classifier.domains))
    )
    n_rows = F.count_if(F.coalesce("at", F.lit(0)) == 0)
    n_tokens = (F.count("at") / n_rows).cast("long")
    doc_stats_df = (
        tokens_df.select(ROW_KEY, "doc_id", "at", _word_bucket())
        .join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy(ROW_KEY, "doc_id")
        .agg(
            n_rows.alias("n_rows"),
            n_tokens.alias("n_tokens"),
            F.array(*mean_log_likelihoods).alias("means"),
        )
    )
    capped_length = F.least("n_tokens", F.lit(EVIDENCE_WORDS))
    log_odds = F.zip_with(
        "means",
        F.lit(classifier.log_priors),
        lambda mean, log_prior: capped_length * mean + log_prior,
    )
    return doc_stats_df.select(
        ROW_KEY,
        "doc_id",
        "n_rows",
        "n_tokens",
        let(log_odds, _softmax).alias("posteriors"),
    )


def _softmax(log_odds: Column) -> Column:
    def normalise(odds: Column) -> Column:
        return let(
            _array_sum(odds), lambda total: F.transform(odds, lambda x: x / total)
        )

    return let(
        let(
            F.array_max(log_odds),
            lambda max_value: F.transform(log_odds, lambda x: F.exp(x - max_value)),
        ),
        normalise,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


class DomainTokenBudget(NamedTuple):
    """Token counts for one domain.

    `available` is the count in the corpus, `due` the allocation by weight, `target` that allocation
    adjusted for the rate cap, and `expected` the count under the fitted rates.
    """

    domain: str
    available: float
    due: float
    target: float
    expected: float


class Mixture(NamedTuple):
    """Domain memberships with `rate` and `copies` columns, and the resulting token totals per domain.

    `copies` is a deterministic sample with mean `rate`.
    """

    rated: DataFrame
    totals: list[DomainTokenBudget]


def fit_mixture(
    members: DataFrame,
    domains: list[str],
    targets: Mapping[str, float] | None = None,
    *,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    fill_up: bool = True,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates between 0 and `max_rate` for the output of `predict_domain_memberships`.

    `total_tokens` (default: the corpus size) is allocated by the relative weights in `targets`; an
    omitted domain gets no tokens. By default each domain is weighted by the square root of its token
    count, which upsamples small domains. A domain with too few tokens for its allocation is capped
    by `max_rate`, and the shortfall is redistributed to the others unless `fill_up` is false. Totals
    that are infeasible because domains overlap are approximated by least squares. Gradient descent
    stops when no total changes by more than the relative `tolerance`, or with a warning after
    `max_steps`. Empty input returns an empty DataFrame and totals of 0.
    """
    members = materialise(members)
    profile = F.transform(
        "posteriors", lambda posterior: F.round(posterior, PROFILE_DECIMAL_PLACES)
    )
    token_sums = (
        F.sum(F.col("n_rows") * F.col("n_tokens") * F.col("posteriors")[i])
        for i in range(len(domains))
    )
    initial_state = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("last_rate"))
    profile_tokens_df = members.groupBy(profile.alias("profile")).agg(
        F.array(*token_sums).alias("tokens")
    )
    profiles_df = materialise(profile_tokens_df.withColumn("state", initial_state))

    available = _expected_tokens(profiles_df, len(domains))
    allocated = _normalise_domain_weights(available, domains, targets) * (
        available.sum() if total_tokens is None else total_tokens
    )
    target_tokens = (
        _water_fill(allocated, max_rate * available)
        if fill_up
        else np.minimum(allocated, max_rate * available)
    )
    steps, expected = _run_gradient_descent(
        profiles_df, available, target_tokens, max_rate, tolerance, max_steps
    )
    rate = let(
        profile,
        lambda rounded: _apply_gradient_steps(steps, initial_state, rounded, max_rate)[
            "rate"
        ],
    )
    uniform_sample = F.pmod(F.xxhash64(ROW_KEY, F.lit("mixing")), F.lit(1 << 32)) / (
        1 << 32
    )
    rates_df = members.withColumn("rate", rate).withColumn(
        "copies", F.floor(F.col("rate") + uniform_sample)
    )
    return Mixture(
        rates_df,
        list(
            map(
                DomainTokenBudget,
                domains,
                *np.array([available, allocated, target_tokens, expected]).tolist(),
            )
        ),
    )


def _run_gradient_descent(
    profiles_df: DataFrame,
    available: np.ndarray,
    target_tokens: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[list[Column], np.ndarray]:
    """Return the `(momentum, shortfalls)` steps from `available` towards `target_tokens`, and the final totals."""
    # With errors weighted by 1 / available and rates by their token counts, a step size of 1 is stable.
    scale = np.divide(1, available, out=np.zeros(len(available)), where=available >= 1)
    steps = []
    last_checkpoint = 0
    updated_df = profiles_df
    previous = available
    expected = available
    for iteration in range(max_steps):
        if iteration - last_checkpoint == _CHECKPOINT_INTERVAL:
            profiles_df = materialise(updated_df)
            last_checkpoint = iteration
        momentum = max(iteration - 1, 0) / (iteration + 2)
        shortfalls = (
            target_tokens - expected - momentum * (expected - previous)
        ) * scale
        steps.append(
            F.struct(
                F.lit(momentum).alias("momentum"),
                F.lit(shortfalls.round(9)).alias("shortfalls"),
            )
        )
        updated_df = profiles_df.withColumn(
            "state",
            _apply_gradient_steps(
                steps[last_checkpoint:], F.col("state"), F.col("profile"), max_rate
            ),
        )
        previous = expected
        expected = _expected_tokens(updated_df, len(available))
        if np.allclose(expected, previous, rtol=tolerance, atol=1):
            break
    else:
        warnings.warn(
            f"The mixing rates were still moving after {max_steps} steps.", stacklevel=3
        )
    return steps, expected


def _expected_tokens(profiles_df: DataFrame, n_domains: int) -> np.ndarray:
    totals = profiles_df.agg(
        *(F.sum(F.col("state.rate") * F.col("tokens")[i]) for i in range(n_domains))
    ).first()
    return np.array([total or 0.0 for total in totals])


def _normalise_domain_weights(
    available: np.ndarray, domains: list[str], targets: Mapping[str, float] | None
) -> np.ndarray:
    if targets is None:
        weights = np.sqrt(available)
    elif (
        targets.keys() - set(domains)
        or min(targets.values(), default=0) < 0
        or not any(targets.values())
    ):
        raise ValueError(
            f"Targets have to be non-negative weights, not all zero, for some of {domains}."
        )
    else:
        weights = np.array([targets.get(domain, 0.0) for domain in domains])
    return weights / (weights.sum() or 1)


def _water_fill(allocated: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Cap each domain's allocation and redistribute the excess proportionally among the uncapped domains."""
    target_tokens = allocated
    is_capped = np.zeros(len(allocated), bool)
    while (target_tokens > caps).any():
        is_capped |= target_tokens > caps
        scale = (allocated.sum() - caps[is_capped].sum()) / (
            allocated[~is_capped].sum() or 1
        )
        target_tokens = np.where(is_capped, caps, allocated * scale)
    return target_tokens


def _apply_gradient_steps(
    steps: list[Column], initial_state: Column, profile: Column, max_rate: float
) -> Column:
    """Return a profile's `(rate, last_rate)` after applying `steps`, clipping to `[0, max_rate]` after each one."""

    def apply_step(state: Column, step: Column) -> Column:
        update = _array_sum(
            F.zip_with(
                profile,
                step["shortfalls"],
                lambda posterior, shortfall: posterior * shortfall,
            )
        )
        new_rate = (
            state["rate"]
            + step["momentum"] * (state["rate"] - state["last_rate"])
            + update
        )
        clipped_rate = F.least(F.greatest(new_rate, F.lit(0.0)), F.lit(float(max_rate)))
        return F.struct(clipped_rate.alias("rate"), state["rate"].alias("last_rate"))

    return (
        F.aggregate(F.array(*steps), initial_state, apply_step)
        if steps
        else initial_state
    )


def resample(docs: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, by the `copies` count from `fit_mixture`."""
    sampled_df = lookup_join(
        pack_documents(docs),
        rates_df.where(F.col("copies") > 0).select(ROW_KEY, "copies"),
        ROW_KEY,
    )
    return sampled_df.select("doc", F.explode(indices(F.col("copies")))).select("doc.*")


def compute_language_rates(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES, **options
) -> DataFrame:
    """Run `fit_mixture` with languages as domains, and add the `totals` of each document's most likely language.

    Ties are broken by language name. The `lang` column is trusted only for documents present in
    `labels`, and at most `max_examples` of those are used.
    """
    labelled_df = sample_labelled_documents(
        docs.select("doc_id", "text", "lang"), labels.select("doc_id"), max_examples
    )
    classifier = fit_domain_classifier(labelled_df.withColumnRenamed("lang", "domain"))
    rates_df, totals = fit_mixture(
        predict_domain_memberships(docs, classifier), classifier.domains, **options
    )
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    budget_structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in budget._asdict().items())
        )
        for budget in totals
    )
    return rates_df.withColumn(
        "totals", F.element_at(F.array(*budget_structs), top_domain_index)
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document sampling rates that rebalance languages while preserving the corpus size."""
    rates_df = compute_language_rates(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    domain_token_cols = (
        F.col("totals")[name].alias(f"domain_{name}_tokens")
        for name in ("target", "expected")
    )
    posterior = F.array_max("posteriors").alias("posterior")
    return rates_df.select(
        "doc_id",
        "n_tokens",
        "totals.domain",
        posterior,
        "rate",
        "copies",
        *domain_token_cols,
    )
