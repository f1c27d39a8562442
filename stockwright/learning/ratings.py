"""Predicts how a customer will rate a product.

A rating is modelled as the global mean plus a product effect (item bias) plus a customer effect
(user bias). The two are fitted by alternating ridge regression, which shrinks effects with few reviews
toward zero (Koren, "Factor in the Neighbors", 2010).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# Regularisation strength, equivalent to adding this many reviews with zero residual to each effect.
_SHRINKAGE = 2.5
_FITTING_ORDER = ("product_id", "customer_id", "product_id")


def predict_ratings(training_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add `predicted_rating` to `(product_id, customer_id)` rows. Ids unseen in training get a zero effect."""
    min_rating, max_rating = policy.RATING_RANGE
    global_mean = (
        training_df.agg(F.avg("rating")).first()[0] or (min_rating + max_rating) / 2
    )
    effects: dict[str, DataFrame] = {}
    for key in _FITTING_ORDER:
        joined_df, total_effect = _join_effects(
            training_df, {other: effects[other] for other in effects if other != key}
        )
        effect = F.sum(F.col("rating") - global_mean - total_effect) / (
            F.count("*") + _SHRINKAGE
        )
        effects[key] = materialize(
            joined_df.groupBy(key).agg(effect.alias(f"{key}_effect"))
        )

    joined_df, total_effect = _join_effects(target_df, effects)
    prediction = F.least(
        F.greatest(global_mean + total_effect, F.lit(min_rating)), F.lit(max_rating)
    )
    return joined_df.select(*target_df.columns, prediction.alias("predicted_rating"))


def _join_effects(
    df: DataFrame, effects: dict[str, DataFrame]
) -> tuple[DataFrame, Column]:
    """Left join the effects onto `df` and return the result with an expression for their sum."""
    total_effect = F.lit(0.0)
    for key, effect_df in effects.items():
        df = lookup_join(df, effect_df, key, "left")
        total_effect += F.coalesce(f"{key}_effect", F.lit(0.0))
    return df, total_effect


@job
def predict_review_ratings(
    spark: SparkSession, source: Source, *, hold_out_every: int = 5
) -> DataFrame:
    """Return predicted and actual ratings for held-out reviews, training on all other reviews.

    A review is held out if its id is divisible by `hold_out_every`.
    """
    reviews = open_tables(spark, source).keyed(
        "reviews", "product_id", "customer_id", "rating"
    )
    is_held_out = F.col("review_id") % hold_out_every == 0
    return predict_ratings(reviews.where(~is_held_out), reviews.where(is_held_out))
