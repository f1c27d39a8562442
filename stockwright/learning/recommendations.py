"""Recommends products that a customer has not purchased yet.

A product's score is proportional to P(category | customer) * P(product | category). The first term is
estimated from the customer's own purchases, smoothed toward the global distribution. Products within
a category are therefore ordered by popularity, so the exact top N is found by scanning each popularity
ranking only N positions beyond the customer's purchase count in it. The cost is linear in the number
of purchases, and no customer is scored against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.sales import get_lines_with_order_date
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.plans.ordered import running_total, top_per_group
from stockwright.plans.threads import run_concurrently
from stockwright.registry import job
from stockwright.sources.tables import Source, Tables, open_tables

# Orders on or after this date are held out to evaluate the recommendations.
TRAINING_CUTOFF = date(2025, 10, 1)
# Weight of the global prior, expressed as an equivalent number of the customer's own purchases.
SMOOTHING = 8
# A customer's candidate positions in a ranking are generated in chunks of at most this size.
RUN_LENGTH = 1000

_OVERALL_RANKING = "overall"
_RANK_KEY = ["ranking", "place"]


@job
def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: date = TRAINING_CUTOFF,
    top: int = 10
) -> DataFrame:
    """Return the `top` recommended products for each customer with a purchase before `learn_before`."""
    tables = open_tables(spark, source)
    purchases = materialize(_get_distinct_purchases(tables, learn_before))
    prior_weight = SMOOTHING / max(purchases.count(), 1)
    rankings, affinities = run_concurrently(
        spark,
        lambda: materialize(_rank_products(tables, purchases)),
        lambda: materialize(_compute_customer_affinities(purchases, prior_weight)),
    )
    # Exclude purchased products: union them in with a null score, then drop every pair that has one.
    pair_key = ["customer_id", "product_id"]
    unpurchased_candidates = (
        _generate_candidates(affinities, rankings, top)
        .unionByName(purchases.select(pair_key), allowMissingColumns=True)
        .groupBy(pair_key)
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("vetoed"),
        )
        .where(~F.col("vetoed"))
    )
    recommendations = top_per_group(
        unpurchased_candidates,
        ["customer_id"],
        [F.desc("score"), "product_id"],
        top,
        "suggestion_rank",
    )
    return recommendations.select("customer_id", "suggestion_rank", "product_id")


def _get_distinct_purchases(tables: Tables, cutoff: date) -> DataFrame:
    """Return distinct `(customer_id, product_id, category_id)` before `cutoff`, for known customers and products."""
    pairs = (
        get_lines_with_order_date(tables)
        .where(F.col("order_date") < cutoff)
        .select("customer_id", "product_id")
        .distinct()
    )
    return pairs.join(tables.keyed("customers"), "customer_id").join(
        tables.keyed("products", "category_id"), "product_id"
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    """Explode each row into two: one for its category's `ranking` and one for the overall ranking."""
    return df.withColumn(
        "ranking",
        F.explode(
            F.array(F.col("category_id").cast("string"), F.lit(_OVERALL_RANKING))
        ),
    )


def _rank_products(tables: Tables, purchases: DataFrame) -> DataFrame:
    """Rank all products by number of `buyers`, unsold ones last. `place` is the position in each ranking."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = (
        tables.keyed("products", "category_id")
        .join(buyer_counts, "product_id", "left")
        .fillna({"buyers": 0})
    )
    ranking_entries = _explode_rankings(products).withColumns(
        {
            "order": F.struct((-F.col("buyers")).alias("fewer_buyers"), "product_id"),
            "one": F.lit(1),
        }
    )
    return running_total(ranking_entries, ["ranking"], "order", "one", "place").select(
        *_RANK_KEY, "product_id", "buyers"
    )


def _compute_customer_affinities(
    purchases: DataFrame, prior_weight: float
) -> DataFrame:
    """Compute the purchase count (`owned`) and per-buyer score weight (`taste`) for each customer and ranking."""
    customer_counts = (
        _explode_rankings(purchases)
        .groupBy("customer_id", "ranking")
        .agg(F.count("*").alias("owned"))
    )
    category_counts = purchases.groupBy(
        F.col("category_id").cast("string").alias("ranking")
    ).count()
    affinity = F.coalesce(F.col("owned") / F.col("count"), F.lit(0.0)) + prior_weight
    return lookup_join(customer_counts, category_counts, "ranking", "left").select(
        *customer_counts.columns, affinity.alias("taste")
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return `(customer_id, product_id, score)` for every product that could be among a customer's `top`.

    The first `owned + top` positions of a ranking contain at least `top` unpurchased products. Later
    positions can therefore be pruned, as can anything scoring below that cutoff position in any ranking.
    """
    score = F.col("buyers") * F.col("taste")
    cutoff_rank = F.col("owned") + top
    cutoff_products = lookup_join(
        affinities.withColumn("place", cutoff_rank), rankings, _RANK_KEY
    )
    score_thresholds = cutoff_products.groupBy("customer_id").agg(
        F.max(score).alias("floor")
    )
    candidate_ranks = (
        lookup_join(affinities, score_thresholds, "customer_id", "left")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), cutoff_rank, F.lit(RUN_LENGTH)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + RUN_LENGTH - 1, cutoff_rank)
                )
            ),
        )
    )
    return (
        lookup_join(candidate_ranks, rankings, _RANK_KEY)
        .where(score >= F.coalesce("floor", F.lit(0.0)))
        .select("customer_id", "product_id", score.alias("score"))
    )
