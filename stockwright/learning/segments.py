"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.periods import days_since
from stockwright.operators.customers import aggregate_customer_activity
from stockwright.plans.lineage import checkpoint
from stockwright.plans.threads import map_concurrently
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# Training converges when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


@job
def segment_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = policy.AS_OF,
    segments: int = 5
) -> DataFrame:
    """Cluster customers with at least one order into mailing segments using k-means.

    Order count and spending are log-transformed, and all three features are standardised.
    Segments are numbered from 0 in ascending order of spending.
    """
    tables = open_tables(spark, source)
    customers = checkpoint(
        aggregate_customer_activity(tables)
        .join(tables.keyed("customers"), "customer_id")
        .select(
            "customer_id",
            days_since(as_of, "last_order_date").alias("recency_days"),
            "order_count",
            "total_spent",
        )
        .sortWithinPartitions("customer_id")
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(_standardised_rfm_features(customers))
    )

    def fit_kmeans(seed: int):
        return KMeans(
            k=segments, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        ).fit(features_df)

    best_model = min(
        map_concurrently(spark, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *customers.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )


def _standardised_rfm_features(customers: DataFrame) -> Column:
    """Return the RFM features scaled to zero mean and unit variance. Constant features become 0."""
    features = [
        F.col("recency_days"),
        F.log1p("order_count"),
        F.log1p(F.greatest("total_spent", F.lit(0.0))),
    ]
    stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return F.array(
        *(
            (x - mean) / stddev if stddev else F.lit(0.0)
            for x, (mean, stddev) in zip(features, stats)
        )
    )
