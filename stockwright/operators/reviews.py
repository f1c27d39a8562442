"""Customer reviews and the star ratings derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import star_rating
from stockwright.functions.text import customer_name
from stockwright.operators.sales import get_lines_with_order_date
from stockwright.registry import job
from stockwright.sources.filters import job_with_filters
from stockwright.sources.keys import PRODUCTS, job_per_key
from stockwright.sources.tables import Source, open_tables


def aggregate_ratings(reviews: DataFrame, *extra_aggregations: Column) -> DataFrame:
    """Compute `review_count` and `rating_sum` per product id. Also supports streaming DataFrames."""
    return reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        *extra_aggregations
    )


def average_rating() -> Column:
    """Compute the star rating from the output columns of `aggregate_ratings`. Those columns may be null."""
    return star_rating(F.col("rating_sum"), F.col("review_count")).alias(
        "average_rating"
    )


@job_per_key(PRODUCTS)
def product_average_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's mean rating across all reviews to two decimal places, or 0.00 if it has no reviews."""
    tables = open_tables(spark, source)
    return (
        tables.keyed("products")
        .join(aggregate_ratings(tables["reviews"]), "product_id", "left")
        .select("product_id", average_rating())
    )


@job_with_filters("customers", "products", through=["reviews"])
def product_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review with its product name and customer name."""
    tables = open_tables(spark, source)
    return (
        tables["reviews"]
        .join(tables.keyed("products", "product_name"), "product_id")
        .join(tables.keyed("customers", customer_name()), "customer_id")
        .select("product_name", "customer_name", "rating", "review")
    )


@job
def verified_review_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate product ratings, deduplicated to each customer's latest review and split by verified purchase."""
    tables = open_tables(spark, source)
    key_columns = ["product_id", "customer_id"]
    latest_ratings = (
        tables["reviews"]
        .groupBy(key_columns)
        .agg(F.max_by("rating", "id").alias("rating"), F.count("*").alias("sent"))
    )
    purchases = (
        get_lines_with_order_date(tables)
        .select(key_columns)
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    is_verified = F.col("bought").isNotNull()
    return (
        latest_ratings.join(purchases, key_columns, "left")
        .groupBy("product_id")
        .agg(
            F.count_if(is_verified).alias("verified_reviews"),
            F.avg(F.when(is_verified, F.col("rating"))).alias("verified_rating"),
            F.count_if(~is_verified).alias("other_reviews"),
            F.avg(F.when(~is_verified, F.col("rating"))).alias("other_rating"),
            F.sum(F.col("sent") - 1).alias("repeats_dropped"),
        )
        .join(tables.keyed("products"), "product_id")
    )
