"""Market basket analysis: product co-occurrence within orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.cooccurrence import top_cooccurring_items
from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize
from stockwright.registry import job
from stockwright.sources.tables import Source, Tables, open_tables


def find_co_purchased_products(tables: Tables, top: int, min_shared: int) -> DataFrame:
    """Return each product's `top` co-purchased products among those sharing at least `min_shared` orders with it."""
    lines = tables["order_details"].join(
        tables.keyed("products"), "product_id", "left_semi"
    )
    basket_items = materialize(
        lookup_join(lines, tables.keyed("customer_orders"), "order_id", "left_semi")
        .select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )
    return (
        top_cooccurring_items(basket_items, top, min_shared)
        .join(basket_items.groupBy("item").count(), "item")
        .select(
            F.col("item").alias("product_id"),
            F.col("rank").alias("companion_rank"),
            F.col("companion").alias("companion_id"),
            F.col("shared").alias("shared_orders"),
            (F.col("shared") / F.col("count")).alias("confidence"),
        )
    )


@job
def products_bought_together(
    spark: SparkSession, source: Source, *, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the products most frequently ordered with each product, breaking ties by lowest id.

    `confidence` is the fraction of the product's orders that also contain the co-purchased product.
    Counts are exact and include orders of every size.
    """
    return find_co_purchased_products(open_tables(spark, source), top, min_shared)
