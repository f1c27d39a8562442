"""Production costs and selling prices, derived from labor and the bill of materials."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.plans.joins import lookup_join
from stockwright.sources.filters import job_with_filters
from stockwright.sources.keys import PRODUCTS, job_per_key
from stockwright.sources.tables import Source, Tables, open_tables


def get_element_costs(tables: Tables) -> DataFrame:
    """Return each bill of materials row that has a matching component, with its cost per unit of product."""
    components = tables.keyed("components", "component_name", "unit_price")
    return (
        tables["product_elements"]
        .select("product_id", "component_id", "quantity")
        .join(components, "component_id")
        .withColumn("component_total_cost", F.col("quantity") * F.col("unit_price"))
    )


def priced_products(tables: Tables) -> DataFrame:
    """Return all products, keyed by `product_id`, with their `production_cost` and `current_price`.

    For a product without a bill of materials, `components_cost` is null and the cost is labor only.
    """
    components_cost = (
        get_element_costs(tables)
        .groupBy("product_id")
        .agg(F.sum("component_total_cost").alias("components_cost"))
    )
    products = tables["products"].withColumnRenamed("id", "product_id")
    return with_cost_and_price(products.join(components_cost, "product_id", "left"))


def with_cost_and_price(products: DataFrame) -> DataFrame:
    """Derive `production_cost` and `current_price` from `labor_price`, `components_cost` and `margin`."""
    cost = F.col("labor_price") + F.coalesce("components_cost", F.lit(0.0))
    return products.withColumns(
        {
            "production_cost": cost,
            "current_price": cost * F.coalesce("margin", F.lit(1.0)),
        }
    )


def snapshot_price() -> Column:
    """Return the price to store on a new order line: its `unit_price`, or `current_price` if `unit_price` is 0."""
    return F.coalesce(
        F.when(F.col("unit_price") == 0, F.col("current_price")), F.col("unit_price")
    )


def snapshot_line_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Set `unit_price` to the current price on new order lines priced at 0. Other prices are unchanged.

    `prices` must contain only `current_price` and the join keys that identify a product.
    """
    join_keys = [name for name in prices.columns if name != "current_price"]
    return (
        lookup_join(lines, prices, join_keys, "left")
        .withColumn("unit_price", snapshot_price())
        .select(lines.columns)
    )


@job_per_key(PRODUCTS, fallback=0)
def production_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's unit production cost: labor plus components at current prices."""
    return priced_products(open_tables(spark, source)).select(
        "product_id", "production_cost"
    )


@job_per_key(PRODUCTS, fallback=0)
def current_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's current selling price: its production cost multiplied by its margin."""
    return priced_products(open_tables(spark, source)).select(
        "product_id", "current_price"
    )


@job_with_filters("products", through=["product_elements", "components"])
def product_cost_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labor, component and total cost of each product that has a bill of materials."""
    return (
        priced_products(open_tables(spark, source))
        .where(F.col("components_cost").isNotNull())
        .select(
            "product_id",
            "product_name",
            F.col("labor_price").alias("labor_cost"),
            "components_cost",
            F.col("production_cost").alias("total_production_cost"),
        )
    )


@job_with_filters("products", "components", through=["product_elements"])
def bill_of_materials(spark: SparkSession, source: Source) -> DataFrame:
    """List each product's components with their quantities and costs."""
    tables = open_tables(spark, source)
    return (
        get_element_costs(tables)
        .join(tables.keyed("products", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            "component_name",
            "quantity",
            "unit_price",
            "component_total_cost",
        )
    )


@job_with_filters("components")
def supplier_price_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all components with their supplier and price, including those that no product uses."""
    return open_tables(spark, source)["components"].select(
        "supplier_name", "component_name", "unit_price"
    )
