"""All ten functions at once, for the products, customers, orders and days that a caller names."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.operators.costing import current_price, production_cost
from stockwright.operators.customers import customer_total_spent, days_since_last_order
from stockwright.operators.fulfilment import order_shippability
from stockwright.operators.inventory import stock_coverage_days
from stockwright.operators.orders import order_value
from stockwright.operators.production import daily_production_load, pending_production
from stockwright.operators.reviews import product_average_rating
from stockwright.plans.threads import run_concurrently
from stockwright.registry import Job, job
from stockwright.sources.keys import (
    CUSTOMERS,
    DAYS,
    ORDERS,
    PRODUCTS,
    Keys,
    Subject,
    select_keys,
)
from stockwright.sources.tables import Source, open_tables

_RESULT_SCHEMA = "function_name string, lookup_key string, answer double"
_PRODUCT_FUNCTIONS = (
    production_cost,
    current_price,
    product_average_rating,
    stock_coverage_days,
    pending_production,
)
_TIME_DEPENDENT_FUNCTIONS = (stock_coverage_days, days_since_last_order)
# By key, the tables that more than one function reads, with the columns that they use.
_SHARED_COLUMNS = {
    PRODUCTS.key: {
        "products": ["id", "labor_price", "margin", "current_stock"],
        "product_elements": ["product_id", "component_id", "quantity"],
    },
    CUSTOMERS.key: {
        "customers": ["id"],
        "customer_orders": ["id", "customer_id", "order_date"],
    },
    ORDERS.key: {
        "customer_orders": ["id"],
        "order_details": [
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount",
        ],
    },
    DAYS.key: {},
}


@job
def look_up(
    spark: SparkSession,
    source: Source,
    *,
    products: Keys | None = None,
    customers: Keys | None = None,
    orders: Keys | None = None,
    days: Keys | None = None,
    as_of: datetime = policy.AS_OF,
) -> DataFrame:
    """Every function of every given key, as `(function_name, lookup_key, answer)`; true is 1 and false 0.

    Unknown keys get answers too, and rows that refer to them count. An unknown product costs 0, and
    its coverage is null if it has sold. On a database made by `store_database`, a few keys read
    only their own months, buckets, files and row groups.
    """
    tables = open_tables(spark, source, with_months=True)

    def answers(subject: Subject, keys: Keys, *functions: Job) -> DataFrame:
        chosen = select_keys(
            spark, tables, subject, keys, **_SHARED_COLUMNS[subject.key]
        )

        def answer(function: Job) -> DataFrame:
            values = function(
                spark,
                tables,
                keys=chosen,
                **({"as_of": as_of} if function in _TIME_DEPENDENT_FUNCTIONS else {}),
            )
            return values.select(
                F.lit(function.__name__).alias("function_name"),
                F.col(subject.key).cast("string").alias("lookup_key"),
                F.col(values.columns[-1]).cast("double").alias("answer"),
            )

        return reduce(DataFrame.union, map(answer, functions))

    questions = [
        (PRODUCTS, products, *_PRODUCT_FUNCTIONS),
        (CUSTOMERS, customers, customer_total_spent, days_since_last_order),
        (ORDERS, orders, order_value, order_shippability),
        (DAYS, days, daily_production_load),
    ]
    asked = run_concurrently(
        spark,
        *(
            partial(answers, *question)
            for question in questions
            if question[1] is not None
        ),
    )
    return (
        reduce(DataFrame.union, asked)
        if asked
        else spark.createDataFrame([], _RESULT_SCHEMA)
    )
