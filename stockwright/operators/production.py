"""Workload, cost, material requirements and scheduling for open production orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.numbers import production_hours, or_zero
from stockwright.functions.periods import start_of_day
from stockwright.operators.costing import priced_products
from stockwright.operators.sales import join_category_name
from stockwright.plans.joins import lookup_join
from stockwright.plans.ordered import running_total
from stockwright.registry import job
from stockwright.sources.filters import job_with_filters
from stockwright.sources.keys import DAYS, PRODUCTS, job_per_key
from stockwright.sources.tables import Source, Tables, open_tables


def get_production_workload(tables: Tables, how: str = "inner") -> DataFrame:
    """Return production orders with their product name, hours per unit and `total_hours`."""
    products = tables.keyed("products", "product_name", "production_time_hours")
    return (
        tables.keyed("company_orders", "product_id", "quantity", "order_date")
        .join(products, "product_id", how)
        .withColumn("total_hours", production_hours(F.col("quantity")))
    )


def aggregate_daily_load(workload: DataFrame) -> DataFrame:
    """Sum the booked hours per `order_date` as `load_hours`."""
    return workload.groupBy("order_date").agg(
        F.coalesce(F.sum("total_hours"), F.lit(0)).alias("load_hours")
    )


def aggregate_pending_units(tables: Tables) -> DataFrame:
    """Compute `pending_quantity` for each product id that has production orders."""
    return (
        tables["company_orders"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("pending_quantity"))
    )


def _with_opening_backlog(daily_load: DataFrame, capacity: int) -> DataFrame:
    """Add `opening_backlog` (unfinished hours at the start of the day) and `next_booked_date` to each booked day.

    `surplus` is the cumulative load before a day minus the cumulative capacity. Unused capacity does not
    carry over, so the backlog is the surplus minus its running minimum. The windows are unpartitioned,
    but with one row per day their size is bounded by the date range, regardless of the number of orders.
    """
    date_window = Window.orderBy("order_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_capacity = F.unix_date("order_date").cast("bigint") * capacity
    surplus = (
        F.sum("load_hours").over(cumulative_window)
        - F.col("load_hours")
        - cumulative_capacity
    )
    return daily_load.withColumn("surplus", surplus).select(
        "order_date",
        "load_hours",
        (F.col("surplus") - F.min("surplus").over(cumulative_window)).alias(
            "opening_backlog"
        ),
        F.lead("order_date").over(date_window).alias("next_booked_date"),
    )


@job_per_key(DAYS, fallback=0)
def daily_production_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the production hours booked per day. All of an order's hours go to its order date, even above capacity."""
    return aggregate_daily_load(
        get_production_workload(open_tables(spark, source), "left")
    )


@job_per_key(PRODUCTS)
def pending_production(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of units in production for each product, or 0 if there are none."""
    tables = open_tables(spark, source)
    return (
        tables.keyed("products")
        .join(aggregate_pending_units(tables), "product_id", "left")
        .select("product_id", or_zero("pending_quantity"))
    )


@job_with_filters("company_orders", "products")
def production_plan(spark: SparkSession, source: Source) -> DataFrame:
    """List open production orders with their product name and quantity."""
    return get_production_workload(open_tables(spark, source)).select(
        "company_order_id", "product_name", "quantity"
    )


@job_with_filters("company_orders", "products")
def production_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hours and estimated completion time of each production order, oldest first.

    Each order is assumed to start at midnight and run continuously, independently of other orders.
    For a capacity-constrained schedule, see `capacity_schedule`.
    """
    duration = F.try_multiply(F.expr("INTERVAL 1 HOUR"), F.col("total_hours"))
    return (
        get_production_workload(open_tables(spark, source))
        .where(F.col("quantity") > 0)
        .orderBy("order_date", "company_order_id")
        .select(
            "order_date",
            "product_name",
            "quantity",
            F.col("production_time_hours").alias("unit_hours"),
            "total_hours",
            F.try_add(start_of_day(F.col("order_date")), duration).alias(
                "estimated_completion"
            ),
        )
    )


@job_with_filters(
    "company_orders",
    "products",
    "categories",
    through=["product_elements", "components"],
)
def production_cost_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate production order quantity and cost at current prices by month and category, newest month first."""
    tables = open_tables(spark, source)
    monthly_product_units = (
        tables["company_orders"]
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "product_id",
        )
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        join_category_name(
            monthly_product_units.join(priced_products(tables), "product_id"), tables
        )
        .groupBy("order_year", "order_month", "category_name")
        .agg(
            F.sum("units").alias("produced_quantity"),
            F.sum(F.col("units") * F.col("production_cost")).alias(
                "total_production_cost"
            ),
        )
        .orderBy(F.desc("order_year"), F.desc("order_month"), "category_name")
    )


@job
def component_requirements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity, supplier and purchase cost of each component needed for all open production orders."""
    tables = open_tables(spark, source)
    product_demand = (
        tables["company_orders"]
        .where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count("*").alias("orders"),
            F.min("order_date").alias("first_date"),
        )
        .join(tables.keyed("products"), "product_id")
    )
    # Aggregate first so that a component listed twice in a bill of materials does not double-count the product's orders.
    component_quantities = (
        tables["product_elements"]
        .groupBy("product_id", "component_id")
        .agg(F.sum("quantity").alias("per_unit"))
    )
    return (
        lookup_join(component_quantities, product_demand, "product_id")
        .groupBy("component_id")
        .agg(
            F.sum(F.col("units") * F.col("per_unit")).alias("units_needed"),
            F.sum("orders").alias("production_orders"),
            F.min("first_date").alias("first_needed"),
        )
        .join(
            tables["components"].withColumnRenamed("id", "component_id"), "component_id"
        )
        .select(
            "component_id",
            "supplier_id",
            "supplier_name",
            "component_name",
            "units_needed",
            (F.col("units_needed") * F.col("unit_price")).alias("purchase_cost"),
            "production_orders",
            "first_needed",
        )
    )


@job
def production_backlog(
    spark: SparkSession, source: Source, *, capacity: int = policy.DAILY_CAPACITY_HOURS
) -> DataFrame:
    """Return the booked hours for each calendar day and the backlog carried over to the next day."""
    booked_days = _with_opening_backlog(
        aggregate_daily_load(get_production_workload(open_tables(spark, source))),
        capacity,
    )
    days_until_next = F.coalesce(F.datediff("next_booked_date", "order_date"), F.lit(1))
    calendar_days = booked_days.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), days_until_next - 1))
    )

    booked_hours = F.when(F.col("days_later") == 0, F.col("load_hours")).otherwise(0)
    cumulative_capacity = (F.col("days_later").cast("bigint") + 1) * capacity
    return calendar_days.select(
        F.date_add("order_date", "days_later").alias("work_date"),
        booked_hours.alias("load_hours"),
        (booked_hours > capacity).alias("overbooked"),
        F.greatest(
            F.col("opening_backlog") + F.col("load_hours") - cumulative_capacity,
            F.lit(0),
        ).alias("backlog_hours"),
    )


@job
def capacity_schedule(
    spark: SparkSession, source: Source, *, capacity: int = policy.DAILY_CAPACITY_HOURS
) -> DataFrame:
    """Compute wait and completion times for production orders processed as a FIFO queue, ordered by date and id.

    An order waits for its day's opening backlog and for earlier orders from the same day.
    `days_to_finish` is 1 for an order completed on its order date.
    """
    workload = (
        get_production_workload(open_tables(spark, source))
        .where((F.col("quantity") > 0) & (F.col("production_time_hours") > 0))
        .select("company_order_id", "order_date", "total_hours")
    )
    queued_orders = running_total(
        workload, ["order_date"], "company_order_id", "total_hours", "booked_so_far"
    )
    hours_to_finish = F.col("opening_backlog") + F.col("booked_so_far")
    return lookup_join(
        queued_orders,
        _with_opening_backlog(aggregate_daily_load(workload), capacity),
        "order_date",
    ).select(
        "company_order_id",
        "order_date",
        "total_hours",
        (hours_to_finish - F.col("total_hours")).alias("wait_hours"),
        F.call_function("div", hours_to_finish + capacity - 1, F.lit(capacity)).alias(
            "days_to_finish"
        ),
    )
