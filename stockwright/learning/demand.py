"""Forecasts monthly demand for each product from its sales history.

Most products have too few sales to estimate their own seasonality. Seasonality and growth are therefore
estimated once from total sales, and the total forecast is allocated by each product's share of sales,
exponentially weighted over its lifetime to favour recent months.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.numbers import or_zero
from stockwright.operators.sales import get_lines_with_order_date
from stockwright.plans.lineage import materialize
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables

# Exponential decay factor: the weight of each month relative to the following month.
_DECAY = 0.95


@job
def forecast_product_demand(
    spark: SparkSession,
    source: Source,
    *,
    month: date = policy.AS_OF.date().replace(day=1)
) -> DataFrame:
    """Forecast each product's unit sales for `month`, alongside a run-rate baseline and actual sales.

    Only orders placed before the month are used for training. The baseline extrapolates the previous
    month's daily rate. The forecast estimates the median, which minimises absolute error.
    """
    tables = open_tables(spark, source)
    products = tables.keyed("products")
    age_months = (
        (month.year - F.year("order_date")) * 12 + month.month - F.month("order_date")
    )
    monthly_sales = materialize(
        get_lines_with_order_date(tables)
        .groupBy("product_id", age_months.alias("age"))
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
        .join(products, "product_id")
    )
    history = monthly_sales.where(F.col("age") > 0)
    totals_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())

    forecasts = history.groupBy("product_id").agg(
        _median_units(totals_by_age).alias("forecast_units")
    )
    observed = monthly_sales.groupBy("product_id").agg(
        (
            F.sum(F.when(F.col("age") == 1, F.col("units")))
            * _days_in_month(month)
            / _days_in_month(_previous_month_end(month))
        ).alias("baseline_units"),
        F.sum(F.when(F.col("age") == 0, F.col("units"))).alias("actual_units"),
    )
    return (
        products.join(forecasts, "product_id", "left")
        .join(observed, "product_id", "left")
        .select(
            "product_id",
            or_zero("forecast_units"),
            or_zero("baseline_units"),
            or_zero("actual_units"),
        )
    )


def forecast_total_demand(totals_by_age: dict[int, int]) -> float:
    """Forecast next month's total units across all products, given the totals from 1, 2, ... months ago.

    Scales the same month last year by year-over-year growth. Falls back to the latest month's total
    if there are no sales for that month last year.
    """
    if totals_by_age.get(12, 0) <= 0:
        return totals_by_age.get(1, 0)
    comparable_ages = [
        age for age in range(1, 13) if totals_by_age.get(age + 12, 0) > 0
    ]
    if not comparable_ages:
        return totals_by_age[12]
    return (
        totals_by_age[12]
        * sum(totals_by_age.get(age, 0) for age in comparable_ages)
        / sum(totals_by_age[age + 12] for age in comparable_ages)
    )


def _median_units(totals_by_age: dict[int, int]) -> Column:
    """Build the aggregate expression that forecasts median units from one product's monthly sales."""
    exposure_entries, cumulative_units = [], 0.0
    for age in sorted(totals_by_age):
        cumulative_units += totals_by_age[age] * _DECAY**age
        exposure_entries += [F.lit(age), F.lit(cumulative_units)]
    exposure = F.create_map(*exposure_entries).cast("map<int,double>")[F.max("age")]
    # Decimal sums are order-independent, which keeps reruns bit-for-bit identical.
    weighted_units = F.sum(
        (F.col("units") * F.pow(_DECAY, "age")).cast("decimal(28,9)")
    ).cast("double")
    mean = F.try_divide(weighted_units, exposure) * forecast_total_demand(totals_by_age)
    # Demand is lumpy, so its median is below its mean by about a third of the average order line quantity.
    return F.greatest(mean - F.sum("units") / F.sum("lines") / 3, F.lit(0.0))


def _previous_month_end(month: date) -> date:
    return month.replace(day=1) - timedelta(days=1)


def _days_in_month(month: date) -> int:
    return calendar.monthrange(month.year, month.month)[1]
