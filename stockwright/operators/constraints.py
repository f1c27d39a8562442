"""Data quality checks that validate the exported tables against their database constraints.

Parquet does not enforce constraints, so run these checks on a new export or after a workflow.
Foreign keys are covered by `integrity.find_dangling_references`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import policy
from stockwright.functions.text import normalise_key
from stockwright.plans.lineage import materialize
from stockwright.plans.threads import map_concurrently
from stockwright.registry import job
from stockwright.sources.schemas import EXPORTED_TABLES
from stockwright.sources.tables import Source, open_tables

# Columns are non-nullable unless listed here. Strings use the default length limit unless `LENGTH_LIMITS` overrides it.
OPTIONAL_COLUMNS = {
    "addresses": {"address_line_2", "state_name", "postal_code"},
    "customer_orders": {"shipment_id", "address_id", "shipper_name", "payment"},
    "order_details": {"discount"},
    "reviews": {"review"},
}
LENGTH_LIMITS = {"postal_code": policy.MAX_POSTAL_CODE_LENGTH, "review": None}
RANGES = {
    "order_details": {
        "quantity": policy.ORDER_QUANTITY_RANGE,
        "discount": policy.DISCOUNT_RANGE,
    },
    "reviews": {"rating": policy.RATING_RANGE},
}
# Unique keys in addition to each table's primary key, `id`.
UNIQUE_KEYS = {
    "categories": [("category_name",)],
    "customers": [("email",)],
    "product_elements": [("product_id", "component_id")],
    "customer_orders": [("shipment_id",), ("payment.transaction_id",)],
    "order_details": [("order_id", "product_id")],
}


@job
def audit_table_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of each not-null, length, range and unique constraint on the ten exported tables.

    Every constraint is reported, so a valid export shows only zeros. A unique key shared by n rows
    counts as n - 1 violations.
    """
    tables = open_tables(spark, source)

    def audit_table(name: str) -> DataFrame:
        unique_checks = [
            _check_unique_constraint(name, tables[name], key)
            for key in [("id",), *UNIQUE_KEYS.get(name, [])]
        ]
        return materialize(
            reduce(
                DataFrame.unionByName,
                unique_checks,
                _check_row_constraints(name, tables[name]),
            )
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, audit_table, EXPORTED_TABLES)
    )


def _build_violation_struct(
    table_name: str, rule: str, column_names: str, violation_count: Column
) -> Column:
    fields = {
        "table_name": table_name,
        "rule": rule,
        "column_names": column_names,
        "violations": violation_count,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _check_row_constraints(table_name: str, df: DataFrame) -> DataFrame:
    """Count the violations of all row-level constraints on a table in a single scan."""
    violation_conditions = {
        ("range", name): ~F.col(name).between(*bounds)
        for name, bounds in RANGES.get(table_name, {}).items()
    }
    for name, data_type in EXPORTED_TABLES[table_name].items():
        if name not in OPTIONAL_COLUMNS.get(table_name, ()):
            violation_conditions["required", name] = F.col(name).isNull()
        if data_type == "string" and (
            max_length := LENGTH_LIMITS.get(name, policy.MAX_TEXT_LENGTH)
        ):
            violation_conditions["length", name] = F.length(name) > max_length
    violation_structs = [
        _build_violation_struct(table_name, rule, name, F.count_if(condition))
        for (rule, name), condition in violation_conditions.items()
    ]
    return df.agg(F.array(*violation_structs).alias("tallies")).select(
        F.inline("tallies")
    )


def _check_unique_constraint(
    table_name: str, df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    key_values = df.select(*key_columns).dropna()
    normalized_keys = [
        normalise_key(name) if data_type == "string" else name
        for name, data_type in key_values.dtypes
    ]
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    violation_struct = _build_violation_struct(
        table_name, "unique", ",".join(key_columns), duplicate_count
    ).alias("tally")
    return (
        key_values.groupBy(normalized_keys)
        .count()
        .agg(violation_struct)
        .select("tally.*")
    )
