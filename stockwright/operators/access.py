"""Role-based access control (RBAC) rules and an audit of the request log against them.

The rules are only evaluated and reported here. Enforcement is left to the platform that serves the data.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.rules import first_matching_rule
from stockwright.registry import job
from stockwright.sources.tables import Source, open_tables


class AccessRule(NamedTuple):
    """A role's actions on a set of objects (None matches any), optionally restricted to writing specific columns."""

    role: str
    actions: tuple[str, ...]
    objects: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None

    def covers(self, role: str, action: str, object_name: str) -> bool:
        return (
            role == self.role
            and action in self.actions
            and (not self.objects or object_name in self.objects)
        )

    def matches(self) -> Column:
        """Return a condition that is true for the logged requests this rule applies to."""
        condition = (F.lower("role_name") == self.role.lower()) & F.col(
            "action_name"
        ).isin(*self.actions)
        if self.objects:
            condition &= F.col("object_name").isin(*self.objects)
        if self.columns:
            extra_columns = F.array_except("column_names", F.lit(list(self.columns)))
            condition &= (F.array_size("column_names") > 0) & (
                F.array_size(extra_columns) == 0
            )
        return condition


# Permission matrix. Denials take precedence over grants, and anything not granted is disallowed by default.
ROLES = ("Manager", "WarehouseWorker", "SalesPerson")
GRANTS = (
    AccessRule("Manager", ("select",)),
    AccessRule("Manager", ("execute",), ("order_value", "customer_total_spent")),
    AccessRule(
        "WarehouseWorker", ("select",), ("company_orders", "products", "order_details")
    ),
    AccessRule(
        "WarehouseWorker", ("update",), ("products",), columns=("current_stock",)
    ),
    AccessRule("WarehouseWorker", ("execute",), ("complete_production",)),
    AccessRule(
        "SalesPerson", ("select", "insert", "update"), ("customers", "addresses")
    ),
    AccessRule("SalesPerson", ("select",), ("products",)),
    AccessRule(
        "SalesPerson", ("insert", "delete"), ("customer_orders", "order_details")
    ),
    AccessRule(
        "SalesPerson",
        ("execute",),
        (
            "production_cost",
            "place_order",
            "check_availability",
            "register_customer",
            "cancel_order",
        ),
    ),
)
DENIALS = (
    AccessRule("Manager", ("insert", "update", "delete")),
    AccessRule("SalesPerson", ("select",), ("components", "suppliers")),
)


def is_allowed(role: str, action: str, object_name: str) -> bool:
    """Return whether a role may perform an action on an entire object. Column-level grants do not count."""
    granted = any(
        rule.covers(role, action, object_name) and not rule.columns for rule in GRANTS
    )
    return granted and not any(
        rule.covers(role, action, object_name) for rule in DENIALS
    )


def access_decision() -> Column:
    """Classify a logged request as `denied`, `allowed` or `not_granted`."""
    return first_matching_rule(
        denied=reduce(or_, (rule.matches() for rule in DENIALS)),
        allowed=reduce(or_, (rule.matches() for rule in GRANTS)),
    ).otherwise("not_granted")


def normalize_role() -> Column:
    """Map a request's role to its canonical name in `ROLES`, or to `other` if it is unknown."""
    return first_matching_rule(
        **{role: F.lower("role_name") == role.lower() for role in ROLES}
    ).otherwise("other")


@job
def audit_access_log(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each logged request against the permission matrix. Role matching is case-insensitive."""
    return (
        open_tables(spark, source)["requests"]
        .select(
            "seq",
            "role_name",
            "action_name",
            "object_name",
            access_decision().alias("verdict"),
        )
        .distinct()
    )
