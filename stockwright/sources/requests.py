"""Request types in the client log, with helpers to select and deduplicate them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RequestKind(NamedTuple):
    """A request type, defined by an action, a target object and the log columns holding its arguments."""

    action_name: str
    object_name: str
    arguments: tuple[str, ...]

    def matches(self) -> Column:
        return (F.col("action_name") == self.action_name) & (
            F.col("object_name") == self.object_name
        )

    def deliveries(self, log_df: DataFrame) -> DataFrame:
        """Return `seq` and the arguments for all log rows of this type, including duplicate deliveries."""
        return log_df.where(self.matches()).select("seq", *self.arguments)

    def distinct(self, log_df: DataFrame) -> DataFrame:
        """Return one row per request. Rows with the same `seq` are duplicates of the same request."""
        return self.deliveries(log_df).distinct()


CHECK_AVAILABILITY = RequestKind(
    "execute", "check_availability", ("product_id", "quantity")
)
PLACE_ORDER = RequestKind(
    "execute",
    "place_order",
    ("sent_at", "customer_id", "product_id", "quantity", "discount"),
)
COMPLETE_PRODUCTION = RequestKind(
    "execute", "complete_production", ("company_order_id",)
)
CANCEL_ORDER = RequestKind("execute", "cancel_order", ("order_id", "reason"))
REGISTER_CUSTOMER = RequestKind("execute", "register_customer", ("new_customer.*",))
ADD_PRODUCT = RequestKind("execute", "add_product", ("new_product.*",))
INSERT_ORDER_LINES = RequestKind(
    "insert",
    "order_details",
    (
        "statement_id",
        "column_names",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
    ),
)
UPDATE_ORDER_LINES = INSERT_ORDER_LINES._replace(action_name="update")
UPDATE_PRODUCTS = RequestKind(
    "update", "products", ("column_names", "product_id", "labor_price", "current_stock")
)
UPDATE_COMPONENTS = RequestKind(
    "update", "components", ("column_names", "component_id", "unit_price")
)
DELETE_CATEGORIES = RequestKind("delete", "categories", ("statement_id", "category_id"))
