"""Schemas and foreign key relationships of the input tables."""

from typing import NamedTuple

# The ten tables exported from the operational database. Each has `id` as its primary key.
EXPORTED_TABLES: dict[str, dict[str, str]] = {
    "categories": {"id": "bigint", "category_name": "string"},
    "components": {
        "id": "bigint",
        "supplier_id": "bigint",
        "supplier_name": "string",
        "component_name": "string",
        "unit_price": "double",
    },
    "products": {
        "id": "bigint",
        "product_name": "string",
        "labor_price": "double",
        "current_stock": "int",
        "production_time_hours": "int",
        "category_id": "bigint",
        "margin": "double",
    },
    "product_elements": {
        "id": "bigint",
        "component_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
    },
    "customers": {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
    },
    "addresses": {
        "id": "bigint",
        "customer_id": "bigint",
        "address_line_1": "string",
        "address_line_2": "string",
        "city": "string",
        "state_name": "string",
        "postal_code": "string",
        "country": "string",
    },
    "customer_orders": {
        "id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "shipment_id": "bigint",
        "address_id": "bigint",
        "shipper_name": "string",
        "payment": "struct<transaction_id:string,payment_date:timestamp_ntz>",
    },
    "order_details": {
        "id": "bigint",
        "product_id": "bigint",
        "order_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "discount": "int",
    },
    "reviews": {
        "id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review": "string",
    },
    "company_orders": {
        "id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "order_date": "date",
    },
}

# Unvalidated input: the client request log and the lines of insert dumps.
RAW_TABLES: dict[str, dict[str, str]] = {
    "requests": {
        "seq": "bigint",
        "statement_id": "bigint",
        "sent_at": "timestamp_ntz",
        "role_name": "string",
        "action_name": "string",
        "object_name": "string",
        "column_names": "array<string>",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_id": "bigint",
        "company_order_id": "bigint",
        "category_id": "bigint",
        "component_id": "bigint",
        "quantity": "int",
        "discount": "int",
        "unit_price": "double",
        "labor_price": "double",
        "current_stock": "int",
        "new_customer": (
            "struct<first_name:string,last_name:string,email:string,address_line_1:string,"
            "city:string,postal_code:string,country:string>"
        ),
        "new_product": (
            "struct<product_name:string,category_name:string,labor_price:double,production_time_hours:int>"
        ),
        "reason": "string",
    },
    "dump_lines": {
        "line_id": "bigint",
        "dump_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
}
# Follow-up request log. `origin_seq` references the earlier request that was meant to create the target row.
RAW_TABLES["follow_ups"] = RAW_TABLES["requests"] | {"origin_seq": "bigint"}

# Workflows write updated stock as bigint, since returned and completed units accumulate.
WIDENED_COLUMN_TYPES = {("products", "current_stock"): "bigint"}

INPUT_TABLES = EXPORTED_TABLES | RAW_TABLES

# A stored database partitions these tables by a derived column: `order_date` truncated to the month.
DATED_TABLES = ("customer_orders", "company_orders")
MONTH = "order_month"

# Column name used for each table's `id` in foreign keys and joins.
KEY_NAMES = {
    "categories": "category_id",
    "components": "component_id",
    "products": "product_id",
    "product_elements": "element_id",
    "customers": "customer_id",
    "addresses": "address_id",
    "customer_orders": "order_id",
    "order_details": "line_id",
    "reviews": "review_id",
    "company_orders": "company_order_id",
}


class ForeignKey(NamedTuple):
    """A foreign key from `table.column` to `parent.id`."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = [
    ForeignKey(table, key_name, parent)
    for table, columns in EXPORTED_TABLES.items()
    for parent, key_name in KEY_NAMES.items()
    if key_name in columns
]


def schema_of(table: str) -> str:
    """Return an input table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in INPUT_TABLES[table].items()
    )


def table_path(base_dir: str, table: str) -> str:
    """Return a table's path within an export, which may be a single Parquet file or a directory."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"
