"""The dump schema, defined independently of the library's so that tests catch a mistake in either."""

import re
from typing import NamedTuple

# Tables are listed in load order. The column syntax is `name[:type][?][=default][<length][>parent][@low..high]`,
# where `?` means nullable and the default type is a string of up to 255 characters. Unique keys follow the `|`.
_SCHEMA_SPEC = """
Categories category_name | category_name
Suppliers supplier_name
Shippers shipper_name
Customers first_name last_name email | email
Payments transaction_id payment_date:timestamp_ntz?=now | transaction_id
Addresses customer_id>Customers address_line_1 address_line_2? city state_name? postal_code?<20 country
Components supplier_id>Suppliers component_name unit_price:double=0
Products product_name labor_price:double=0 current_stock:int=0 production_time_hours:int=1 \
    category_id>Categories margin:double=1.4
Orders customer_id>Customers order_date:date=now
ProductElements component_id>Components product_id>Products quantity:int=1 | product_id,component_id
OrderDetails product_id>Products order_id>Orders quantity:int=1@1..2147483647 unit_price:double=0 \
    discount:int?=0@0..100 | order_id,product_id
Reviews product_id>Products customer_id>Customers rating:int@1..5 review:string?
CompanyOrders product_id>Products quantity:int=1 order_date:date=now
Shipments order_id>Orders address_id>Addresses payment_id>Payments shipper_id>Shippers | order_id payment_id
"""
_COLUMN_PATTERN = re.compile(
    r"(\w+)(?::(\w+))?(\?)?(?:=([\w.]+))?(?:<(\d+))?(?:>(\w+))?(?:@(\d+)\.\.(\d+))?"
)

NOW = "now"


class DumpColumn(NamedTuple):
    name: str
    data_type: str
    required: bool
    default: str | None
    max_length: int | None
    parent: str | None
    bounds: tuple[int, int] | None


class DumpTable(NamedTuple):
    name: str
    file_name: str
    columns: list[DumpColumn]
    unique_keys: list[tuple[str, ...]]


def _parse_column(text: str) -> DumpColumn:
    name, data_type, nullable, default, length, parent, low, high = (
        _COLUMN_PATTERN.fullmatch(text).groups()
    )
    max_length = None if data_type or parent else int(length or 255)
    data_type = data_type or ("bigint" if parent else "string")
    return DumpColumn(
        name,
        data_type,
        not nullable,
        default,
        max_length,
        parent,
        low and (int(low), int(high)),
    )


def _parse_table(line: str) -> DumpTable:
    (name, *columns), _, keys = map(str.split, line.partition("|"))
    unique_keys = [tuple(key.split(",")) for key in keys]
    return DumpTable(
        name,
        f"{name}.sql",
        list(map(_parse_column, ["id:bigint", *columns])),
        unique_keys,
    )


DUMP_TABLES = {
    table.name: table for table in map(_parse_table, _SCHEMA_SPEC.strip().splitlines())
}
