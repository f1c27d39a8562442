"""Reads and writes Parquet test data with PyArrow, without going through Spark."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockwright.sources.schemas import INPUT_TABLES, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Placeholder values for required columns that a test does not set.
_COLUMN_DEFAULTS = {
    "categories": {"category_name": "Seating"},
    "components": {
        "supplier_id": 1,
        "supplier_name": "Mill",
        "component_name": "Plank",
        "unit_price": 1.0,
    },
    "products": {
        "product_name": "Stool",
        "labor_price": 100.0,
        "current_stock": 0,
        "production_time_hours": 1,
        "category_id": 1,
        "margin": 1.4,
    },
    "customers": {
        "first_name": "Ann",
        "last_name": "Example",
        "email": "ann@example.com",
    },
    "addresses": {
        "address_line_1": "1 Test Lane",
        "city": "Testham",
        "country": "Testland",
    },
    "customer_orders": {"customer_id": 1, "order_date": date(2025, 5, 12)},
    "order_details": {
        "product_id": 1,
        "order_id": 1,
        "quantity": 1,
        "unit_price": 10.0,
        "discount": 0,
    },
    "reviews": {"product_id": 1, "customer_id": 1},
    "company_orders": {"product_id": 1, "order_date": date(2026, 1, 5)},
    "requests": {"statement_id": 0, "sent_at": datetime(2026, 1, 5, 9)},
    "follow_ups": {"statement_id": 0, "sent_at": datetime(2026, 2, 5, 9)},
    "dump_lines": {"dump_id": 1},
}


def to_arrow_type(declared: str) -> pa.DataType:
    if declared.startswith("struct"):
        return pa.struct(
            {
                name: _ARROW_TYPES[field_type]
                for name, field_type in re.findall(r"(\w+):(\w+)", declared)
            }
        )
    return _ARROW_TYPES[declared]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's declared schema. The first column defaults to the 1-based row number."""
    columns = INPUT_TABLES[table]
    schema = pa.schema(
        {name: to_arrow_type(declared) for name, declared in columns.items()}
    )
    records = [
        {schema.names[0]: n, **_COLUMN_DEFAULTS.get(table, {}), **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: list[dict] | None) -> str:
    """Write all input tables, except those passed as None."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(to_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


def request(kind: str, **arguments) -> dict:
    """A log row of a kind such as "execute place_order"."""
    action_name, object_name = kind.split()
    return {"action_name": action_name, "object_name": object_name, **arguments}
