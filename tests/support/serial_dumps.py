"""Sequential reference implementation of dump parsing and loading."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from typing import NamedTuple

from tests.support.dump_schema import DUMP_TABLES, NOW, DumpColumn, DumpTable
from tests.support.tables import read_rows

_TOKEN = re.compile(r"'(?:[^']|'')*'|[-.\w]+|[^ ]", re.ASCII)


class ParsedLine(NamedTuple):
    """A dump line other than a blank, comment or USE statement. `cells` is None if the line is malformed."""

    line_id: int
    dump_id: int
    table: DumpTable
    cells: dict | None

    def described(self, **extra_columns) -> dict:
        return {
            "line_id": self.line_id,
            "dump_id": self.dump_id,
            "table_name": self.table.name,
            **extra_columns,
        }

    def typed(self) -> dict:
        return {
            column.name: _get_typed_value(column, self.cells)
            for column in self.table.columns
        }


def read_files(folder: str) -> dict[int, dict[str, list[ParsedLine]]]:
    """Return ordered parsed lines by dump and table. A file with only skipped lines maps to an empty list."""
    tables_by_file = {table.file_name: table for table in DUMP_TABLES.values()}
    dumps = defaultdict(dict)
    for row in sorted(read_rows(folder, "dump_lines"), key=lambda row: row["line_id"]):
        if table := tables_by_file.get(row["file_name"]):
            lines = dumps[row["dump_id"]].setdefault(table.name, [])
            text = row["line_text"].strip(" ")
            if text and not text.lower().startswith(("--", "use ")):
                lines.append(
                    ParsedLine(
                        row["line_id"], row["dump_id"], table, _parse_cells(table, text)
                    )
                )
    return dumps


def well_formed(lines: list[ParsedLine]) -> list[ParsedLine]:
    return [line for line in lines if line.cells is not None]


def _parse_cells(table: DumpTable, text: str) -> dict | None:
    tokens = _TOKEN.findall(text)
    count, remainder = divmod(len(tokens) - 7, 4)
    if count < 1 or remainder:
        return None
    names = tokens[4 : 4 + 2 * count : 2]
    literals = tokens[6 + 2 * count : -2 : 2]
    expected = [
        "insert",
        "into",
        table.name,
        *_listed(names),
        "values",
        *_listed(literals),
        ";",
    ]
    columns = {column.name: column for column in table.columns}
    try:
        cells = {
            name.lower(): _parse_literal(columns[name.lower()], literal)
            for name, literal in zip(names, literals)
        }
    except (KeyError, ValueError):
        return None
    return (
        cells
        if len(cells) == count
        and [*map(str.lower, tokens)] == [*map(str.lower, expected)]
        else None
    )


def _listed(items: list[str]) -> list[str]:
    return ["(", *[token for item in items for token in (",", item)][1:], ")"]


def _parse_literal(column: DumpColumn, literal: str) -> str | None:
    if literal.lower() == "null":
        return None
    if column.data_type == "string" and len(literal) > 1 and literal[0] == "'":
        return literal[1:-1].replace("''", "'")
    if column.data_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", literal):
        if math.isfinite(float(literal)):
            return literal
    if (bits := {"int": 31, "bigint": 63}.get(column.data_type)) and re.fullmatch(
        r"-?[0-9]+", literal
    ):
        if -(2**bits) <= int(literal) < 2**bits:
            return literal
    if column.data_type in ("date", "timestamp_ntz") and re.fullmatch(
        r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'", literal
    ):
        month, day, year = map(int, literal[1:-1].split("/"))
        return date(year, month, day).isoformat()
    raise ValueError(literal)


def _get_typed_value(column: DumpColumn, cells: dict):
    value = cells.get(
        column.name, "2025-12-31 12:00" if column.default == NOW else column.default
    )
    if value is None:
        return None
    if column.data_type == "date":
        return datetime.fromisoformat(value).date()
    return {
        "double": float,
        "string": str,
        "timestamp_ntz": datetime.fromisoformat,
    }.get(column.data_type, int)(value)


def get_unique_keys(line: ParsedLine) -> list[tuple]:
    """Return the line's primary and unique keys as `(columns, values)`, excluding keys that contain a null."""
    row = {
        name: v.rstrip(" ").lower() if isinstance(v, str) else v
        for name, v in line.typed().items()
    }
    keys = [
        (key, tuple(row[name] for name in key))
        for key in (("id",), *line.table.unique_keys)
    ]
    return [(key, values) for key, values in keys if None not in values]


class Database:
    """In-memory tables for a single dump, loaded one file at a time."""

    def __init__(self):
        self.rows: dict[str, dict[int, dict]] = {name: {} for name in DUMP_TABLES}

    def try_file(
        self, lines: list[ParsedLine]
    ) -> list[tuple[ParsedLine, str, dict | None]]:
        """Validate a file without storing it. Return `(line, outcome, row)` per line, with no row if rejected."""
        seen_keys, results = set(), []
        for line in lines:
            outcome = (
                "malformed" if line.cells is None else self._outcome(line, seen_keys)
            )
            results.append(
                (line, outcome, self._stored(line) if outcome == "loaded" else None)
            )
            seen_keys.update(get_unique_keys(line) if line.cells is not None else [])
        return results

    def _outcome(self, line: ParsedLine, seen_keys: set) -> str:
        row = line.typed()
        non_null = [
            (column, row[column.name])
            for column in line.table.columns
            if row[column.name] is not None
        ]
        if any(
            column.required and row[column.name] is None
            for column in line.table.columns
        ):
            return "missing_value"
        if any(
            column.max_length and len(value) > column.max_length
            for column, value in non_null
        ):
            return "too_long"
        if any(
            column.bounds and not column.bounds[0] <= value <= column.bounds[1]
            for column, value in non_null
        ):
            return "out_of_range"
        if seen_keys.intersection(get_unique_keys(line)):
            return "duplicate_key"
        if any(
            column.parent and value not in self.rows[column.parent]
            for column, value in non_null
        ):
            return "missing_parent"
        return "loaded"

    def _stored(self, line: ParsedLine) -> dict:
        row = line.described(**line.typed())
        if line.table.name == "OrderDetails" and row["unit_price"] == 0:
            product = self.rows["Products"][row["product_id"]]
            elements = [
                e
                for e in self.rows["ProductElements"].values()
                if e["product_id"] == product["id"]
            ]
            parts_cost = sum(
                e["quantity"] * self.rows["Components"][e["component_id"]]["unit_price"]
                for e in elements
            )
            row["unit_price"] = product["margin"] * (
                product["labor_price"] + parts_cost
            )
        return row
