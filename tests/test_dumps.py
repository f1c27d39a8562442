"""Tests dump parsing, validation and loading against the sequential reference implementation."""

import json
from pathlib import Path

import pytest

from stockwright import Store
from stockwright.dumps import checks, loading
from stockwright.dumps.branches import export_branch
from stockwright.dumps.folders import read_dump_folders
from stockwright.dumps.names import DumpNames
from stockwright.dumps.syntax import parse_insert_dump
from stockwright.operators.fulfilment import shipment_status
from stockwright.operators.sales import weekly_sales
from stockwright.registry import RuleViolation, all_jobs
from tests.support.compare import assert_columns, assert_rows
from tests.support.dump_schema import DUMP_TABLES
from tests.support.serial_dumps import (
    Database,
    get_unique_keys,
    read_files,
    well_formed,
)
from tests.support.tables import read_rows


def read_all_files(source: str):
    return [lines for files in read_files(source).values() for lines in files.values()]


def parse_cells(source: str):
    """Return `(line, column, raw value)` for every declared column of every well-formed line."""
    parsed_lines = [
        line for lines in read_all_files(source) for line in well_formed(lines)
    ]
    return [
        (line, column, line.cells.get(column.name))
        for line in parsed_lines
        for column in line.table.columns
    ]


def find_duplicate_keys(source: str):
    """Yield `(line, key columns, first line id)` for each key that duplicates an earlier line in the same file."""
    for lines in read_all_files(source):
        first_line_ids = {}
        for line in well_formed(lines):
            for key in get_unique_keys(line):
                if (
                    first_id := first_line_ids.setdefault(key, line.line_id)
                ) != line.line_id:
                    yield line, ",".join(key[0]), first_id


def test_parsing(spark, source):
    expected = [
        (
            line.described(well_formed=False)
            if line.cells is None
            else line.described(
                well_formed=True,
                column_names=[*line.cells],
                column_values=[*line.cells.values()],
            )
        )
        for lines in read_all_files(source)
        for line in lines
    ]
    assert_columns(parsed_df := parse_insert_dump(spark, source), "parse_insert_dump")
    assert_rows(parsed_df, expected)


def test_long_string_with_sql_injection_is_parsed_as_literal(spark, export):
    # A synthetic review that mimics the end of its statement, repeated to make a very long literal.
    review = "it's \\ fine'); DROP TABLE Reviews; -- ü, " * 20_000
    statement = "insert into Reviews (review, id) values ('{}', 007);".format(
        review.replace("'", "''")
    )
    source = export(dump_lines=[{"file_name": "Reviews.sql", "line_text": statement}])
    assert parse_insert_dump(spark, source).first().column_values == [review, "007"]


def test_primary_keys(spark, source):
    missing = [
        line.described(problem="missing_id")
        for line, column, value in parse_cells(source)
        if column.name == "id" and value is None
    ]
    duplicates = [
        line.described(
            problem="duplicate_id", row_id=int(line.cells["id"]), first_line_id=first_id
        )
        for line, key, first_id in find_duplicate_keys(source)
        if key == "id"
    ]
    assert_rows(checks.check_primary_keys(spark, source), missing + duplicates)


def test_unique_keys(spark, source):
    expected = [
        line.described(key_columns=key, first_line_id=first_id)
        for line, key, first_id in find_duplicate_keys(source)
        if key != "id"
    ]
    assert_rows(checks.check_unique_keys(spark, source), expected)


def test_foreign_keys(spark, source):
    cells = [cell for cell in parse_cells(source) if cell[2] is not None]
    primary_keys = {
        (line.dump_id, line.table.name, int(value))
        for line, column, value in cells
        if column.name == "id"
    }
    expected = [
        line.described(
            column_name=column.name, parent_table=column.parent, missing_id=int(value)
        )
        for line, column, value in cells
        if column.parent
        and (line.dump_id, column.parent, int(value)) not in primary_keys
    ]
    assert_rows(checks.check_foreign_keys(spark, source), expected)


def test_not_null(spark, source):
    expected = [
        line.described(
            column_name=column.name,
            problem="explicit_null" if column.name in line.cells else "omitted",
        )
        for line, column, _ in parse_cells(source)
        if column.required and line.typed()[column.name] is None
    ]
    assert_rows(checks.check_not_null(spark, source), expected)


def test_value_ranges(spark, source):
    allowed = {
        ("Reviews", "rating"): range(1, 6),
        ("OrderDetails", "discount"): range(101),
        ("OrderDetails", "quantity"): range(1, 2**31),
    }
    expected = [
        line.described(column_name=column.name, bad_value=int(value))
        for line, column, value in parse_cells(source)
        if value is not None
        and (key := (line.table.name, column.name)) in allowed
        and int(value) not in allowed[key]
    ]
    assert_rows(checks.check_value_ranges(spark, source), expected)


def test_string_lengths(spark, source):
    expected = [
        line.described(
            column_name=column.name, actual_length=len(value), max_length=limit
        )
        for line, column, value in parse_cells(source)
        if column.data_type == "string" and column.name != "review"
        if len(value or "") > (limit := 20 if column.name == "postal_code" else 255)
    ]
    assert_rows(checks.check_string_lengths(spark, source), expected)


def test_product_import_applies_defaults_only_to_omitted_columns(spark, source, output):
    default_cols = {"labor_price", "current_stock", "production_time_hours", "margin"}
    expected = [
        line.described(
            **line.typed(),
            product_id=line.typed()["id"],
            defaults_used=len(default_cols - set(line.cells)),
        )
        for files in read_files(source).values()
        for line in well_formed(files.get("Products", []))
    ]
    for _ in range(2):
        assert_rows(
            loading.import_products_with_defaults(spark, source, output), expected
        )


def assert_loaded(store: Store, databases: list[Database]):
    for name in DUMP_TABLES:
        assert_rows(
            store.read(name),
            [row for database in databases for row in database.rows[name].values()],
        )


def test_row_by_row_load(spark, source, output):
    expected, databases = [], []
    for files in read_files(source).values():
        databases.append(database := Database())
        for name in DUMP_TABLES:
            for line, outcome, row in database.try_file(files.get(name, [])):
                price = row["unit_price"] if row and name == "OrderDetails" else None
                expected.append(line.described(outcome=outcome, line_price=price))
                if row:
                    database.rows[name][row["id"]] = row
    for _ in range(2):
        assert_rows(loading.load_dumps_with_quarantine(spark, source, output), expected)

    store = Store(spark, output)
    texts = {
        row["line_id"]: row["line_text"] for row in read_rows(source, "dump_lines")
    }
    assert_loaded(store, databases)
    assert_rows(
        store.read(loading.QUARANTINE).select("line_text", "outcome"),
        [
            (texts[row["line_id"]], row["outcome"])
            for row in expected
            if row["outcome"] != "loaded"
        ],
    )


def load_files_serially(source: str) -> tuple[list[tuple], list[Database]]:
    report, databases = [], []
    for dump_id, files in read_files(source).items():
        databases.append(database := Database())
        for name in DUMP_TABLES:
            rows = [row for _, _, row in database.try_file(files.get(name, []))]
            status = (
                "skipped"
                if name not in files
                else "imported" if all(rows) else "failed"
            )
            rows = rows if status == "imported" else []
            database.rows[name] = {row["id"]: row for row in rows}
            total = (
                sum(row["unit_price"] for row in rows)
                if rows and name == "OrderDetails"
                else None
            )
            report.append((dump_id, name, status, len(rows), total))
    return report, databases


def test_file_by_file_load(spark, source, output):
    report, databases = load_files_serially(source)
    for _ in range(2):
        assert_rows(loading.load_insert_dumps(spark, source, output), report)
    assert_loaded(Store(spark, output), databases)
    for row in Store(spark, output).read(loading.LOAD_REPORT).collect():
        assert (row.reason is not None) == (row.status == "failed")


def write_text_files(root: Path, lines: list[dict]) -> str:
    for line in sorted(lines, key=lambda line: line["line_id"]):
        path = root / str(line["dump_id"]) / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    return str(root)


def test_incremental_load_from_text_folders_matches_table_input(
    spark, tiny, output, tmp_path
):
    lines = read_rows(tiny, "dump_lines")
    root = tmp_path / "branch dumps+ü"
    for parity in (0, 1):
        folder = write_text_files(
            root, [line for line in lines if line["dump_id"] % 2 == parity]
        )
        result_df = loading.load_insert_dumps(spark, folder, output)
    assert_rows(result_df, load_files_serially(tiny)[0])


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [
        {"line_id": n, "dump_id": 4, "file_name": "Orders.sql", "line_text": f"-- {n}"}
        for n in range(1, 900)
    ]
    assert_rows(read_dump_folders(spark, write_text_files(tmp_path, lines)), lines)


def test_load_report_includes_failure_reasons(spark, tmp_path, output):
    folder = tmp_path / "one_dump"
    folder.mkdir()
    (folder / "Suppliers.sql").write_text(
        "USE shop;\n\ninsert into Suppliers (id, supplier_name) values (1, null);\n"
    )
    (folder / "Components.sql").write_text(
        "insert into Components (id,supplier_id,component_name) values (1,1,'');"
    )
    loading.load_insert_dumps(spark, str(folder), output)
    failed_df = (
        Store(spark, output).read(loading.LOAD_REPORT).where("status = 'failed'")
    )
    assert_rows(
        failed_df.select("table_name", "reason"),
        [
            ("Suppliers", "line 3 missing_value supplier_name"),
            ("Components", "depends on failed Suppliers"),
        ],
    )


def test_bundle_loads_and_exports_for_analytics(spark, tmp_path, output):
    folder = tmp_path / "dump"
    export_dir = str(tmp_path / "exported")
    folder.mkdir()
    # A synthetic branch dump, with child rows listed before the parent rows they reference.
    (folder / "everything.sql").write_text("""
        insert into OrderDetails (id, order_id, product_id, quantity, discount) values (1, 1, 1, 2, 8);
        insert into Shipments (id, order_id, address_id, payment_id, shipper_id) values (7, 1, 1, 1, 1);
        GO
        insert into ProductElements (id, component_id, product_id, quantity) values (1, 1, 1, 3);
        insert into Orders (id, customer_id, order_date) values (1, 1, '5/12/2025');
        insert into Products (id, product_name, labor_price, category_id) values (1, 'Stool', 136.44, 1);
        insert into Components (id, supplier_id, component_name, unit_price) values (1, 1, 'Plank', 169);
        insert into Addresses (id, customer_id, address_line_1, city, country) values (1, 1, '', 'Testham', 'Testland');
        insert into Payments (id, transaction_id) values (1, 'tx');
        insert into Customers (id, first_name, last_name, email) values (1, 'Ann', 'Example', 'ann@example.com');
        insert into Shippers (id, shipper_name) values (1, 'Cart');
        insert into Suppliers (id, supplier_name) values (1, 'Mill');
        insert into Categories (id, category_name) values (1, 'Seating');
    """)
    loading.load_insert_dumps(spark, str(folder), output, bundle="everything.sql")
    export_branch(spark, output, export_dir)
    assert_rows(weekly_sales(spark, export_dir), [(2025, 20, "Stool", 2, 1657.50144)])
    assert_rows(
        shipment_status(spark, export_dir), [(7, 1, "Cart", "Testham", "Testland")]
    )


LOADERS = [
    loading.load_insert_dumps,
    loading.load_dumps_with_quarantine,
    loading.import_products_with_defaults,
]
CHECKS = [
    name
    for name, function in all_jobs().items()
    if function.__module__ == checks.__name__
]


def one_dump(folder: Path, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.sql").write_text(text)
    return str(folder)


@pytest.mark.parametrize("load", LOADERS, ids=lambda function: function.__name__)
def test_rejects_changed_input_for_already_loaded_dump_id(
    spark, tmp_path, output, load
):
    statement = (
        "insert into Products (id, product_name, category_id) values (1, 'Stool', 1);"
    )
    assert_columns(
        load(spark, one_dump(tmp_path / "first", Products=statement), output),
        load.__name__,
    )
    load(
        spark,
        one_dump(tmp_path / "copy", Products=statement, Notes="not a table"),
        output,
    )
    with pytest.raises(
        loading.DumpConflict, match="first without this version of Products.sql"
    ):
        load(
            spark,
            one_dump(
                tmp_path / "corrected", Products=statement.replace("Stool", "Bench")
            ),
            output,
        )
    with pytest.raises(loading.DumpConflict, match="Shippers.sql"):
        load(
            spark,
            one_dump(tmp_path / "completed", Products=statement, Shippers="-- late"),
            output,
        )
    assert Store(spark, output).version == 1


def test_every_bundle_line_is_loaded_skipped_or_reported(spark, tmp_path):
    valid = "insert into Shippers (id, shipper_name) values (1, 'Cart');"
    # One valid statement, mixed with lines to skip and deliberately malformed statements.
    lines = [
        "USE shop",
        valid,
        " go ",
        "-- note",
        "",
        valid[:30],
        valid.replace("Shippers", "Nowhere"),
        "delete from x;",
    ]
    folder = one_dump(tmp_path / "dump", everything="\n".join(lines))
    outcomes_df = loading.load_dumps_with_quarantine(
        spark, folder, bundle="everything.sql"
    )
    unmatched_rows = [(line_id, "everything.sql", "malformed") for line_id in (7, 8)]
    expected = [
        (2, "Shippers", "loaded"),
        (6, "Shippers", "malformed"),
        *unmatched_rows,
    ]
    assert_rows(outcomes_df.drop("dump_id", "line_price"), expected)
    report_df = loading.load_insert_dumps(spark, folder, bundle="everything.sql").where(
        "status != 'skipped'"
    )
    assert_rows(
        report_df.select("table_name", "status"),
        [("Shippers", "failed"), ("everything.sql", "failed")],
    )


def test_supports_file_table_and_column_aliases(spark, tmp_path, output):
    folder = one_dump(
        tmp_path / "dump",
        vendors="insert into Suppliers (id, supplier_name) values (1, 'Mill');",
        Timber="insert into TIMBER (id, supplier_id, Label) values (1, 1, 'Timber label');\n"
        "insert into Timber (id, supplier_id, label, component_name) values (2, 1, 'named', 'twice');",
    )
    aliases = {
        "files": {"vendors.sql": "Suppliers"},
        "tables": {"Timber": "Components"},
    }
    (tmp_path / "names.json").write_text(
        json.dumps(aliases | {"columns": {"Components": {"label": "component_name"}}})
    )
    outcomes_df = loading.load_dumps_with_quarantine(
        spark, folder, output, names=str(tmp_path / "names.json")
    )
    expected = [
        ("Suppliers", "loaded"),
        ("Components", "loaded"),
        ("Components", "malformed"),
    ]
    assert_rows(outcomes_df.select("table_name", "outcome"), expected)
    assert (
        Store(spark, output).read("Components").first().component_name == "Timber label"
    )
    with pytest.raises(ValueError, match="colour"):
        DumpNames(columns={"Components": {"label": "colour"}})


@pytest.mark.parametrize("name", [*CHECKS])
def test_strict_check_raises_on_violations(spark, awkward, empty, name):
    assert_columns(all_jobs()[name](spark, empty, strict=True), name)
    with pytest.raises(RuleViolation, match=name):
        all_jobs()[name](spark, awkward, strict=True)
