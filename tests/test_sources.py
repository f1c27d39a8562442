"""Tests for declared schemas, defaults and atomic commits to the output store."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwright import Store
from stockwright.operators.constraints import audit_table_constraints
from stockwright.sources import store as store_module
from stockwright.sources.changes import append, delete, replace, upsert
from stockwright.sources.profile import SchemaMismatch, scan_typed_tables
from stockwright.sources.schemas import EXPORTED_TABLES, FOREIGN_KEYS, table_path
from tests.support.compare import assert_rows
from tests.support.tables import to_arrow_table


def test_profile_counts_rows_and_nulls(spark, source):
    tables = {name: pq.read_table(table_path(source, name)) for name in EXPORTED_TABLES}
    expected = [
        (name, c, len(table), table[c].null_count)
        for name, table in tables.items()
        for c in table.column_names
    ]
    assert_rows(scan_typed_tables(spark, source), expected)


@pytest.mark.parametrize("other_files", [0, 1])
@pytest.mark.parametrize("fault", ["missing", "retyped"])
def test_file_with_mismatched_schema_raises(spark, export, fault, other_files):
    source = export(order_details=None)
    valid_table = to_arrow_table("order_details", [{}])
    invalid_table = valid_table.drop_columns("discount")
    if fault == "retyped":
        invalid_table = invalid_table.append_column("discount", pa.array(["5"]))
    table_dir = Path(table_path(source, "order_details"))
    table_dir.mkdir()
    for n, table in enumerate([valid_table] * other_files + [invalid_table]):
        pq.write_table(table, table_dir / f"part {n}.parquet")
    with pytest.raises(SchemaMismatch, match="order_details"):
        scan_typed_tables(spark, source)


def test_export_has_eleven_foreign_keys():
    assert len(FOREIGN_KEYS) == 11


def test_small_commits_are_compacted_correctly(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FANOUT", 3)
    for n in range(14):
        store = Store(spark, output)
        df = spark.range(n, n + 1)
        assert store.version == n
        store.commit(
            [
                append("log", df),
                upsert("latest", df.withColumn("key", F.col("id") % 4), "key"),
            ]
        )
    assert_rows(store.read("log"), [(n,) for n in range(14)])
    assert_rows(store.read("latest"), [(12, 0), (13, 1), (10, 2), (11, 3)])
    assert len(store.folders("log")) == len(store.folders("latest")) == 4


def test_directory_is_fully_rewritten_after_exceeding_max_rewritten_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_REWRITTEN_FILES", 3)
    store, remaining_keys = Store(spark, output), set(range(80))
    store.commit([replace("rows", spark.range(0, 80, 1, 8))])
    (original_dir,) = store.folders("rows")
    for keys, is_referenced in ([0, 10], True), ([1, 20], True), ([30], False):
        store.commit(
            [delete("rows", spark.createDataFrame([(key,) for key in keys], "id long"))]
        )
        remaining_keys -= set(keys)
        assert_rows(
            Store(spark, output).read("rows"), [(key,) for key in remaining_keys]
        )
        assert (original_dir in store.folders("rows")) == is_referenced


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    Store(spark, output).commit([replace("one", spark.range(1))], note="first")
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("made-up failure")).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        Store(spark, output).commit(
            [replace("one", spark.range(5)), replace("two", failing_df)], note="second"
        )
    store = Store(spark, output)
    assert (store.table_names, store.marks, store.read("one").count()) == (
        ["one"],
        {"note": "first"},
        1,
    )


def test_conflicting_commit_fails_and_readers_keep_their_snapshot(spark, output):
    Store(spark, output).commit([replace("one", spark.range(1))])
    first = Store(spark, output)
    second = Store(spark, output)
    first.commit([replace("one", spark.range(2))])
    with pytest.raises(FileExistsError):
        second.commit([replace("one", spark.range(3))])
    assert [store.read("one").count() for store in (second, Store(spark, output))] == [
        1,
        2,
    ]
    superseded = first.superseded_folders()
    assert len(superseded) == 2 and second.folders("one")[0] in superseded


def test_constraint_audit_counts_each_violation_type(spark, export, tiny):
    source = export(
        customers=[
            {"email": "ann@example.com"},
            {"email": "ANN@example.com ", "last_name": None},
        ],
        addresses=[{"customer_id": 1, "postal_code": "9" * 21}],
        customer_orders=[{"id": 1}, {"id": 1}, {"id": 1}],
        order_details=[{"discount": None}, {"discount": 101}],
        reviews=[{"rating": 5, "review": "long " * 99}],
    )
    expected = [
        ("customers", "unique", "email", 1),
        ("customers", "required", "last_name", 1),
        ("addresses", "length", "postal_code", 1),
        ("customer_orders", "unique", "id", 2),
        ("order_details", "range", "discount", 1),
        ("order_details", "unique", "order_id,product_id", 1),
    ]
    assert_rows(
        audit_table_constraints(spark, source).where("violations != 0"), expected
    )
    assert_rows(
        audit_table_constraints(spark, tiny).select("violations").distinct(), [(0,)]
    )
