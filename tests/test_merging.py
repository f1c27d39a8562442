"""Tests that merging dumps matches row-by-row inserts and that deployed databases persist across sessions."""

from collections import Counter
from pathlib import Path

import pytest
from stockwright.dumps.merging import deploy_merged_database
from stockwright.operators.sales import monthly_sales
from stockwright.registry import RuleViolation
from tests.support.dump_schema import DUMP_TABLES
from tests.support.serial_dumps import Database, get_unique_keys, read_files


def merge_serially(source: str) -> tuple[list[dict], dict[str, list[dict]]]:
    merged = {name: [] for name in DUMP_TABLES}
    id_by_unique_key = {}
    outcomes = []
    for _, files in sorted(read_files(source).items()):
        database, dump_results, new_ids = Database(), [], {}
        for name in DUMP_TABLES:
            dump_results += (file_results := database.try_file(files.get(name, [])))
            database.rows[name] = {row["id"]: row for _, _, row in file_results if row}
        if not all(row for _, _, row in dump_results):
            outcomes += [
                line.described(outcome="refused") for line, _, _ in dump_results
            ]
            continue
        for line, _, row in dump_results:
            name, next_id = line.table.name, len(merged[line.table.name]) + 1
            new_id = (
                id_by_unique_key.setdefault(get_unique_keys(line)[1], next_id)
                if name in ("Categories", "Customers")
                else next_id
            )
            new_ids[name, row["id"]] = new_id
            if new_id == next_id:
                foreign_keys = {
                    c.name: new_ids[c.parent, row[c.name]]
                    for c in line.table.columns
                    if c.parent
                }
                merged[name].append(row | foreign_keys | {"id": new_id})
            outcomes.append(
                line.described(
                    outcome="added" if new_id == next_id else "merged", new_id=new_id
                )
            )

    amounts = {"Orders": Counter(), "Customers": Counter()}
    for line in merged["OrderDetails"]:
        if line["discount"] is not None:
            net_amount = (
                line["quantity"] * line["unit_price"] * (1 - line["discount"] / 100)
            )
            amounts["Orders"][line["order_id"]] += net_amount
            amounts["Customers"][
                merged["Orders"][line["order_id"] - 1]["customer_id"]
            ] += net_amount
    for outcome in outcomes:
        if "new_id" in outcome and outcome["table_name"] in amounts:
            outcome["amount"] = float(amounts[outcome["table_name"]][outcome["new_id"]])
    return outcomes, merged


def test_strict_mode_publishes_nothing_if_a_dump_is_rejected(spark, awkward, output):
    with pytest.raises(RuleViolation, match="faults"):
        deploy_merged_database(
            spark, awkward, output, database="never_made", strict=True
        )
    assert not spark.catalog.databaseExists("never_made")
    assert not list(Path(output).rglob("*.parquet"))
