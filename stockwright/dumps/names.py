"""Map the file, table and column names used in a dump to those declared in the schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockwright.dumps.schema import DUMP_TABLES
from stockwright.plans.files import SharedPath


@dataclass(frozen=True)
class DumpNames:
    """Mappings from the aliases used in a dump to the declared names, which also remain valid.

        DumpNames(files={"wood.sql": "Components"}, tables={"Timber": "Components"},
                  columns={"Components": {"label": "component_name"}})

    An aliased table's `<name>.sql` file is mapped automatically. Only file names are case-sensitive.
    """

    files: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        unknown_names = {
            *self.files.values(),
            *self.tables.values(),
            *self.columns,
        } - DUMP_TABLES.keys()
        for table in self.columns.keys() - unknown_names:
            unknown_names |= set(self.columns[table].values()) - set(
                DUMP_TABLES[table].column_names
            )
        if unknown_names:
            raise ValueError(
                f"The dump schema does not declare {sorted(unknown_names)}."
            )

    @classmethod
    def of(cls, spark: SparkSession, config: "DumpNames | str | None") -> "DumpNames":
        """Coerce `config` to `DumpNames`. A string is the path of a JSON file with optional keys `files`, `tables` and `columns`."""
        return (
            cls(**json.loads(SharedPath(spark, config).read_text()))
            if isinstance(config, str)
            else config or cls()
        )

    def declared_file(self, file_name: Column) -> Column:
        table_by_file = {
            f"{alias}.sql": table for alias, table in self.tables.items()
        } | dict(self.files)
        return _lookup_or_default(
            file_name,
            file_name,
            {
                name: DUMP_TABLES[table].file_name
                for name, table in table_by_file.items()
            },
        )

    def file_of_table(self, table_name: Column) -> Column:
        """Return the declared file name for a lowercase table name or alias, or null if it is unknown."""
        table_by_alias = {table: table for table in DUMP_TABLES} | dict(self.tables)
        file_by_alias = {
            alias.lower(): DUMP_TABLES[table].file_name
            for alias, table in table_by_alias.items()
        }
        return _lookup_or_default(table_name, F.lit(None), file_by_alias)

    def declared_columns(self, table: Column, column_names: Column) -> Column:
        """Resolve the aliases in an array of lowercase column names for a declared table."""
        column_by_alias = {
            f"{table_name}.{alias.lower()}": name
            for table_name, aliases in self.columns.items()
            for alias, name in aliases.items()
        }
        if not column_by_alias:
            return column_names
        return F.transform(
            column_names,
            lambda name: _lookup_or_default(
                F.concat_ws(".", table, name), name, column_by_alias
            ),
        )


def _lookup_or_default(
    key: Column, default: Column, mapping: Mapping[str, str]
) -> Column:
    if not mapping:
        return default
    return F.coalesce(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key],
        default,
    )


DECLARED_NAMES = DumpNames()
