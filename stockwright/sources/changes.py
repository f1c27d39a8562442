"""Table changes represented as values that can be applied in memory or committed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwright.plans.joins import lookup_join


@dataclass(frozen=True)
class Change:
    """A pending write to one table. Create it with `replace`, `append`, `upsert` or `delete`."""

    table: str
    rows: DataFrame
    replaces: bool = False
    key: tuple[str, ...] = ()
    deletes: bool = False

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return `target_df` with this change applied."""
        if self.deletes:
            return lookup_join(target_df, self.rows, self.key, "left_anti").select(
                target_df.columns
            )
        return (
            self.rows if self.replaces else upsert_rows(target_df, self.rows, self.key)
        )


def replace(table: str, rows: DataFrame) -> Change:
    """Return a change that overwrites the table with `rows`."""
    return Change(table, rows, replaces=True)


def append(table: str, rows: DataFrame) -> Change:
    """Return a change that appends `rows` to the table."""
    return Change(table, rows)


def upsert(table: str, rows: DataFrame, *key: str) -> Change:
    """Return a change that upserts `rows` on the `key` columns. Keys must not be null."""
    return Change(table, rows, key=key)


def delete(table: str, keys_df: DataFrame) -> Change:
    """Return a change that deletes rows matching `keys_df` on all of its columns."""
    return Change(table, keys_df, key=tuple(keys_df.columns), deletes=True)


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Upsert `updates_df` into `target_df` on `key`, or append it if `key` is empty."""
    unchanged_df = (
        target_df.join(updates_df.select(*key), list(key), "left_anti")
        if key
        else target_df
    )
    return unchanged_df.unionByName(updates_df).select(target_df.columns)
