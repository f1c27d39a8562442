"""Detects the layout of a chat dataset and normalises it to canonical turns.

A layout declares which field paths hold the roles and the texts. Layouts are matched by *fingerprint*,
the hash of a set of nested field paths. A typed table has one fingerprint, derived from its schema.
JSON records are fingerprinted individually, so one column may mix many layouts.

Paths use dots for struct fields and `[]` for array elements, as in `messages[].content`. The texts
in a nested array are the parts of one message, and are joined with newlines.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_MESSAGES_TYPE = "array<struct<role: string, text: string>>"


class FixedRoleTurn(NamedTuple):
    """A turn with a fixed role. Its text is the non-empty fields at `paths`, separated by blank lines."""

    role: str
    paths: tuple[str, ...]


class DynamicRoleTurn(NamedTuple):
    """A turn whose role is read from the data. Paths into an array produce one turn per element."""

    role_path: str
    text_path: str

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role_path, self.text_path


class Layout(NamedTuple):
    """A mapping from a record to turns. With an `order` path, a conversation spans multiple records.

    A turn that uses only `optional` paths is omitted when they are missing or empty.
    `role_names` maps the layout's role names to the canonical ones.
    """

    name: str
    turns: tuple[FixedRoleTurn | DynamicRoleTurn, ...]
    optional: tuple[str, ...] = ()
    order: str | None = None
    role_names: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(path for turn in self.turns for path in turn.paths) | (
            {self.order} - {None}
        )

    @property
    def fingerprints(self) -> list[str]:
        """One fingerprint for each subset of the optional paths."""
        omitted_subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        return [
            fingerprint(self.paths.difference(subset)) for subset in omitted_subsets
        ]


_SYSTEM_TURN = FixedRoleTurn("system", ("system",))

# In priority order: if a record matches several layouts, the first is used.
LAYOUTS = (
    Layout("turn rows", (DynamicRoleTurn("role", "text"),), order="turn"),
    Layout(
        "messages in parts",
        (_SYSTEM_TURN, DynamicRoleTurn("messages[].role", "messages[].content[].text")),
        ("system",),
    ),
    Layout(
        "messages",
        (_SYSTEM_TURN, DynamicRoleTurn("messages[].role", "messages[].content")),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            DynamicRoleTurn("conversations[].from", "conversations[].value"),
        ),
        ("system",),
        role_names=(("human", "user"), ("gpt", "assistant"), ("bot", "assistant")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "instruction with context",
        (
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
        ("context",),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    Layout(
        "response",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
        ("system",),
    ),
    Layout(
        "question",
        (FixedRoleTurn("user", ("question",)), FixedRoleTurn("assistant", ("answer",))),
    ),
    Layout(
        "request log",
        (
            DynamicRoleTurn("request.messages[].role", "request.messages[].content"),
            FixedRoleTurn("assistant", ("response.content",)),
        ),
    ),
)


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the lowercase path of every leaf field in a schema."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{prefix}.{field.name.lower()}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def select_layout(schema: StructType, layouts: Sequence[Layout] = LAYOUTS) -> Layout:
    """Return the first layout that matches the schema's fingerprint, ignoring fields the layout does not use."""
    paths = set(field_paths(schema))
    for layout in layouts:
        if fingerprint(paths & layout.paths) in layout.fingerprints:
            return layout
    raise ValueError(f"No layout is declared for the fields {sorted(paths)}.")


def normalise_turns(
    records: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert a typed table to `(conv_id, layout, turn, role, text)`. Null roles and texts become empty strings.

    A record without messages produces no turns, and neither does an empty table. Raises `ValueError`
    if the schema matches no layout.
    """
    layout = select_layout(records.schema, layouts)
    schema_paths = set(field_paths(records.schema))

    def read_path(path: str) -> Column:
        if path in schema_paths and path.count("[]") == 2:
            array_path, _, field = path.rpartition("[].")
            return F.transform(
                array_path.replace("[]", ""),
                lambda parts: F.concat_ws("\n", parts[field]),
            )
        value = F.col(path.replace("[]", "")) if path in schema_paths else F.lit(None)
        return value.cast("array<string>" if "[]" in path else "string")

    converted_df = records.select(
        F.col(id_column).alias("conv_id"),
        _apply_layout(layout, read_path).alias("record"),
    )
    return _explode_turns(converted_df)


def normalise_turns_from_json(
    records: DataFrame,
    json_column: str,
    id_column: str = "conv_id",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Like `normalise_turns`, but select a layout for each JSON record by its own fingerprint.

    A path counts as present only if it resolves to scalars, so no nested JSON ends up in a text. A null,
    malformed or unrecognised record produces one row with a null `layout` and the raw record as its text.
    Formatting excludes those rows, and `count_turns_by_layout` reports how many there are.
    """
    parsed_df = records.select(
        F.col(id_column).alias("conv_id"),
        F.col(json_column).alias("raw"),
        F.try_parse_json(json_column).alias("json"),
    )

    def read_path(path: str) -> Column:
        prefix, array_marker, field = path.partition("[]")
        if not array_marker:
            return _json_text(F.col("json"), f".{path}")
        return F.transform(
            _json_list(F.col("json"), f".{prefix}"),
            lambda element: _json_text(element, field),
        )

    def path_if_present(path: str) -> Column:
        value_types = F.array_compact(
            F.transform(_json_values(F.col("json"), f".{path}"), F.schema_of_variant)
        )
        return F.when(
            (F.size(value_types) > 0)
            & ~F.exists(value_types, lambda value_type: value_type.contains("<")),
            path,
        )

    def apply_if_matching(layout: Layout) -> Column:
        record_fingerprint = F.sha2(
            F.concat_ws(",", *map(path_if_present, sorted(layout.paths))), 256
        )
        return F.when(
            record_fingerprint.isin(layout.fingerprints),
            _apply_layout(layout, read_path),
        )

    fallback = _record_struct(
        F.lit(None), F.lit(None), F.array(F.struct(F.lit(""), "raw"))
    )
    return _explode_turns(
        parsed_df.select(
            "conv_id",
            F.coalesce(*map(apply_if_matching, layouts), fallback).alias("record"),
        )
    )


def count_turns_by_layout(turns: DataFrame) -> DataFrame:
    """Return `(layout, n_turns)` for canonical turns. The null layout counts unrecognised records."""
    return turns.groupBy("layout").agg(F.count("*").alias("n_turns"))


def _json_list(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"${path}", "array<variant>")


def _json_values(value: Column, path: str) -> Column:
    """Return all values at a path, flattening any nested arrays along it."""
    prefix, array_marker, suffix = path.partition("[]")
    if not array_marker:
        return F.array(F.try_variant_get(value, f"${path}", "variant"))
    return F.coalesce(
        F.flatten(
            F.transform(
                _json_list(value, prefix), lambda element: _json_values(element, suffix)
            )
        ),
        F.array(),
    )


def _json_text(value: Column, path: str) -> Column:
    """Extract the text at a path. A scalar is also accepted where an array of parts is expected."""
    prefix, array_marker, suffix = path.partition("[]")
    variant = F.try_variant_get(value, f"${prefix}", "variant")
    scalar_text = F.when(
        ~F.schema_of_variant(variant).contains("<"), variant.cast("string")
    )
    if not array_marker:
        return scalar_text
    parts = F.transform(
        _json_list(value, prefix), lambda part: _json_text(part, suffix)
    )
    return F.coalesce(scalar_text, F.concat_ws("\n", parts))


def _apply_layout(layout: Layout, read_path: Callable[[str], Column]) -> Column:
    def build_message(role: Column, text: Column) -> Column:
        mapped_roles = (
            F.when(role == source_role, canonical_role)
            for source_role, canonical_role in layout.role_names
        )
        return F.struct(
            F.coalesce(*mapped_roles, role).alias("role"), text.alias("text")
        )

    def build_turn_messages(turn: FixedRoleTurn | DynamicRoleTurn) -> Column:
        if isinstance(turn, FixedRoleTurn):
            text = F.concat_ws(
                "\n\n", *(F.nullif(read_path(path), F.lit("")) for path in turn.paths)
            )
            is_required = not set(turn.paths) <= set(layout.optional)
            return F.when(
                (text != "") | F.lit(is_required),
                F.array(F.struct(F.lit(turn.role), text)),
            )
        role, text = map(read_path, turn.paths)
        return (
            F.zip_with(role, text, build_message)
            if "[]" in turn.role_path
            else F.array(build_message(role, text))
        )

    message_arrays = (
        F.coalesce(
            build_turn_messages(turn).cast(_MESSAGES_TYPE),
            F.array().cast(_MESSAGES_TYPE),
        )
        for turn in layout.turns
    )
    return _record_struct(
        F.lit(layout.name),
        read_path(layout.order) if layout.order else F.lit(0),
        F.concat(*message_arrays),
    )


def _record_struct(layout: Column, first_turn: Column, messages: Column) -> Column:
    return F.struct(
        layout.cast("string").alias("layout"),
        first_turn.cast("long").alias("first_turn"),
        messages.cast(_MESSAGES_TYPE).alias("messages"),
    )


def _explode_turns(converted_df: DataFrame) -> DataFrame:
    exploded_df = converted_df.select(
        "conv_id", "record.layout", "record.first_turn", F.posexplode("record.messages")
    )
    return exploded_df.select(
        "conv_id",
        "layout",
        (F.col("first_turn") + F.col("pos")).alias("turn"),
        F.coalesce("col.role", F.lit("")).alias("role"),
        F.coalesce("col.text", F.lit("")).alias("text"),
    )
