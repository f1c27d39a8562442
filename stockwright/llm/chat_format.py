"""Renders normalised turns as training text with a loss mask, in a format that can be parsed back losslessly."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.chat_layouts import normalise_turns
from stockwright.llm.expressions import let, offsets, span_struct, extract_span_texts

# Long conversations are split into sections of this many turns so that separate tasks can render them.
TURNS_PER_SECTION = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening + role + separator + text + closing`.

    Backslashes and `controls` in the text are escaped as a backslash followed by a digit, so message
    content cannot inject a turn. Roles are escaped the same way, with the separator escaped as well.
    """

    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]

    def __post_init__(self):
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "The opening and the closing each have to hold a control string."
            )
        if len(self._reserved) > 10 or any(
            set("\\0123456789") & set(string) for string in self._reserved[1:]
        ):
            raise ValueError(
                "There can be eight control strings, and neither they nor the separator may hold codes."
            )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return "\\", *self.controls, self.separator

    def escaped(self, text: Column, *, is_role: bool = False) -> Column:
        escapes = enumerate(self._reserved if is_role else self._reserved[:-1])
        return reduce(
            lambda acc, escape: F.replace(
                acc, F.lit(escape[1]), F.lit(f"\\{escape[0]}")
            ),
            escapes,
            text,
        )

    def unescaped(self, text: Column) -> Column:
        escapes = reversed(list(enumerate(self._reserved)))
        return reduce(
            lambda acc, escape: F.replace(
                acc, F.lit(f"\\{escape[0]}"), F.lit(escape[1])
            ),
            escapes,
            text,
        )

    def turns_in(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of `(role, text)` structs."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescaped(role).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        rendered_turns = F.filter(
            F.split(formatted, rf"\Q{self.closing}\E"), lambda turn: turn != ""
        )
        return F.transform(
            rendered_turns,
            lambda turn: let(F.split(turn, rf"\Q{self.separator}\E", 2), parse_turn),
        )

    def text_under(self, formatted: Column, spans: Column) -> Column:
        """Extract, concatenate and unescape the text that `spans` cover in a formatted conversation."""
        return self.unescaped(F.concat_ws("", extract_span_texts(formatted, spans)))


HEADINGS_TEMPLATE = ChatTemplate("### ", ": ", "</turn>\n", controls=("###", "</turn>"))
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", controls=("<|im_start|>", "<|im_end|>")
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Render `normalise_turns` output as `(conv_id, formatted, loss_spans)`, with spans over `loss_role` messages.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as repeated
    turns, and rows with a null `conv_id` form one conversation. Records with an unrecognised `layout` are
    dropped, and empty input produces empty output. Only a conversation's rendered sections are shuffled to
    a single task, where they are concatenated into one string. Use `format_sections` if that string could
    be too large.
    """
    return _concat_segments(
        format_sections(turns, template, loss_role), ["conv_id"], "section"
    )


def format_sections(
    turns: DataFrame,
    template: ChatTemplate = HEADINGS_TEMPLATE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Return `(conv_id, section, formatted, loss_spans)` for each non-empty range of `TURNS_PER_SECTION` turn numbers.

    No task has to hold a whole conversation. Each section can be parsed independently, and its spans are
    relative to its own start. Concatenating sections in `section` order (nulls last) gives the result of
    `format_conversations`.
    """
    if "layout" in turns.columns:
        turns = turns.dropna(subset="layout")
    role = template.escaped(F.col("role"), is_role=True)
    heading = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    escaped_turns = turns.withColumns(
        {"heading": heading, "body": template.escaped(F.col("text"))}
    )
    body_span = span_struct(F.length("heading"), F.length("heading") + F.length("body"))
    segments = escaped_turns.select(
        "conv_id",
        F.floor(F.col("turn") / TURNS_PER_SECTION).alias("section"),
        "turn",
        "role",
        "text",
        F.concat("heading", "body", F.lit(template.closing)).alias("formatted"),
        F.filter(F.array(body_span), lambda _: F.col("role") == loss_role).alias(
            "loss_spans"
        ),
    )
    return _concat_segments(segments, ["conv_id", "section"], "turn", "role", "text")


def _concat_segments(
    segments: DataFrame, key_cols: list[str], order_col: str, *tie_breakers: str
) -> DataFrame:
    """Concatenate each key's segments in order and shift their loss spans by each segment's offset."""
    segment_struct = F.struct(
        F.col(order_col).isNull(), order_col, *tie_breakers, "formatted", "loss_spans"
    )
    grouped_df = segments.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(segment_struct)).alias("pieces")
    )

    def shift_spans(starts: Column) -> Column:
        def shift_segment_spans(segment: Column, i: Column) -> Column:
            return F.transform(
                segment["loss_spans"],
                lambda span: span_struct(
                    starts[i] + span["start"], starts[i] + span["end"]
                ),
            )

        return F.flatten(F.transform("pieces", shift_segment_spans))

    lengths = F.transform("pieces", lambda segment: F.length(segment["formatted"]))
    return grouped_df.select(
        *key_cols,
        F.concat_ws("", "pieces.formatted").alias("formatted"),
        let(offsets(lengths), shift_spans).alias("loss_spans"),
    )


def formatting_report(
    records: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Format records in any supported layout, then parse the output to compute per-conversation counts and digests.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the
    text covered by the loss spans.
    """
    formatted_df = format_conversations(normalise_turns(records), template)
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.turns_in(F.col("formatted")),
            "learned": template.text_under(F.col("formatted"), F.col("loss_spans")),
        }
    )
    serialised_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", serialised_turns), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
