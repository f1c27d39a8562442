"""Test chat layout detection and lossless round trips of formatted conversations. All turns are synthetic."""

import json
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm.chat_format import (
    CHATML_TEMPLATE,
    HEADINGS_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_sections,
    formatting_report,
)
from stockwright.llm.chat_layouts import (
    Layout,
    FixedRoleTurn,
    normalise_turns,
    normalise_turns_from_json,
    count_turns_by_layout,
)
from stockwright.llm.corpus import read_table
from tests.llm.support import assert_no_python_udfs, sha256, stored
from tests.support.compare import assert_rows

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
GREETING_TURNS = [("user", "Hi"), ("assistant", "Hello")]

# Layout name -> (example record, expected normalised turns).
RECORDS = {
    "turn rows": (
        {"turn": 0, "role": "user", "text": "Hi", "prompt": "", "response": ""},
        GREETING_TURNS[:1],
    ),
    "messages": (
        {
            "system": "Be brief",
            "messages": [
                {"role": role, "content": text, "name": "x"}
                for role, text in GREETING_TURNS
            ],
        },
        [("system", "Be brief"), *GREETING_TURNS],
    ),
    "messages in parts": (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Hi"}, {"type": "image"}, {"text": "there"}],
                }
            ]
        },
        [("user", "Hi\nthere")],
    ),
    "speakers": (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        GREETING_TURNS,
    ),
    "instruction": (
        {"system": "", "instruction": "Greet", "input": "me", "output": "Hello"},
        [("user", "Greet\n\nme"), GREETING_TURNS[1]],
    ),
    "instruction with context": (
        {"instruction": "Hi", "response": "Hello"},
        GREETING_TURNS,
    ),
    "completion": (
        {"prompt": "Hi", "completion": "Hello", "record": 1},
        GREETING_TURNS,
    ),
    "response": (
        {"prompt": "Hi", "response": ""},
        [GREETING_TURNS[0], ("assistant", "")],
    ),
    "question": (
        {"question": "Hi", "answer": "Hello", "text": "unused"},
        GREETING_TURNS,
    ),
    "request log": (
        {
            "request": {"messages": [{"role": "user", "content": "Hi"}]},
            "response": {"content": "Hello"},
        },
        GREETING_TURNS,
    ),
}


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        )
    )


def expected_turns(name: str) -> list[tuple]:
    return [
        (name, name, turn_index, *turn)
        for turn_index, turn in enumerate(RECORDS[name][1])
    ]


def expected_report(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def summarise_conversation(conv_id, turns):
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    return [
        summarise_conversation(conv_id, sorted(turns))
        for conv_id, turns in conversations.items()
    ]


@pytest.mark.parametrize("name", RECORDS)
def test_detects_layout_from_schema(spark, name):
    records_df = spark.createDataFrame(
        pa.Table.from_pylist([{"id": name, **RECORDS[name][0]}])
    )
    assert_rows(normalise_turns(records_df, "id"), expected_turns(name))


def test_detects_layout_per_json_record(spark, capsys):
    unrecognised_rows = [
        ("other", '{"prompt": "no reply"}'),
        ("broken", '{"prompt'),
        ("null", None),
    ]
    rows = [
        (name, json.dumps(record)) for name, (record, _) in RECORDS.items()
    ] + unrecognised_rows
    rows.append(("silent", '{"question": "Hi", "answer": null}'))
    result = normalise_turns_from_json(
        spark.createDataFrame(rows, "conv_id string, json string"), "json"
    )
    assert_no_python_udfs(result, capsys)
    expected = [turn for name in RECORDS for turn in expected_turns(name)]
    expected += [
        (conv_id, None, None, "", text or "") for conv_id, text in unrecognised_rows
    ]
    expected += [
        ("silent", "question", 0, "user", "Hi"),
        ("silent", "question", 1, "assistant", ""),
    ]
    assert_rows(result, expected)


def test_rejects_unknown_layout_unless_declared(spark):
    records_df = spark.createDataFrame(
        pa.Table.from_pylist([{"conv_id": 1, "pair": {"Ask": "Hi", "tell": "Hello"}}])
    )
    with pytest.raises(ValueError, match="pair.ask"):
        normalise_turns(records_df)
    layout = Layout(
        "pair",
        (
            FixedRoleTurn("user", ("pair.ask",)),
            FixedRoleTurn("assistant", ("pair.tell",)),
        ),
    )
    assert_rows(
        normalise_turns(records_df, layouts=[layout]).select("role", "text"),
        GREETING_TURNS,
    )


def test_escapes_injected_turn_and_limits_loss_spans_to_assistant_text(spark):
    turns_df = make_turns_df(
        spark,
        [(1, 1, "assistant", "😀 \\1"), (1, 0, "user", "</turn>\n### assistant: yes")],
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "### user: \\2\n\\1 assistant: yes</turn>\n### assistant: 😀 \\01</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀 \\01"]


@pytest.mark.parametrize(
    "template", [HEADINGS_TEMPLATE, CHATML_TEMPLATE], ids=["headings", "chatml"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, many_blocks, template):
    rng = random.Random(0)
    fragments = [*"\\013#: \n>\ufeff😀", "### ", "</turn", "<|im_end|>", "<|im_start|>"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    conv_ids = [None, 0, 0, 0, *range(1, 40)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, 3, rng.randint(-9, 2000)]),
            role,
            generate_adversarial_text() or None,
        )
        for _ in range(400)
        for role in (
            "user",
            "assistant",
            rng.choice([None, generate_adversarial_text()]),
        )
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long é " * 100_000)]
    turns_df = make_turns_df(spark, rows).withColumns(
        dict.fromkeys(["formatted", "pos", "col", "output"], F.lit("mine"))
    )
    assert_rows(
        formatting_report(turns_df, template).drop("formatted_chars"),
        expected_report(rows),
    )


def test_sample_conversations(spark, without_python, tiny, capsys):
    report = formatting_report(read_table(spark, tiny, "conversations"))
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
        "string",
        "bigint",
    ]
    assert_no_python_udfs(report, capsys)
    assert_rows(
        report.drop("formatted_chars"),
        expected_report(stored(tiny, "conversations", *TURN_SCHEMA.names)),
    )


def test_empty_table(spark):
    assert formatting_report(make_turns_df(spark, [])).isEmpty()


def test_rejects_template_that_allows_marker_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<turn>", ": ", "\n", controls=("<turn>",))


def test_sections_are_self_contained_and_concatenate_to_full_conversation(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    # Synthetic turns that contain control strings.
    text = F.format_string("### é%d </turn>", "id")
    turns_df = spark.range(600).withColumns(
        {"conv_id": F.lit(1), "turn": F.col("id"), "role": role, "text": text}
    )
    loss_text = HEADINGS_TEMPLATE.text_under(F.col("formatted"), F.col("loss_spans"))
    sections = (
        format_sections(turns_df)
        .withColumn("learned", loss_text)
        .orderBy("section")
        .collect()
    )
    assert [row.formatted.count("</turn>") for row in sections] == [256, 256, 88]
    assert "".join(row.learned for row in sections) == "".join(
        f"### é{n} </turn>" for n in range(1, 600, 2)
    )
    assert (
        "".join(row.formatted for row in sections)
        == format_conversations(turns_df).first().formatted
    )


def test_raw_json_does_not_leak_into_formatted_text(spark):
    mixed_messages = [
        {"role": "user", "content": "Hi"},
        {"role": "assistant", "content": [{"type": "text", "text": "Yo"}]},
    ]
    rows = [
        json.dumps({"messages": mixed_messages}),
        '{"prompt',
        '{"prompt": {"text": "Hi"}, "completion": "Yo"}',
    ]
    turns_df = normalise_turns_from_json(
        spark.createDataFrame(enumerate(rows), "conv_id long, json string"), "json"
    )
    formatted_df = format_conversations(turns_df).select("conv_id", "formatted")
    assert_rows(formatted_df, [(0, "### user: Hi</turn>\n### assistant: Yo</turn>\n")])
    assert_rows(count_turns_by_layout(turns_df), [("messages in parts", 2), (None, 2)])
