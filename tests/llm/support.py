"""Test helpers and small corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """
    row_key doc word count value position ids kept hits fingerprint component bucket rate copies quality
    line line_hash n_lines term slot features strength domain _key_hash
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return `(doc_id, text)` rows with nulls, whitespace, unusual Unicode, duplicate rows and ids, and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (4, "One"),
        (
            5,
            "\ufeffÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301x 😀😀 a\u00a0b c\u2028d e\x1cf \x00 it's 12,345",
        ),
        (6, "  Leading and trailing blanks\r\nsame line\nsame line\n\n\nSame Line\n"),
        (7, "a text that is sent twice under one id, word for word"),
        (7, "a text that is sent twice under one id, word for word"),
        (8, "a text that is sent twice under one id, word for word"),
        (8, "another text under the same id"),
        (None, "a text without an id, which is long enough to be kept by the rules"),
        (None, None),
        (-(2**63), "before <|endoftext|> and x<|startoftext|>y <|ENDOFTEXT|>"),
        (9, "go " * 40),
        (10, random_text(0, 40_000)),
        (11, "w" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *, clashing: bool = True
) -> DataFrame:
    """Build a DataFrame of `(doc_id, text[, lang])` rows in up to three partitions, optionally with `CLASHING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, None)[2] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def labels(spark: SparkSession, rows: list[tuple[int | None, int | None]]) -> DataFrame:
    ids = [row[0] for row in rows]
    qualities = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "quality": pa.array(qualities, pa.int32()),
            }
        )
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_duckdb_query(data_dir: str, tables: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in tables.split():
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(query).fetchall()


def schema_string(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
