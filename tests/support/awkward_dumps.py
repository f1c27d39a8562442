"""Generate random SQL dumps with synthetic rows and many deliberately corrupted lines."""

import random

from tests.support.dump_schema import DUMP_TABLES, DumpColumn, DumpTable

_EDGE_CASE_LITERALS = {
    "bigint": [
        "007",
        "-0",
        "99",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        "'1'",
        "+1",
        "٣",
    ],
    "int": [
        "0",
        "-1",
        "6",
        "101",
        "002",
        "2147483647",
        "-2147483649",
        "1.5",
        "1e2",
        "'2'",
    ],
    "double": ["-0.0", "5.", ".5", "1e3", "NaN", "9" * 400, "'1.5'", "00.50"],
    "string": [
        "''",
        "''''",
        "'null'",
        "'v1'",
        "'V1  '",
        "' v1'",
        "'a'b'",
        "5",
        r"'\'",
        "'), (x); -- 'y''",
    ]
    + [
        "'" + "🙂" * 255 + "'",
        "'" + "''" * 256 + "'",
        "'" + "9" * 20 + " '",
        "'a, ''b'');\n values (1'",
        "'2/3/2024'",
    ],
    "date": [
        "'02/29/2024'",
        "'2/29/2023'",
        "'13/1/2024'",
        "'1/1/24'",
        "'2024-01-05'",
        "2024",
        "'1/1/0000'",
    ]
    + ["'10/10/1582'", "' 1/1/2024'", "'001/1/2024'", "'1/1/0001'"],
}
_EDGE_CASE_LINES = [
    "",
    "   ",
    "-- note",
    " use shop;",
    "USE ",
    "GO",
    "\t",
    "DROP TABLE Orders;",
    "insert into values ();",
]


def generate_edge_case_dump_lines(seed: int, n_dumps: int = 24) -> list[dict]:
    rng, lines = random.Random(seed), []
    for dump_id in range(n_dumps):
        corruption_rate = [0.0, 0.004, 0.02, 0.15][dump_id % 4]
        for table in rng.sample(list(DUMP_TABLES.values()), len(DUMP_TABLES)):
            statements = [
                _random_statement(rng, table, row_id, corruption_rate)
                for row_id in range(1, 7)
            ]
            if rng.random() < corruption_rate * 2:
                statements = rng.choice(
                    [
                        [],
                        ["-- nothing here"],
                        statements + [rng.choice(statements)],
                        statements + _EDGE_CASE_LINES,
                    ]
                )
            file_name = (
                table.file_name.lower()
                if rng.random() < corruption_rate / 2
                else table.file_name
            )
            lines += [
                {"dump_id": dump_id, "file_name": file_name, "line_text": text}
                for text in statements
            ]
    numbered_lines = [line | {"line_id": 3 * n} for n, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))


def _random_literal(
    rng: random.Random, column: DumpColumn, row_id: int, corruption_rate: float
) -> str:
    data_type = column.data_type.replace("timestamp_ntz", "date")
    if rng.random() < corruption_rate:
        return rng.choice([*_EDGE_CASE_LITERALS[data_type], "null", "NuLL", "1", "2"])
    return {
        "bigint": str(row_id),
        "int": str(rng.randint(1, 5)),
        "double": rng.choice(["0", "2.5", "13"]),
        "string": f"'v{row_id}'",
        "date": "'3/9/2025'",
    }[data_type]


def _random_statement(
    rng: random.Random, table: DumpTable, row_id: int, corruption_rate: float
) -> str:
    optional_columns = [
        column
        for column in table.columns
        if column.default is not None or not column.required
    ]
    columns = [
        column
        for column in table.columns
        if rng.random() >= (0.3 if column in optional_columns else corruption_rate / 3)
    ]
    rng.shuffle(columns)
    names = [rng.choice([column.name, column.name.upper()]) for column in columns]
    literals = [
        _random_literal(rng, column, row_id, corruption_rate) for column in columns
    ]
    statement = rng.choice(
        [
            f"insert into {table.name} ({', '.join(names)}) values ({', '.join(literals)});",
            f"INSERT INTO {table.name.upper()}({','.join(names)})VALUES({','.join(literals)});",
            f"  insert  into  {table.name} ( {' , '.join(names)} )  values ( {' , '.join(literals)} ) ;  ",
        ]
    )
    if rng.random() >= corruption_rate:
        return statement
    return rng.choice(
        [
            statement[: rng.randrange(len(statement))],
            statement + " -- trailing",
            statement + "\n",
            statement + statement,
            statement.replace(" ", "\t", 1),
            statement.replace(table.name, "Elsewhere"),
            f"insert into {table.name} (id, ID) values (1, 2);",
            f"insert into {table.name} (id, colour) values (1, null);",
            f"insert into {table.name} (id) values (1, 2);",
            f"insert into {table.name} ({', '.join(names)}) values (1), (2);",
            f"insert into {table.name} ({', '.join(names)}) values (1);",
        ]
    )
