"""Reference SQL queries (DuckDB dialect) for independently verifying job results.

The queries live in a `sql` folder next to their jobs' code. Files whose names start with an
underscore contain shared table expressions, which are inlined with `-- include: <name>`.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_crosscheck_sql() -> dict[str, str]:
    """Return the reference queries by job name. They read from views named after the input tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(lambda match: expand_includes(match[1]), sql_by_name[name])

    return {
        name: expand_includes(name)
        for name in sorted(sql_by_name)
        if not name.startswith("_")
    }
