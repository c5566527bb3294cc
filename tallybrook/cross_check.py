"""DuckDB reference queries for each entry point's expected output, as an independent check on the Spark code.

The queries live in the `sql` directory next to the code they check and expect the tables to be registered as views.
`{{name}}` includes another file, and `{{name text}}` also substitutes `text` for that file's `<argument>`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INNERMOST_INCLUDE = re.compile(r"\{\{(\w+) ?((?:(?!\{\{).)*?)\}\}", re.DOTALL)


def load_sql(name: str) -> str:
    """Load the named SQL statement or fragment, with all includes resolved."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    while include := _INNERMOST_INCLUDE.search(sql):
        fragment = load_sql(include[1]).replace("<argument>", include[2])
        sql = f"{sql[: include.start()]}({fragment}){sql[include.end() :]}"
    return sql
