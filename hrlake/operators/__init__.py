"""DataFrame-in, DataFrame-out operators: the hiring reports, their base
relations, data-quality checks and upload-record analysis.

`reference_sql(name)` returns plain SQL (DuckDB dialect, over views named
after the tables) stating what a query returns, where SQL can state it. The
test suite compares each query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
