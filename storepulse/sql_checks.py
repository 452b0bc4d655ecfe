"""Reference SQL for each exact result, used to validate the Spark jobs against DuckDB.

The statements live in the ``sql`` folders next to the jobs. They read the input tables by name, favour readability
over scalability, and omit run timestamp and run ID columns. A first-line directive such as
``-- uses: a, b AS c`` includes other statements as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """Load a statement as a self-contained query, inlining its dependencies as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        entry.strip().split(" AS ")
        for entry in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{dependency[-1]} AS (\n{load_sql(dependency[0])}\n)"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
