"""Reference SQL queries that define the expected output of the jobs.

Most jobs have an adjacent `.sql` file that defines the result in DuckDB's dialect, without optimizing for scale.
These files are concise, exact specifications of the jobs, and the tests validate the Spark code against them.
A query references input tables and other queries by name. A `{name}` placeholder inlines another query instead,
so that it can run on different input.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements in the package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_sql(name: str) -> str:
    """Build the query `name` with its dependencies as CTEs, so that it requires only the input tables."""
    resolved: dict[str, str] = {}

    def visit(query_name: str) -> None:
        sql = statements()[query_name]
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in statements() and dependency not in resolved:
                visit(dependency)
        resolved[query_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: build_sql(match[1]), sql
        )

    visit(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolved.items()
        if cte_name != name
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{resolved[name]})" if ctes else resolved[name]
    )
