"""Reference DuckDB SQL definitions of the queries.

Each `sql/<name>.sql` file contains one statement and may select from other such files by name. `report_dates` holds
the default as-of date, unless the top-level statement overrides it with an `-- as of: ...` comment.
"""

import re
from functools import cache
from pathlib import Path

from tallyworks.plans.policy import AS_OF

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_AS_OF_PATTERN = re.compile(r"-- as of: (.+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].glob("**/sql/*.sql")
    }


def load_sql_definition(name: str) -> str:
    """Return the named statement with its dependencies, ready to run against views of the input tables."""
    return prepend_dependency_ctes(statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions (CTEs)."""
    as_of_dates = [
        day for line in _AS_OF_PATTERN.findall(statement) for day in line.split(", ")
    ] or [AS_OF]
    ctes = {
        "report_dates": f"SELECT unnest({[str(day) for day in as_of_dates]})::DATE AS as_of"
    }

    def add_dependencies(sql: str) -> None:
        for name in _SOURCE_TABLE_PATTERN.findall(sql):
            if name in statements() and name not in ctes:
                add_dependencies(statements()[name])
                ctes[name] = statements()[name]

    add_dependencies(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)"
