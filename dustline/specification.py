"""Reference DuckDB queries that define each job's expected output. Tests compare the Spark jobs against them.

Each query is a ``.sql`` file next to its job, written for clarity rather than scale. A line such as
``-- uses: levels, sites`` declares dependencies on other SQL files, which the query can then select from.
"""

import re
from pathlib import Path


def build_specification_sql(name: str) -> str:
    """Build the named reference query as a single statement, with its dependencies included as CTEs."""
    statements: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        (path,) = Path(__file__).parent.rglob(f"{statement_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_statement(dependency)
        statements.setdefault(statement_name, sql)

    load_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
