"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

The statements are intentionally naive and independent of the Spark plans; the tests compare the
two. The directive `-- uses: a, b as c` prepends `shared/a.sql` and `shared/b.sql` to a statement
as the common table expressions (CTEs) `a` and `c`. The first definition of a name takes precedence,
so `as` can override inputs or snapshot dates.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including its shared CTEs."""
    return resolve_shared_sql((SQL_DIR / f"{name}.sql").read_text())


def resolve_shared_sql(sql: str) -> str:
    """Prepend the shared CTEs referenced by the statement's `-- uses:` directives."""
    ctes: dict[str, str] = {}
    _gather(sql, ctes)
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _gather(sql: str, ctes: dict[str, str]) -> None:
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            file_name, _, alias = dependency.partition(" as ")
            if (alias or file_name) not in ctes:
                cte_sql = (SQL_DIR / "shared" / f"{file_name}.sql").read_text()
                _gather(cte_sql, ctes)
                ctes[alias or file_name] = cte_sql
