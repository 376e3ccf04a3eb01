"""Reference implementations of the queries in DuckDB SQL, used by the tests to validate the Spark jobs.

The statements favour readability over scalability. Each is stored in ``sql/<name>.sql`` and can declare
dependencies with a ``-- needs: a, b`` line, which makes those statements available as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained query over the landed tables, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- needs: (.+)$", sql, flags=re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
