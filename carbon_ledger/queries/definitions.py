"""Reference SQL definitions of the queries, to run in DuckDB with the raw tables registered as views.

The files in `sql` favour readability over performance. A file may depend on others, which it declares in a line that
starts with `-- uses:`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("carbon_ledger.queries") / "sql"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = _collect_dependencies(name, {})
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    ):
        if dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql
    return ctes
