"""DuckDB reference SQL that the tests use to verify query results.

Each file holds one statement over the input tables. It may depend on other statements, which it
declares in a ``-- uses: first, second`` line.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def build_statement(name: str, raw_rows: str | None = None) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs.

    If ``raw_rows`` names another statement, its result replaces the raw table.
    """
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    if raw_rows is not None:
        ctes = ctes.replace("FROM raw_performances", "FROM raw_rows")
        ctes = f"raw_rows AS (\n{build_statement(raw_rows)}),\n{ctes}"
    return f"WITH {ctes}\nSELECT * FROM {name}"
