"""Reference DuckDB SQL that defines the exact expected results of the built-in queries.

The statements use the most direct formulation (a single ``lag``, a ``<=`` join, all pairs), so they
validate the Spark plans independently. Input tables are read as views of the same name. A
``-- uses: a, b`` directive lists the statements, here or in ``shared``, that a file reads as CTEs.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql_dir = resources.files(__name__)
    sql_file = sql_dir / f"{name}.sql"
    sql = (
        sql_file if sql_file.is_file() else sql_dir / "shared" / sql_file.name
    ).read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_sql_dependencies(dependency.strip(), sql_by_name)
    sql_by_name.setdefault(name, sql)


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
