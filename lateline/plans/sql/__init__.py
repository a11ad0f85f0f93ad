"""DuckDB reference queries that the tests use to verify job output.

They favor clarity over speed and expect each input table as a view of the same name. A file
declares its dependencies in a `-- uses: a, b` line. Queries in `shared` have no corresponding job.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a query and its transitive dependencies, keyed by name, with dependencies first."""
    file = files(__name__) / f"{name}.sql"
    if not file.is_file():
        file = files(__name__) / "shared" / f"{name}.sql"
    sql = file.read_text(encoding="utf-8")
    queries = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: sql}


def build_statement(name: str) -> str:
    """Build a job's complete SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
