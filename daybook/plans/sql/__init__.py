"""DuckDB SQL reference implementations of the entry points, used for comparison in tests.

Each file contains one SELECT and is named after its result. A query can reference the input tables
and other queries by name. The queries favour readability over scalability.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the available queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def get_query_sql(name: str) -> str:
    """Return the named query as a single statement that depends only on the input tables."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    query_names, dependencies = set(names()), {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in query_names and name not in dependencies:
                body = (
                    resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
                )
                resolve_dependencies(body)
                dependencies[name] = body

    resolve_dependencies(statement)
    ctes = [
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in dependencies.items()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement}\n)"])
        + "\nSELECT * FROM result"
    )
