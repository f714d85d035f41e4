"""Independent reference implementations of many jobs, as DuckDB SQL over the input tables.

``<name>.sql`` implements the job of that name, or a step shared by several jobs. An optional first
line, ``-- uses: a, b``, declares other queries to read as tables. The tests compare each job with
its reference query; the queries favour obvious correctness over scalability.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query(name: str) -> str:
    """Load the named query with its dependencies included as CTEs."""
    return expand_ctes(_read_sql_file(name))


def expand_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()


def _resolve_dependencies(query: str) -> list[str]:
    first_line = query.splitlines()[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(", ")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql_file(name)), name]
        )
    )
