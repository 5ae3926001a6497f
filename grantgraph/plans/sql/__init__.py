"""DuckDB reference queries used by the tests to verify jobs that produce exact results.

Each file holds one statement over the tables of a data folder. An optional first line ``-- uses: a, b``
declares its dependencies: other files whose results it reads as tables.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a job has a reference query."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a job's reference query, with its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        if query.startswith(_USES_DIRECTIVE):
            for dependency in (
                query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, query)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
