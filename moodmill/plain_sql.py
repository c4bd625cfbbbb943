"""DuckDB SQL reference queries that the tests compare job results against.

Each job's query is stored next to its module as NAME.sql and may use the shared CTEs in `plain_sql.sql`.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_plain_sql(job: Callable) -> bool:
    """Return whether `job` has a reference query. Estimation, trained-model and file layout jobs do not."""
    return _get_sql_file(job).is_file()


def plain_sql(job: Callable) -> str:
    """Return the self-contained reference query for `job`, which reads views named after the input tables."""
    return with_shared_ctes(_get_sql_file(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTE definitions to `query`."""
    shared_ctes = (
        resources.files(__package__)
        .joinpath("plain_sql.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def _get_sql_file(job: Callable) -> Traversable:
    return resources.files(job.__module__.rpartition(".")[0]).joinpath(
        f"{job.__name__}.sql"
    )
