"""Load DuckDB reference SQL that independently computes expected results from the input tables.

A query's reference SQL is the ``.sql`` file of the same name next to its module. A directive such
as ``-- uses: plans/taxi/zone_daily_stats`` includes another file as a CTE named after that file.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (\S+)$", re.MULTILINE)


def get_expected_sql(query: Callable[..., object]) -> str | None:
    """Return the SQL for a query's exact result, or None if it has no SQL equivalent."""
    subpackages = query.__module__.split(".")[1:-1]
    path = "/".join([*subpackages, query.__name__])
    return (
        load_sql(path) if files(__package__).joinpath(f"{path}.sql").is_file() else None
    )


def load_sql(path: str) -> str:
    """Combine a packaged SQL file and its dependencies into a single statement using CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(sql_path: str) -> None:
        sql = files(__package__).joinpath(f"{sql_path}.sql").read_text(encoding="utf-8")
        for dependency in _USES_DIRECTIVE_PATTERN.findall(sql):
            add_cte(dependency)
        ctes.setdefault(sql_path.rpartition("/")[2], sql)

    add_cte(path)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {path.rpartition('/')[2]}"
