"""Registry of all queries by name, with reference SQL for many of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    arima,
    cleaning,
    demand,
    exploration,
    loading,
    master,
    naive,
    quality,
    runs,
    selection,
    streams,
    trees,
)

QUERY_MODULES = (
    quality,
    cleaning,
    loading,
    streams,
    master,
    exploration,
    demand,
    naive,
    arima,
    selection,
    runs,
    trees,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_FILES / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL over the tables of a data folder. Tests compare the two results.

    A file whose first line is ``-- uses: a, b`` can reference those files as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_FILES / f"{cte_name}.sql").read_text(encoding="utf-8")
            if uses_match := re.match(r"-- uses: (.*)", sql):
                for dependency in uses_match[1].split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
