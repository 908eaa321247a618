"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

from corpledger import plans

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"{package}.queries") for package in _list_query_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_names() -> list[str]:
    """List the queries and shared CTEs that have a ``.sql`` file."""
    return sorted(_load_sql_files())


def build_duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement for ``name``. Expects views named after the raw tables."""
    return prepend_shared_ctes(_load_sql_files()[name])


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the dependencies declared in ``-- uses:`` comments to ``sql`` as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(sql))
    if not cte_names:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})" for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
