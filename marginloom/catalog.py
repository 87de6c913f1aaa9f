"""Catalog of the library's queries and their SQL definitions.

A query is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. If it can be expressed in SQL,
the statement is stored next to it as ``sql/<query>.sql``, in DuckDB's dialect, referencing the input tables by name.
The SQL is the reference implementation for the Spark code, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "reports", "audits", "models", "streaming")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in the order of ``PACKAGES``."""
    registry = {}
    for package in PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"marginloom.{package}").__path__
        ):
            registry |= discover_queries(
                importlib.import_module(f"marginloom.{package}.{module_info.name}")
            )
    return registry


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries defined in a module, keyed by name."""
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: func
        for name, func in functions.items()
        if func.__module__ == module.__name__ and _is_query(func)
    }


def _is_query(func: Callable[..., object]) -> bool:
    signature = inspect.signature(func)
    takes_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_helper = func.__name__.startswith(("_", "load_"))
    return takes_data_dir and signature.return_annotation is DataFrame and not is_helper


@cache
def sql_sources() -> dict[str, str]:
    """Return the text of every SQL definition, keyed by name."""
    sql_dirs = (
        resources.files(f"marginloom.{package}") / "sql" for package in PACKAGES
    )
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def build_sql_statement(name: str) -> str:
    """Build a runnable statement for a SQL definition, including its ``-- uses:`` dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def add_dependencies(query_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_sources()[query_name]):
            for dependency in line.split(", "):
                add_dependencies(dependency)
                dependencies.setdefault(dependency, sql_sources()[dependency])

    add_dependencies(name)
    if not dependencies:
        return sql_sources()[name]
    ctes = ",\n".join(
        f"{dependency} AS (\n{sql})" for dependency, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_sources()[name]})"
