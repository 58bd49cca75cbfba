"""Look up the built-in queries and their equivalent SQL by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = (
    "feeds",
    "plans",
    "models",
    "analytics",
    "monitoring",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module. All take ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(f"cityflow.{pkg}.queries") for pkg in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has equivalent SQL. Approximate and ML queries do not."""
    return name in _sql_files()


def equivalent_sql(name: str) -> str:
    """Return a query's DuckDB SQL, which expects a UTC session and views named after the tables.

    Each ``{{name}}`` placeholder in a SQL file expands to the query in the file of that name.
    """
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
