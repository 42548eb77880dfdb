"""Catalog of the library's queries and their reference SQL.

A query is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. If it can be
expressed in plain SQL, a DuckDB version lives in ``<name>.sql`` next to its module. The library
never runs that SQL; the tests use it as an independent reference implementation.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "market",
    "indicators",
    "intraday",
    "streaming",
    "models",
)

_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"-- include (\w+)")


@cache
def all_queries() -> dict[str, QueryFunction]:
    """Discover all queries and return them keyed by name, in package order."""
    modules = (
        importlib.import_module(f"{__package__}.{package}.{module_info.name}")
        for package in QUERY_PACKAGES
        for module_info in pkgutil.iter_modules([str(_ROOT / package)])
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_query)
        if function.__module__ == module.__name__
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Read ``<name>.sql``, recursively expanding ``-- include <other>`` directives."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.rglob("*.sql")}


def _is_query(member: object) -> bool:
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return inspect.isfunction(member) and member.__annotations__ == signature
