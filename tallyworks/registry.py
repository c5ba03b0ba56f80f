"""Query discovery and lookup by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tallyworks import plans, streaming

Query = Callable[..., DataFrame]


def find_queries() -> dict[str, Query]:
    """Find all public plan and streaming functions that require only ``(spark, data_dir)``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def get_query_options(query: Query) -> dict[str, Any]:
    """Return a query's optional parameters and defaults. Keyword-only ones are Python API only."""
    return {
        param.name: param.default
        for param in inspect.signature(query).parameters.values()
        if param.default is not param.empty and param.kind != param.KEYWORD_ONLY
    }


def expected_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = {param.name for param in parameters if param.default is param.empty}
    return required == {"spark", "data_dir"} and not function.__name__.startswith("_")
