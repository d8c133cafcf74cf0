"""Registry of the queries that run against a data folder."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "traffic.queries",
    "traffic.lookups",
    "visitors.queries",
    "quality.queries",
    "skew.queries",
    "links.queries",
    "taxi.queries",
    "runs.queries",
    "ingest.queries",
    "models.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name. Each takes a SparkSession and a data folder."""
    modules = (importlib.import_module(f"clicklens.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
