"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthline import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed and sorted by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
