"""Discovery of built-in queries so that they can be listed and run by name."""

import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot import queries

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all functions in this package whose first parameters are ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module_info.name and parameters[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def result_sql(query: Query) -> str | None:
    """Return the query's reference SQL (``<QUERY_NAME>_SQL`` in the same module), or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def stores_output(query: Query) -> bool:
    return "output_dir" in inspect.signature(query).parameters
