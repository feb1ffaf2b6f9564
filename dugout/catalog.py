"""Query discovery. A query is a public function in a query module that takes ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from dugout import plans, streaming


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all football queries, keyed by name and ordered by module."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(import_module(module_info.name))
    return queries
