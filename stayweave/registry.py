"""Registry of predefined hotel queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from itertools import chain
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from stayweave import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(
    module_names: tuple[str, ...] = ("queries", "steps")
) -> dict[str, Query]:
    """Collect the public functions defined in ``plans`` and ``streaming`` submodules with the given names."""
    queries = {}
    packages = (
        walk_packages(root.__path__, f"{root.__name__}.") for root in (plans, streaming)
    )
    for module in chain.from_iterable(packages):
        if module.name.rpartition(".")[2] in module_names:
            for name, query in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if query.__module__ == module.name and not name.startswith("_"):
                    queries[name] = query
    return queries
