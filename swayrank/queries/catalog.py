"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swayrank.queries import (
    crawl,
    history,
    models,
    preparation,
    rankings,
    scores,
    steps,
    streams,
    structure,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    crawl,
    preparation,
    steps,
    rankings,
    scores,
    structure,
    history,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
