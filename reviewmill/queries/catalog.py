"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewmill.queries import (
    control,
    crawl,
    documents,
    landing,
    loading,
    models,
    reviews,
    stages,
    streams,
    summaries,
)

_QUERY_MODULES = (
    control,
    crawl,
    documents,
    landing,
    loading,
    models,
    reviews,
    stages,
    streams,
    summaries,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
