"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundflow.queries import (
    analytics,
    jobs,
    models,
    monitoring,
    quality,
    register,
    sources,
    steps,
    streams,
)

QUERY_MODULES = [
    jobs,
    sources,
    quality,
    monitoring,
    register,
    analytics,
    models,
    streams,
    steps,
]


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
