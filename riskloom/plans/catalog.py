"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    audits,
    cleaning,
    estimates,
    models,
    reads,
    runs,
    scans,
    scores,
    streams,
    trends,
    upkeep,
)

_MODULES = (
    runs,
    scans,
    cleaning,
    scores,
    reads,
    audits,
    trends,
    upkeep,
    streams,
    estimates,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
