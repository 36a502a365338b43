"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklight.plans import (
    backlog,
    feeds,
    maps,
    predictions,
    proximity,
    schedule,
    scoring,
    service,
    streams,
    topic,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scoring,
    proximity,
    zones,
    feeds,
    topic,
    backlog,
    schedule,
    service,
    maps,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
