"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaywatch.plans import (
    alerts,
    cycle,
    dashboard,
    incremental,
    learning,
    loading,
    models,
    network,
    quality,
    reports,
    streams,
)

_MODULES = (
    loading,
    models,
    incremental,
    cycle,
    dashboard,
    quality,
    alerts,
    reports,
    streams,
    network,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
