"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.queries import (
    billing,
    business,
    dashboard,
    demand,
    estimates,
    fleet,
    flows,
    layers,
    predictions,
    quality,
    spatial,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    layers,
    business,
    dashboard,
    quality,
    billing,
    spatial,
    flows,
    demand,
    fleet,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
