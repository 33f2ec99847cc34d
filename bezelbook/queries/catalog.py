"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bezelbook.queries import (
    audits,
    conversions,
    demand,
    lines,
    masters,
    merges,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (lines, conversions, merges, masters, audits, demand, models, streams)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
