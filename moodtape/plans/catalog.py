"""Discovery of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodtape.plans import (
    backtests,
    history,
    learning,
    market,
    personas,
    posts,
    runs,
    sentiment,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            market,
            posts,
            history,
            sentiment,
            personas,
            signals,
            backtests,
            runs,
            learning,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
