"""Registry mapping query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macroloom.queries import (
    cycles,
    features,
    feed,
    research,
    series,
    streams,
    syncing,
    usage,
    var,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        syncing,
        feed,
        research,
        features,
        series,
        var,
        cycles,
        usage,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
