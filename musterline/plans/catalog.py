"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from musterline.plans import (
    activity,
    cache,
    estimates,
    feed_quality,
    gauges,
    history,
    ingest,
    outfits,
    stages,
    streams,
    tracker,
)

_MODULES = (
    tracker,
    ingest,
    cache,
    gauges,
    history,
    activity,
    outfits,
    feed_quality,
    streams,
    estimates,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
