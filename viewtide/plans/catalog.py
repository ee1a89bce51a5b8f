"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtide.plans import (
    audits,
    batch,
    channels,
    connected,
    estimates,
    ingest,
    live,
    search,
    serving,
    speed,
    trends,
    upkeep,
    videos,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    batch,
    upkeep,
    speed,
    live,
    connected,
    serving,
    channels,
    videos,
    trends,
    search,
    audits,
    estimates,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
