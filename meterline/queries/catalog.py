"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.queries import (
    coverage,
    delivery,
    energy,
    estimates,
    faults,
    filling,
    models,
    publishing,
    stages,
    storage,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (stages, storage, publishing, streams)
_REPORT_MODULES = (
    upkeep,
    filling,
    energy,
    coverage,
    faults,
    delivery,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_JOB_MODULES, *_REPORT_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
