"""Registry of all named queries, discovered from the modules that define them."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybrief.plans import (
    audience,
    ctr,
    growth,
    logs,
    messenger,
    models,
    posts,
    publishing,
    quality,
    reports,
    sketches,
    steps,
    streams,
    users,
)

Query = Callable[..., DataFrame]

_TOPICS = (
    reports,
    publishing,
    logs,
    quality,
    audience,
    growth,
    users,
    posts,
    ctr,
    messenger,
    sketches,
    models,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query with its default dates, or None if it has no SQL equivalent."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
