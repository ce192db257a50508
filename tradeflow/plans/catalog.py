"""Lookup of the predefined queries and their DuckDB reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradeflow.plans import boards, feed, ingest, live, markets, models, rankings


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (rankings, ingest, markets, boards, feed, live, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
