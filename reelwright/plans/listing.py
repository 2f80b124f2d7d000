"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwright.plans.ingest import extracts, loads
from reelwright.plans.recommenders import neighbours, preparation, requests, runs
from reelwright.plans.reports import dashboard, lookups
from reelwright.plans.retrieval import indexing, searching
from reelwright.plans.streams import flows

_QUERY_MODULES = (
    extracts,
    loads,
    dashboard,
    lookups,
    preparation,
    neighbours,
    runs,
    requests,
    indexing,
    searching,
    flows,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
