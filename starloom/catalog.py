"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental import queries as incremental
from starloom.jobs import queries as jobs
from starloom.models import queries as models
from starloom.plans import queries as plans
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, jobs, incremental, quality, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
