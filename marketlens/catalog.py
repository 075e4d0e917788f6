"""Registry of runnable queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.dashboard import queries as dashboard
from marketlens.insights import queries as insights
from marketlens.jobs import queries as jobs
from marketlens.learning import queries as learning
from marketlens.plans import queries as plans
from marketlens.sources import queries as sources
from marketlens.streaming import queries as streaming

# Every public function in a ``queries`` module takes a SparkSession and a tables directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (sources, plans, dashboard, jobs, streaming, insights, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
