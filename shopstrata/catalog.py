"""Registry of standalone queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.analyses import queries as analyses
from shopstrata.dimensions import queries as dimensions
from shopstrata.facts import queries as facts
from shopstrata.ingest import queries as ingest
from shopstrata.plans import queries as plans
from shopstrata.reports import queries as reports
from shopstrata.serving import queries as serving
from shopstrata.streaming import queries as streaming
from shopstrata.summaries import queries as summaries

_MODULES = (
    plans,
    streaming,
    serving,
    ingest,
    dimensions,
    facts,
    summaries,
    reports,
    analyses,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
