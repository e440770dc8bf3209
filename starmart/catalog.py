"""Registry of built-in queries by name. Each takes a SparkSession and a landed source directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import queries as analytics
from starmart.model import queries as model
from starmart.plans import queries as plans
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.sources import queries as sources
from starmart.streaming import queries as streaming
from starmart.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        model,
        quality,
        warehouse,
        reports,
        analytics,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
