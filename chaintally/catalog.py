"""The ready-made queries, each a function of a session and a folder of tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    "plans.intake.queries",
    "plans.history.queries",
    "plans.rewards.queries",
    "plans.rewards.stages",
    "plans.maintenance.queries",
    "plans.accounting.queries",
    "plans.valuation.queries",
    "plans.programs.queries",
    "plans.audits.queries",
    "plans.graph.queries",
    "plans.sketches.queries",
    "plans.models.queries",
    "streaming.queries",
]


def get_all_queries() -> dict[str, Query]:
    """Every query by name: the public functions of the ``queries`` modules."""
    modules = (importlib.import_module(f"chaintally.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
