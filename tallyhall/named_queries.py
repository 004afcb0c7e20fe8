"""Discover named queries: functions that require only ``(spark, data_dir)`` as arguments."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Every public function defined in these modules is a named query.
QUERY_MODULES = (
    "tallyhall.rentals.queries",
    "tallyhall.consulting.queries",
    "tallyhall.lending.queries",
    "tallyhall.quality.queries",
    "tallyhall.plans.queries",
    "tallyhall.streaming.queries",
    "tallyhall.recipes.storage",
    "tallyhall.recipes.selection",
    "tallyhall.recipes.joins",
    "tallyhall.recipes.totals",
    "tallyhall.recipes.sorting",
    "tallyhall.recipes.printing",
    "tallyhall.recipes.calculations",
)


def load_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Import the query modules and return their query functions, keyed by name."""
    return {
        name: member
        for module_name in QUERY_MODULES
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }
