"""Build CASE expressions from code and threshold mappings."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tallyhall.functions.columns import ColumnOrName, as_column


def decode(code: ColumnOrName, mapping: Mapping[Any, Any], default: Any) -> Column:
    """Map a code to its label, returning ``default`` for unknown and null codes."""
    code = as_column(code)
    return _build_case_when(
        ((code == key, label) for key, label in mapping.items()), default
    )


def label_by_threshold(
    value: ColumnOrName, thresholds: Mapping[Any, Any], default: Any
) -> Column:
    """Return the label of the highest threshold at or below ``value``, or ``default`` if none."""
    value = as_column(value)
    bounds_desc = sorted(thresholds, reverse=True)
    return _build_case_when(
        ((value >= bound, thresholds[bound]) for bound in bounds_desc), default
    )


def _build_case_when(branches: Iterable[tuple[Column, Any]], default: Any) -> Column:
    case = None
    for condition, result in branches:
        case = when(condition, result) if case is None else case.when(condition, result)
    return lit(default) if case is None else case.otherwise(default)
