"""Deterministic "first" and "last" aggregates. Spark does not guarantee row order, so an ordering column is required."""

from pyspark.sql import Column
from pyspark.sql.functions import max_by, min_by, when


def first_non_null(value: Column, order_by: Column) -> Column:
    """Aggregate function: return the first non-null value, ordered by ``order_by``."""
    return min_by(value, when(value.isNotNull(), order_by))


def last_non_null(value: Column, order_by: Column) -> Column:
    """Aggregate function: return the last non-null value, ordered by ``order_by``."""
    return max_by(value, when(value.isNotNull(), order_by))
