"""Aggregate expressions whose results are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowest(*columns: str) -> Column:
    """Return a struct of `columns` from the group's minimum row, compared column by column with nulls last.

    Unlike a ranking window, this uses map-side aggregation, so even a skewed group shuffles one row per task.
    """
    sort_keys = [key for name in columns for key in (F.isnull(name), F.col(name))]
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
