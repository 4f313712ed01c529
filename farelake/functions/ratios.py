"""Ratio expressions that return null instead of raising an error on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return try_divide(100 * part, total)


def abs_pct_change(before: Column, after: Column) -> Column:
    """Return the absolute percentage change from ``before`` to ``after``."""
    return F.abs(percent_of(after - before, before))
