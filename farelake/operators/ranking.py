"""Deterministic ranking and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

_COMPARED_DECIMALS = 6


def round_for_comparison(measure: Column | str) -> Column:
    """Round a measure so that floating-point noise cannot affect a ranking or threshold check."""
    return F.round(measure, _COMPARED_DECIMALS)


def descending_order(measure: Column, tie_breakers: Sequence[str]) -> list[Column]:
    """Build a sort order: the measure descending with nulls first, then tie-breakers ascending with nulls last."""
    return [measure.desc_nulls_first(), *map(asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only its local top ``k``, which avoids a full sort."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for aggregated data, such as monthly aggregates."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_k_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    k: int,
) -> DataFrame:
    """Return each group's top ``k`` rows with their rank. Spark also applies the limit before the shuffle."""
    return rank_within(df, group_cols, order, rank_col).filter(col(rank_col) <= k)
