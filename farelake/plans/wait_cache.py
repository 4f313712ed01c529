"""Materialized result of the wait-time query.

Computing percentiles across several months is the only expensive step in the five questions, so it
runs once after each ingest and its small result is cached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from farelake.functions.trip import MORNING_HOUR
from farelake.operators.percentiles import (
    PercentileSpec,
    exact_percentiles,
    pooled_percentiles,
)
from farelake.operators.ranking import round_for_comparison, descending_order, top_k
from farelake.periods import WAIT_DAYS, Period
from farelake.plans.monthly import WAIT_VALUES
from farelake.session import checkpoint_dataframe
from farelake.store.warehouse import Snapshot, Table, Transaction

WORST_WAIT_ZONES = 25
WAIT_PERCENTILES = PercentileSpec(
    "wait_seconds", {"p50": 0.5, "p90": 0.9}, count="sample_size"
)

WAIT_CACHE = Table(
    "wait_cache",
    "pickup_zone string, p50 double, p90 double, sample_size bigint, start_month string, end_month string",
    monthly=False,
)


def compute_wait_percentiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``p50``, ``p90`` and ``sample_size`` per group from ``wait_seconds`` weighted by ``trip_count``."""
    return exact_percentiles(counts, keys, WAIT_PERCENTILES, weight="trip_count")


def compute_windowed_wait_percentiles(
    counts: DataFrame, windows: DataFrame, location_col: str
) -> DataFrame:
    """Compute exact wait percentiles per ``location_col`` and ``as_of`` over overlapping windows.

    ``windows`` lists the ``pickup_date`` values in each window. Daily bin counts are replicated to their windows,
    but an individual wait time is replicated only to windows with a target rank near it.
    """
    window_keys = [location_col, "as_of"]
    daily_keys = [location_col, "pickup_date"]
    return pooled_percentiles(
        counts,
        checkpoint_dataframe(windows),
        window_keys,
        WAIT_PERCENTILES,
        weight="trip_count",
        part=daily_keys,
    )


def wait_ranking_order() -> list[Column]:
    """Return the sort order for ranking zones: ``p90`` descending, with ties broken by zone name."""
    return descending_order(round_for_comparison("p90"), ["pickup_zone"])


def read_wait_counts(snapshot: Snapshot, period: Period) -> DataFrame:
    """Read the wait-time counts of the files whose months overlap ``period``."""
    return snapshot.read(WAIT_VALUES, period.months_among(snapshot.months(WAIT_VALUES)))


def rebuild_wait_cache(
    txn: Transaction,
    hour: int = MORNING_HOUR,
    days: int = WAIT_DAYS,
    k: int = WORST_WAIT_ZONES,
) -> None:
    """Overwrite the cache with the ``k`` zones with the longest waits at ``hour``, plus the month range covered.

    The range is the whole months covering the latest month with wait data and ``days`` days before its start.
    """
    months = txn.months(WAIT_VALUES)
    if not months:
        txn.replace_table(WAIT_CACHE, txn.read(WAIT_CACHE).limit(0))
        return
    period = Period.months_reaching_back(months[-1], days)
    zone_stats = compute_wait_percentiles(
        read_wait_counts(txn, period).filter(col("hour_of_day") == hour),
        ["pickup_zone"],
    )
    period_cols = {
        "start_month": lit(period.first_month),
        "end_month": lit(period.last_month),
    }
    txn.replace_table(
        WAIT_CACHE, top_k(zone_stats, wait_ranking_order(), k).withColumns(period_cols)
    )
