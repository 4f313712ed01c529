"""As-of queries over exact date ranges rather than whole monthly files.

The as-of date is a query parameter. No stored table depends on it, so none goes stale as time
passes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from farelake.functions.clock import MICROS_PER_SECOND
from farelake.functions.ratios import abs_pct_change
from farelake.functions.trip import MORNING_HOUR
from farelake.operators.percentiles import bounded_percentiles
from farelake.operators.zones import BOROUGH_PAIR
from farelake.periods import (
    DEFAULT_AS_OF,
    REPORTING_WINDOW,
    SHARED_RIDE_DAYS,
    WAIT_DAYS,
    Period,
)
from farelake.plans.aggregate import build_state, get_max_group_rows
from farelake.plans.daily import (
    DAILY_RUSH_TIMES,
    DAILY_SHARED_COUNTS,
    DAILY_WAITS,
    MONTHLY_RUSH_TIMES,
    read_daily_aggregate,
)
from farelake.plans.monthly import FARE_MEDIANS
from farelake.plans.wait_cache import (
    WAIT_PERCENTILES,
    WORST_WAIT_ZONES,
    wait_ranking_order,
)
from farelake.serving import questions
from farelake.serving.answer import Answer
from farelake.store.warehouse import Snapshot

# Minimum sample size per fare cell. Medians over fewer trips are too noisy.
MIN_CELL_TRIPS = 200


def waits_at_hour(daily_waits: DataFrame, hour: int) -> DataFrame:
    """Filter daily wait-time counts to one pickup hour and add ``wait_seconds``."""
    hour_waits = daily_waits.filter(col("hour_of_day") == hour)
    return hour_waits.withColumn("wait_seconds", col("wait_micros") / MICROS_PER_SECOND)


def label_halves(daily_df: DataFrame, window: Period) -> DataFrame:
    """Filter to pickup dates in ``window`` and add ``half``: 1 before the midpoint, otherwise 2."""
    pickup_date = col("pickup_date")
    return daily_df.filter(window.holds(pickup_date)).withColumn(
        "half", when(pickup_date < window.midpoint, 1).otherwise(2)
    )


def rank_fare_cells_as_of(
    snapshot: Snapshot,
    as_of: date,
    min_trips: int = MIN_CELL_TRIPS,
    k: int = questions.HOTSPOT_CELLS,
) -> Answer:
    """Rank fare cells with at least ``min_trips`` trips in the last complete month (question 1).

    The result is empty until that month is ingested.
    """
    period = Period.month_before(as_of)
    cells = snapshot.read(FARE_MEDIANS, [period.first_month]).filter(
        col("trip_count") >= min_trips
    )
    return Answer.top(period, cells.drop("month"), questions.fare_ranking_order(), k)


def rank_waits_as_of(
    snapshot: Snapshot,
    as_of: date,
    days: int = WAIT_DAYS,
    hour: int = MORNING_HOUR,
    k: int = WORST_WAIT_ZONES,
) -> Answer:
    """Rank zones by wait time over the ``days`` full days before ``as_of`` (question 2)."""
    period = Period.days_before(as_of, days)
    waits = waits_at_hour(read_daily_aggregate(snapshot, DAILY_WAITS, period), hour)
    max_zone_rows = get_max_group_rows(snapshot, DAILY_WAITS, period.months)
    zone_stats = bounded_percentiles(
        waits,
        ["pickup_zone"],
        WAIT_PERCENTILES,
        weight="trip_count",
        group_rows=max_zone_rows,
    )
    return Answer.top(period, zone_stats, wait_ranking_order(), k)


def rank_match_rates_as_of(
    snapshot: Snapshot,
    as_of: date,
    days: int = SHARED_RIDE_DAYS,
    min_requests: int = questions.MIN_SHARED_REQUESTS,
    k: int = questions.LEADING_PAIRS,
) -> Answer:
    """Rank zone pairs by shared-ride match rate over the ``days`` full days before ``as_of`` (question 3).

    Every shared ride counts as a match here, requested or not, so a rate can exceed 1.
    """
    period = Period.days_before(as_of, days)
    counts = read_daily_aggregate(snapshot, DAILY_SHARED_COUNTS, period)
    match_rates = questions.compute_match_rates(counts, "all_matches", min_requests)
    return Answer.top(period, match_rates, questions.match_rate_ranking_order(), k)


def _read_rush_times(snapshot: Snapshot, window: Period) -> DataFrame:
    """Read duration counts at daily grain for months split by the window's bounds or midpoint, otherwise monthly."""
    boundaries = (window.start, window.midpoint, window.end)
    partial_months = [
        Period.days_before(boundary, 1).first_month
        for boundary in boundaries
        if boundary.day > 1
    ]
    full_months = [month for month in window.months if month not in partial_months]
    counts = read_daily_aggregate(snapshot, MONTHLY_RUSH_TIMES, window, full_months)
    return (
        counts.union(
            read_daily_aggregate(snapshot, DAILY_RUSH_TIMES, window, partial_months)
        )
        if partial_months
        else counts
    )


def rank_rush_shifts(
    snapshot: Snapshot, window: Period, k: int = questions.SHIFTED_PAIRS
) -> Answer:
    """Rank borough pairs by change in exact median rush-hour duration between the window's halves (question 5).

    No minimum trip count applies. Both halves are computed in one aggregation, whose buffer holds one count
    per distinct duration in whole seconds, regardless of a pair's trip volume.
    """
    durations = label_halves(
        _read_rush_times(snapshot, window).dropna(subset=BOROUGH_PAIR), window
    )
    counts_by_half = {
        half: when(col("half") == half, col("trip_count")) for half in (1, 2)
    }
    medians = [
        percentile("trip_time", 0.5, count).alias(f"med_{half}")
        for half, count in counts_by_half.items()
    ]
    sample_sizes = [
        F.sum(count).alias(f"size_{half}") for half, count in counts_by_half.items()
    ]
    pair_stats = durations.groupBy(*BOROUGH_PAIR).agg(
        *medians, abs_pct_change(*medians).alias("pct_change"), *sample_sizes
    )
    return Answer.top(
        window,
        pair_stats.dropna(subset=["size_1", "size_2"]),
        questions.rush_shift_ranking_order(),
        k,
    )


def surge_hotspots_as_of(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 100 fare cells with at least 200 trips in the last complete month before ``as_of``."""
    return rank_fare_cells_as_of(build_state(spark, data_dir, FARE_MEDIANS), as_of).rows


def worst_waits_as_of(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 25 zones with the highest p90 wait time at 8 AM in the 30 days before ``as_of``."""
    return rank_waits_as_of(build_state(spark, data_dir, DAILY_WAITS), as_of).rows


def shared_ride_leaders_as_of(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 20 high-volume zone pairs with the most shared rides per request in the 90 days before ``as_of``."""
    return rank_match_rates_as_of(
        build_state(spark, data_dir, DAILY_SHARED_COUNTS), as_of
    ).rows


def rush_hour_shift_exact(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return the 10 borough pairs whose median rush-hour duration changed most between the window's halves."""
    return rank_rush_shifts(
        build_state(spark, data_dir, DAILY_RUSH_TIMES, MONTHLY_RUSH_TIMES), window
    ).rows
