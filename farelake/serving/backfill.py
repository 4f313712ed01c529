"""Backfill of the trailing-window rankings for every day of a period, for charting trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from farelake.functions.trip import MORNING_HOUR
from farelake.operators.ranking import top_k_within
from farelake.operators.sequences import trailing_totals
from farelake.operators.zones import ZONE_PAIR
from farelake.periods import REPORTING_WINDOW, SHARED_RIDE_DAYS, WAIT_DAYS, Period
from farelake.plans.daily import count_daily_shared_rides, count_daily_waits
from farelake.plans.wait_cache import (
    WORST_WAIT_ZONES,
    compute_windowed_wait_percentiles,
    wait_ranking_order,
)
from farelake.serving.as_of import waits_at_hour
from farelake.serving.questions import (
    LEADING_PAIRS,
    MIN_SHARED_REQUESTS,
    match_rate_ranking_order,
)
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables


def rank_waits_by_day(
    daily_waits: DataFrame,
    window: Period,
    days: int = WAIT_DAYS,
    hour: int = MORNING_HOUR,
    k: int = WORST_WAIT_ZONES,
) -> DataFrame:
    """Rank zones by wait time as of each date from ``window.start`` to ``window.end``, inclusive."""
    first_as_of = greatest(date_add("pickup_date", 1), lit(window.start))
    last_as_of = least(date_add("pickup_date", days), lit(window.end))
    waits_in_range = waits_at_hour(daily_waits, hour).filter(first_as_of <= last_as_of)
    counts = checkpoint_dataframe(
        waits_in_range.select(
            "pickup_date", "pickup_zone", "wait_seconds", "trip_count"
        )
    )
    zone_days = counts.select("pickup_zone", "pickup_date").distinct()
    zone_stats = compute_windowed_wait_percentiles(
        counts,
        zone_days.withColumn("as_of", explode(sequence(first_as_of, last_as_of))),
        "pickup_zone",
    )
    ranked = top_k_within(zone_stats, ["as_of"], wait_ranking_order(), "zone_rank", k)
    return ranked.select(
        "as_of", "pickup_zone", "zone_rank", "p50", "p90", "sample_size"
    )


def rank_match_rates_by_day(
    daily_counts: DataFrame,
    window: Period,
    days: int = SHARED_RIDE_DAYS,
    min_requests: int = MIN_SHARED_REQUESTS,
    k: int = LEADING_PAIRS,
) -> DataFrame:
    """Rank zone pairs by match rate as of each date from ``window.start`` to ``window.end``, inclusive."""
    is_in_range = Period(
        Period.days_before(window.start, days).start, window.end
    ).holds(col("pickup_date"))
    count_cols = ["shared_requests", "all_matches"]
    match_rates = (
        trailing_totals(
            daily_counts.filter(is_in_range), ZONE_PAIR, "pickup_date", count_cols, days
        )
        .withColumnsRenamed(
            {"window_end": "as_of", "shared_requests": "total_requests"}
        )
        .filter(
            col("as_of").between(window.start, window.end)
            & (col("total_requests") >= min_requests)
        )
        .withColumn("match_rate", try_divide("all_matches", "total_requests"))
    )
    ranked = top_k_within(
        match_rates, ["as_of"], match_rate_ranking_order(), "pair_rank", k
    )
    return ranked.select(
        "as_of", *ZONE_PAIR, "pair_rank", "match_rate", "total_requests"
    )


def rolling_worst_waits(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """For each day of the window, return the 25 zones with the highest 8 AM p90 wait over the prior 30 days."""
    tables = InputTables(spark, data_dir)
    return rank_waits_by_day(
        count_daily_waits(tables.trips, tables.zone_lookup), window
    )


def rolling_shared_leaders(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """For each day of the window, return the 20 zone pairs with the highest match rate over the prior 90 days."""
    tables = InputTables(spark, data_dir)
    return rank_match_rates_by_day(
        count_daily_shared_rides(tables.trips, tables.zone_lookup), window
    )
