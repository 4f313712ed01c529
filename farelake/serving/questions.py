"""Queries for the five questions, over the latest complete months ingested.

They read only aggregate tables whose size depends on the number of zones and months, never raw trips.
Listing the available months needs no Spark job, so each answer is a single small query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, avg, col, try_divide, when

from farelake.functions.ratios import abs_pct_change, percent_of
from farelake.functions.trip import licensee_name
from farelake.operators.ranking import round_for_comparison, descending_order
from farelake.operators.zones import BOROUGH_PAIR, ZONE_PAIR
from farelake.periods import REPORTING_WINDOW, SHARED_RIDE_DAYS, Period
from farelake.plans.aggregate import build_state, write_aggregates
from farelake.plans.monthly import (
    FARE_CELL,
    FARE_MEDIANS,
    PAY_TOTALS,
    RUSH_MEDIANS,
    SHARED_COUNTS,
    WAIT_VALUES,
)
from farelake.plans.wait_cache import (
    WAIT_CACHE,
    WORST_WAIT_ZONES,
    compute_wait_percentiles,
    rebuild_wait_cache,
    read_wait_counts,
    wait_ranking_order,
)
from farelake.serving.answer import Answer
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Snapshot, Warehouse

# Top-k limit for each ranking.
HOTSPOT_CELLS = 100
LEADING_PAIRS = 20
SHIFTED_PAIRS = 10

# Minimum sample sizes. Below these, a rate or a median is too noisy to rank.
MIN_SHARED_REQUESTS = 500
MIN_TRIPS_PER_HALF = 100

# Borough value that the zone lookup uses for locations outside the city.
NO_BOROUGH = "N/A"


def fare_ranking_order() -> list[Column]:
    """Return the sort order for ranking fare cells."""
    return descending_order(round_for_comparison("median_dollars_per_mile"), FARE_CELL)


def match_rate_ranking_order() -> list[Column]:
    """Return the sort order for ranking zone pairs by match rate."""
    return descending_order(col("match_rate"), ZONE_PAIR)


def rush_shift_ranking_order() -> list[Column]:
    """Return the sort order for ranking borough pairs. An increase from a median of zero sorts first."""
    return descending_order(round_for_comparison("pct_change"), BOROUGH_PAIR)


def with_pay_share(totals: DataFrame) -> DataFrame:
    """Add ``driver_pay_pct``: ``driver_pay`` as a percentage of ``gross_fare``."""
    return totals.withColumn(
        "driver_pay_pct", percent_of(col("driver_pay"), col("gross_fare"))
    )


def compute_match_rates(
    counts: DataFrame, matches_col: str, min_requests: int
) -> DataFrame:
    """Compute ``match_rate`` and ``total_requests`` for each zone pair with at least ``min_requests`` requests."""
    total_requests = F.sum("shared_requests")
    return (
        counts.groupBy(*ZONE_PAIR)
        .agg(
            try_divide(F.sum(matches_col), total_requests).alias("match_rate"),
            total_requests.alias("total_requests"),
        )
        .filter(col("total_requests") >= min_requests)
    )


def compare_halves(df: DataFrame) -> DataFrame:
    """Pivot the two halves of a period into one row per borough pair, with the absolute percentage change.

    ``df`` must have ``half`` (1 or 2), ``median_time`` and ``sample_size`` columns. Multiple rows for one
    half are combined as the unweighted mean of their medians. Pairs missing either half are dropped.
    """

    def value_for_half(half: int, column: str) -> Column:
        return when(col("half") == half, col(column))

    medians = [avg(value_for_half(half, "median_time")) for half in (1, 2)]
    return (
        df.groupBy(*BOROUGH_PAIR)
        .agg(
            medians[0].alias("med_1"),
            medians[1].alias("med_2"),
            abs_pct_change(*medians).alias("pct_change"),
            F.sum(value_for_half(1, "sample_size")).alias("size_1"),
            F.sum(value_for_half(2, "sample_size")).alias("size_2"),
        )
        .dropna(subset=["size_1", "size_2"])
    )


def filter_reliable_pairs(
    pairs: DataFrame, min_trips: int = MIN_TRIPS_PER_HALF
) -> DataFrame:
    """Filter to borough pairs within the city that have at least ``min_trips`` trips in each half."""
    in_city = (col("pickup_borough") != NO_BOROUGH) & (
        col("dropoff_borough") != NO_BOROUGH
    )
    return pairs.filter(
        in_city & (col("size_1") >= min_trips) & (col("size_2") >= min_trips)
    )


def _months_to_period(months: Sequence[str]) -> Period | None:
    return Period.of_months(months[0], months[-1]) if months else None


def dearest_cells(state: Snapshot, k: int = HOTSPOT_CELLS) -> Answer:
    """Question 1: return the latest month's top ``k`` fare cells by median fare per mile."""
    latest_months = state.months(FARE_MEDIANS)[-1:]
    return Answer.top(
        _months_to_period(latest_months),
        state.read(FARE_MEDIANS, latest_months).drop("month"),
        fare_ranking_order(),
        k,
    )


def longest_waits(state: Snapshot, k: int = WORST_WAIT_ZONES) -> Answer:
    """Question 2: return the top ``k`` zones by 90th-percentile morning wait, from the wait cache."""
    cache = state.read(WAIT_CACHE)
    month_range = cache.select("start_month", "end_month").first()
    return Answer.top(
        _months_to_period(month_range or ()),
        cache.drop("start_month", "end_month"),
        wait_ranking_order(),
        k,
    )


def best_matching_pairs(
    state: Snapshot,
    days: int = SHARED_RIDE_DAYS,
    min_requests: int = MIN_SHARED_REQUESTS,
    k: int = LEADING_PAIRS,
) -> Answer:
    """Question 3: return the top ``k`` zone pairs by shared-ride match rate.

    Covers the latest month with a request, plus a lookback of ``days`` from its start, in whole months.
    """
    months = state.months(SHARED_COUNTS)
    period = Period.months_reaching_back(months[-1], days) if months else None
    counts = state.read(SHARED_COUNTS, period.months_among(months) if period else ())
    return Answer.top(
        period,
        compute_match_rates(counts, "shared_matches", min_requests),
        match_rate_ranking_order(),
        k,
    )


def pay_shares(state: Snapshot, window: Period | None = None) -> Answer:
    """Question 4: return gross fare, driver pay and pay share per month and licensee, within ``window`` if given."""
    months = state.months(PAY_TOTALS)
    totals = state.read(PAY_TOTALS, window.months_among(months) if window else months)
    company = licensee_name(col("hvfhs_license_num")).alias("company")
    report = with_pay_share(
        totals.select("month", "hvfhs_license_num", company, "gross_fare", "driver_pay")
    )
    sort_order = [asc("month"), asc_nulls_last("hvfhs_license_num")]
    return Answer(
        window or _months_to_period(months), report.orderBy(*sort_order), sort_order
    )


def rush_shifts(state: Snapshot) -> DataFrame:
    """Compare each borough pair's rush-hour duration between the earlier and later months.

    The ingested months are split into two halves; if the count is odd, the later half gets the extra month.
    Each half's duration is the mean of its monthly medians.
    """
    months = state.months(RUSH_MEDIANS)
    half = when(col("month").isin(months[: len(months) // 2]), 1).otherwise(2)
    return compare_halves(state.read(RUSH_MEDIANS).withColumn("half", half))


def biggest_rush_shifts(
    state: Snapshot, min_trips: int = MIN_TRIPS_PER_HALF, k: int = SHIFTED_PAIRS
) -> Answer:
    """Question 5: return the top ``k`` borough pairs by change in rush-hour duration from earlier to later months."""
    pairs = filter_reliable_pairs(rush_shifts(state), min_trips)
    return Answer.top(
        _months_to_period(state.months(RUSH_MEDIANS)),
        pairs,
        rush_shift_ranking_order(),
        k,
    )


def pair_match_rates(
    state: Snapshot, period: Period, min_requests: int = MIN_SHARED_REQUESTS
) -> DataFrame:
    """Compute match rates for zone pairs that meet ``min_requests``, over the months overlapping ``period``."""
    counts = state.read(SHARED_COUNTS, period.months_among(state.months(SHARED_COUNTS)))
    return compute_match_rates(counts, "shared_matches", min_requests)


def hourly_waits(state: Snapshot, period: Period) -> DataFrame:
    """Compute exact wait percentiles per zone and hour, across all months overlapping ``period``."""
    return compute_wait_percentiles(
        read_wait_counts(state, period), ["pickup_zone", "hour_of_day"]
    )


def surge_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's top 100 fare cells by median fare per mile."""
    return dearest_cells(build_state(spark, data_dir, FARE_MEDIANS)).rows


def worst_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 zones by 90th-percentile wait at 8 AM over the latest months."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "waits")
    with warehouse.update() as update:
        write_aggregates(
            update, [WAIT_VALUES], tables.trips, tables.zone_lookup, months=()
        )
        rebuild_wait_cache(update)
    return longest_waits(warehouse.snapshot()).rows


def shared_ride_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-volume zone pairs by shared-ride match rate over the latest months."""
    return best_matching_pairs(build_state(spark, data_dir, SHARED_COUNTS)).rows


def driver_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver pay as a share of gross fare for every month and licensee."""
    return pay_shares(build_state(spark, data_dir, PAY_TOTALS)).rows


def rush_hour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 borough pairs whose rush-hour duration changed most from earlier to later months."""
    return biggest_rush_shifts(build_state(spark, data_dir, RUSH_MEDIANS)).rows


def wait_percentiles(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return the median and 90th-percentile wait for every zone and hour, unranked."""
    return hourly_waits(build_state(spark, data_dir, WAIT_VALUES), period)


def match_rates(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return the shared-ride match rate for every zone pair with at least 500 requests, unranked."""
    return pair_match_rates(build_state(spark, data_dir, SHARED_COUNTS), period)


def half_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough pair's rush-hour duration in both halves, unranked and with no minimum sample size."""
    return rush_shifts(build_state(spark, data_dir, RUSH_MEDIANS))
