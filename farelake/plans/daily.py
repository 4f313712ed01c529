"""Pre-aggregates by pickup date, which support exact queries over any date range.

Each partition still corresponds to one monthly file. A late-arriving trip keeps its pickup date but is
stored in its file's partition, so a correction overwrites one partition. Partitions are sub-partitioned
by pickup month, so a date-range query reads only the matching months, regardless of source file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array, struct, trunc

from farelake.functions import clock, trip
from farelake.operators.zones import (
    BOROUGH_PAIR,
    ZONE_PAIR,
    join_pickup_zone,
    join_zone_pair,
)
from farelake.periods import Period
from farelake.plans.aggregate import Aggregate, build_state
from farelake.plans.monthly import trip_count
from farelake.store.warehouse import Snapshot

_DAILY_KEYS = ("month", "pickup_date")
_PICKUP_MONTH = "pickup_month"


def daily_aggregate(
    name: str, schema: str, plan: Callable[[DataFrame, DataFrame], DataFrame], **options
) -> Aggregate:
    """Define an aggregate sub-partitioned by pickup month. ``plan`` must produce a ``pickup_date`` column."""

    def plan_with_pickup_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
        return plan(trips, zones).withColumn(
            _PICKUP_MONTH, clock.month_of(col("pickup_date"))
        )

    return Aggregate(
        name,
        f"{schema}, {_PICKUP_MONTH} string",
        split_by=_PICKUP_MONTH,
        plan=plan_with_pickup_month,
        **options,
    )


def read_daily_aggregate(
    snapshot: Snapshot,
    table: Aggregate,
    period: Period,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read the rows with a pickup date in ``period``, and in ``months`` if given, pruning other pickup months."""
    df = snapshot.read(table, splits=period.months if months is None else months)
    return df.filter(period.holds(col("pickup_date"))).drop(_PICKUP_MONTH)


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.filter(col("pickup_datetime").isNotNull()).withColumn(
        "pickup_date", trip.pickup_date()
    )


def count_daily_waits(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per day, pickup zone, hour and wait time in microseconds."""
    wait_micros = clock.micros_between(col("request_datetime"), col("pickup_datetime"))
    return (
        join_pickup_zone(_with_pickup_date(trips).filter(trip.has_valid_wait()), zones)
        .groupBy(
            *_DAILY_KEYS,
            "pickup_zone",
            trip.pickup_hour().alias("hour_of_day"),
            wait_micros.alias("wait_micros"),
        )
        .agg(trip_count())
    )


def count_daily_shared_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count shared-ride requests, all matches and requested matches per day and zone pair."""
    is_requested = trip.is_shared_request()
    is_matched = trip.is_shared_match()
    return (
        join_zone_pair(
            _with_pickup_date(trips).filter(is_requested | is_matched), zones
        )
        .groupBy(*_DAILY_KEYS, *ZONE_PAIR)
        .agg(
            count_if(is_requested).alias("shared_requests"),
            count_if(is_matched).alias("all_matches"),
            count_if(is_requested & is_matched).alias("requested_matches"),
        )
    )


def count_daily_rush_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rush-hour trips per day, borough pair and duration."""
    rush_trips = join_zone_pair(
        _with_pickup_date(trips).filter(trip.is_timed_rush_trip()), zones
    )
    return rush_trips.groupBy(*_DAILY_KEYS, *BOROUGH_PAIR, "trip_time").agg(
        trip_count()
    )


def count_monthly_rush_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rush-hour durations with ``pickup_date`` truncated to the month, so long periods read far fewer rows."""
    rush_trips = join_zone_pair(
        _with_pickup_date(trips).filter(trip.is_timed_rush_trip()), zones
    )
    month_start = trunc("pickup_date", "month").alias("pickup_date")
    return rush_trips.groupBy("month", month_start, *BOROUGH_PAIR, "trip_time").agg(
        trip_count()
    )


_RUSH_TIMES_SCHEMA = "month string, pickup_date date, pickup_borough string, dropoff_borough string, trip_time bigint, trip_count bigint"

DAILY_WAITS = daily_aggregate(
    "daily_waits",
    "month string, pickup_date date, pickup_zone string, hour_of_day int,"
    " wait_micros bigint, trip_count bigint",
    sorted_by=("hour_of_day", "pickup_date"),
    group=("pickup_zone", "hour_of_day"),
    plan=count_daily_waits,
)
DAILY_SHARED_COUNTS = daily_aggregate(
    "daily_shared_counts",
    "month string, pickup_date date, pickup_zone string, dropoff_zone string,"
    " shared_requests bigint, all_matches bigint, requested_matches bigint",
    sorted_by=("pickup_date",),
    compact=True,
    plan=count_daily_shared_rides,
)
DAILY_RUSH_TIMES = daily_aggregate(
    "daily_rush_times",
    _RUSH_TIMES_SCHEMA,
    count_daily_rush_times,
    sorted_by=("pickup_date",),
)
MONTHLY_RUSH_TIMES = daily_aggregate(
    "monthly_rush_times", _RUSH_TIMES_SCHEMA, count_monthly_rush_times, compact=True
)

DAILY_AGGREGATES = (
    DAILY_WAITS,
    DAILY_SHARED_COUNTS,
    DAILY_RUSH_TIMES,
    MONTHLY_RUSH_TIMES,
)


def _materialize_aggregate(
    spark: SparkSession, data_dir: str, table: Aggregate
) -> DataFrame:
    return build_state(spark, data_dir, table).read(table).drop(_PICKUP_MONTH)


def daily_wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the daily wait-time counts used for exact percentiles over any date range."""
    return _materialize_aggregate(spark, data_dir, DAILY_WAITS)


def daily_shared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the daily shared-ride counts used for match rates over any date range."""
    return _materialize_aggregate(spark, data_dir, DAILY_SHARED_COUNTS)


def daily_rush_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily rush-hour duration counts and return one histogram per day and borough pair.

    ``trip_times`` holds the distinct durations in ascending order and ``trip_counts`` their frequencies.
    Durations are whole seconds, so the array size is bounded by the longest duration, regardless of trip volume.
    """
    duration_counts = _materialize_aggregate(spark, data_dir, DAILY_RUSH_TIMES)
    histogram = sort_array(collect_list(struct("trip_time", "trip_count")))
    return duration_counts.groupBy(*_DAILY_KEYS, *BOROUGH_PAIR).agg(
        histogram["trip_time"].alias("trip_times"),
        histogram["trip_count"].alias("trip_counts"),
        F.sum("trip_count").alias("sample_size"),
    )
