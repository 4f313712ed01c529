"""Distributions of three headline metrics: wait time, driver pay share and rush-hour trip duration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, try_divide, when

from farelake.functions import clock, trip
from farelake.functions.ratios import percent_of
from farelake.operators.joins import broadcast_if_small
from farelake.operators.percentiles import (
    PercentileSpec,
    exact_percentiles,
    percentiles_from_counts,
)
from farelake.operators.sequences import running_totals
from farelake.operators.zones import BOROUGH_PAIR, join_pickup_zone, join_zone_pair
from farelake.periods import REPORTING_WINDOW, Period
from farelake.serving.as_of import label_halves
from farelake.serving.questions import MIN_TRIPS_PER_HALF, filter_reliable_pairs
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables

_SECONDS_PER_HOUR = 3600


def compute_wait_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute percentiles of total wait, approach time and boarding time per borough and service.

    A wait is split into approach and boarding only if the on-scene time is between request and pickup.
    ``staged_count`` is the number of such trips.
    """
    requested_at, on_scene_at, pickup_at = map(
        col, ("request_datetime", "on_scene_datetime", "pickup_datetime")
    )
    has_valid_on_scene = on_scene_at.between(requested_at, pickup_at)
    service = (
        when(trip.is_flagged("wav_request_flag"), "wheelchair")
        .when(trip.is_shared_request(), "shared")
        .otherwise("standard")
    )
    wait_times = join_pickup_zone(trips.filter(trip.has_valid_wait()), zones).select(
        "pickup_borough",
        service.alias("service"),
        trip.wait_seconds().alias("wait"),
        when(
            has_valid_on_scene, clock.seconds_between(requested_at, on_scene_at)
        ).alias("approach"),
        when(has_valid_on_scene, clock.seconds_between(on_scene_at, pickup_at)).alias(
            "boarding"
        ),
    )
    group_keys = ["pickup_borough", "service"]
    return percentiles_from_counts(
        wait_times,
        group_keys,
        PercentileSpec("wait", {"wait_p50": 0.5, "wait_p90": 0.9}, count="trip_count"),
        PercentileSpec("approach", {"approach_p90": 0.9}, count="staged_count"),
        PercentileSpec("boarding", {"boarding_p90": 0.9}),
    ).select(
        *group_keys,
        "trip_count",
        "wait_p50",
        "wait_p90",
        "staged_count",
        "approach_p90",
        "boarding_p90",
    )


def compute_pay_distribution(trips: DataFrame) -> DataFrame:
    """Compute trip-level pay share percentiles and pay per occupied hour, by month and licensee."""
    has_positive_fare_cents = trip.gross_fare() * 100 >= 0.5
    paid_trips = trips.filter(
        col("driver_pay").isNotNull() & has_positive_fare_cents
    ).withColumn("share", percent_of(col("driver_pay"), trip.gross_fare()))

    def sum_over_timed_trips(column: str) -> Column:
        return F.sum(when(col("trip_time") > 0, col(column).cast("double")))

    group_keys = ["month", "hvfhs_license_num"]
    share_spec = PercentileSpec(
        "share",
        {"share_p10": 0.1, "share_p50": 0.5, "share_p90": 0.9},
        count="trip_count",
    )
    hourly_pay = try_divide(
        _SECONDS_PER_HOUR * sum_over_timed_trips("driver_pay"),
        sum_over_timed_trips("trip_time"),
    )
    distribution = exact_percentiles(
        paid_trips, group_keys, share_spec, totals=[hourly_pay.alias("pay_per_hour")]
    )
    return distribution.select(
        *group_keys, "trip_count", *share_spec.fractions, "pay_per_hour"
    )


def compare_duration_distributions(
    trips: DataFrame,
    zones: DataFrame,
    window: Period,
    min_trips: int = MIN_TRIPS_PER_HALF,
) -> DataFrame:
    """Compare each borough pair's rush-hour duration distributions between the two halves of ``window``.

    ``max_gap`` is the Kolmogorov-Smirnov distance. ``prob_slower`` is the Mann-Whitney probability that a
    second-half trip takes longer than a first-half trip. Both are computed exactly from cumulative
    counts per duration, which avoids a pairwise join of trips.
    """
    rush_trips = join_zone_pair(trips.filter(trip.is_timed_rush_trip()), zones)
    duration_counts = checkpoint_dataframe(
        label_halves(rush_trips.withColumn("pickup_date", trip.pickup_date()), window)
        .groupBy(*BOROUGH_PAIR, "trip_time")
        .agg(*(count_if(col("half") == half).alias(f"at_{half}") for half in (1, 2)))
    )
    sample_sizes = duration_counts.groupBy(*BOROUGH_PAIR).agg(
        F.sum("at_1").alias("size_1"), F.sum("at_2").alias("size_2")
    )
    hour_bucket = floor(col("trip_time") / _SECONDS_PER_HOUR)
    cumulative_counts = running_totals(
        duration_counts,
        BOROUGH_PAIR,
        "trip_time",
        hour_bucket,
        {"up_to_1": "at_1", "up_to_2": "at_2"},
    )
    size_1, size_2 = col("size_1"), col("size_2")
    cdf_gap = F.abs(col("up_to_1") / size_1 - col("up_to_2") / size_2)
    first_half_percentile_rank = (col("up_to_1") - col("at_1") / 2) / size_1
    prob_slower = least(
        F.sum(first_half_percentile_rank * col("at_2")) / size_2, lit(1.0)
    )
    return (
        cumulative_counts.join(
            broadcast_if_small(
                checkpoint_dataframe(filter_reliable_pairs(sample_sizes, min_trips))
            ),
            list(BOROUGH_PAIR),
        )
        .groupBy(*BOROUGH_PAIR, size_1, size_2)
        .agg(F.max(cdf_gap).alias("max_gap"), prob_slower.alias("prob_slower"))
    )


def wait_stages_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times for wheelchair, shared and standard rides, split into approach and boarding."""
    tables = InputTables(spark, data_dir)
    return compute_wait_percentiles(tables.trips, tables.zone_lookup)


def driver_pay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of driver pay share across trips, along with hourly pay."""
    return compute_pay_distribution(InputTables(spark, data_dir).trips)


def rush_shift_distribution_test(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """Measure the shift in each borough pair's full rush-hour duration distribution, not just its median."""
    tables = InputTables(spark, data_dir)
    return compare_duration_distributions(tables.trips, tables.zone_lookup, window)
