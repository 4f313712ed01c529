"""Fare analyses: persistent hotspots, surge episodes and outlier detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from farelake.functions import clock, trip
from farelake.operators.joins import broadcast_if_small
from farelake.operators.percentiles import PercentileSpec, exact_percentiles
from farelake.operators.ranking import round_for_comparison, top_k_within
from farelake.operators.sequences import merge_intervals
from farelake.operators.zones import ROUTE, join_pickup_zone, join_zone_pair
from farelake.plans.monthly import FARE_CELL, fare_values, median_fares, trip_count
from farelake.serving.questions import HOTSPOT_CELLS, fare_ranking_order
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables


def summarize_hotspot_history(cells: DataFrame, k: int = HOTSPOT_CELLS) -> DataFrame:
    """Summarize the ranking history of each cell that was ever in a monthly top ``k`` by median fare."""
    month_index = clock.month_index(col("month"))
    top_cells = top_k_within(cells, ["month"], fare_ranking_order(), "rank", k)
    streaks = merge_intervals(
        top_cells.withColumns(
            {"first_number": month_index, "last_number": month_index}
        ),
        FARE_CELL,
        "first_number",
        "last_number",
        gap=lit(1),
        totals=[
            count("*").cast("int").alias("months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.min("rank").alias("best_rank"),
        ],
    )
    return streaks.groupBy(*FARE_CELL).agg(
        F.sum("months").cast("int").alias("months_in_top"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.max("months").alias("longest_streak"),
        F.min("best_rank").alias("best_rank"),
    )


def find_surges(
    trips: DataFrame, zones: DataFrame, min_ratio: float = 1.5, min_trips: int = 3
) -> DataFrame:
    """Find intervals of consecutive surge hours in each zone.

    A surge hour has at least ``min_trips`` trips and a median fare per mile of at least ``min_ratio``
    times the zone's overall median, which must be positive.
    """
    rates = join_pickup_zone(
        trips.filter(trip.is_priced() & col("pickup_datetime").isNotNull()), zones
    ).select(
        col("pulocationid").alias("locationid"),
        clock.hour_start(col("pickup_datetime")).alias("episode_start"),
        trip.dollars_per_mile().alias("rate"),
    )
    baseline_rates = exact_percentiles(
        rates, ["locationid"], PercentileSpec("rate", {"usual_rate": 0.5})
    )
    hourly_rates = exact_percentiles(
        rates,
        ["episode_start", "locationid"],
        PercentileSpec("rate", {"hour_rate": 0.5}, count="trip_count"),
    )
    surge_hours = (
        hourly_rates.join(baseline_rates.filter(col("usual_rate") > 0), "locationid")
        .withColumn("ratio", try_divide("hour_rate", "usual_rate"))
        .filter(
            (col("trip_count") >= min_trips)
            & (round_for_comparison("ratio") >= min_ratio)
        )
        .withColumn(
            "episode_end", col("episode_start") + clock.duration(timedelta(hours=1))
        )
    )
    agg_exprs = [
        F.sum("trip_count").alias("trip_count"),
        F.max("ratio").alias("peak_ratio"),
    ]
    return merge_intervals(
        surge_hours,
        ["locationid"],
        "episode_start",
        "episode_end",
        clock.duration(timedelta()),
        agg_exprs,
    )


def find_fare_outliers(
    trips: DataFrame, zones: DataFrame, mad_threshold: float = 6, min_trips: int = 30
) -> DataFrame:
    """Find trips whose fare is more than ``mad_threshold`` median absolute deviations from the route median.

    Both medians are computed from one table of counts per route and fare to avoid shuffling trip rows.
    """
    fares = join_zone_pair(
        trips.filter(col("base_passenger_fare").isNotNull()), zones
    ).withColumn("fare_cents", trip.fare_cents())
    fare_counts = checkpoint_dataframe(
        fares.groupBy(*ROUTE, "fare_cents").agg(trip_count())
    )
    median_spec = PercentileSpec(
        "fare_cents", {"median_cents": 0.5}, count="route_trips"
    )
    route_medians = exact_percentiles(
        fare_counts, ROUTE, median_spec, weight="trip_count"
    )
    eligible_routes = broadcast_if_small(
        checkpoint_dataframe(route_medians.filter(col("route_trips") >= min_trips))
    )
    abs_deviation = F.abs(col("fare_cents") - col("median_cents"))
    route_stats = exact_percentiles(
        fare_counts.join(eligible_routes, list(ROUTE)).withColumn(
            "difference", abs_deviation
        ),
        [*ROUTE, "median_cents"],
        PercentileSpec("difference", {"deviation_cents": 0.5}),
        weight="trip_count",
    )
    return (
        fares.join(
            broadcast_if_small(
                checkpoint_dataframe(route_stats.filter(col("deviation_cents") > 0))
            ),
            list(ROUTE),
        )
        .filter(abs_deviation > mad_threshold * col("deviation_cents"))
        .select(
            "filename",
            "pickup_datetime",
            *ROUTE,
            "fare_cents",
            "median_cents",
            "deviation_cents"
        )
    )


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fare hotspot's total months and longest streak in the monthly top 100."""
    tables = InputTables(spark, data_dir)
    return summarize_hotspot_history(
        median_fares(fare_values(tables.trips, tables.zone_lookup))
    )


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals in which a zone's hourly median fare per mile was at least 1.5 times its baseline."""
    tables = InputTables(spark, data_dir)
    return find_surges(tables.trips, tables.zone_lookup)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips with outlier fares for their route, for review with the provider."""
    tables = InputTables(spark, data_dir)
    return find_fare_outliers(tables.trips, tables.zone_lookup)
