"""Coverage audits: trips that are excluded from aggregates, late-arriving or duplicated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sort_array,
    trunc,
    when,
)

from farelake.functions import clock, trip
from farelake.functions.hashing import FINGERPRINT, fingerprint
from farelake.operators.zones import flag_known_zones
from farelake.plans.monthly import trip_count
from farelake.schemas import TRIP_COLUMNS
from farelake.sources.tables import InputTables


def _inclusion_rules() -> dict[str, dict[str, Column]]:
    """Return the inclusion conditions for each pre-aggregate, keyed by exclusion reason."""
    pickup_known = col("pickup_known")
    both_known = pickup_known & col("dropoff_known")
    return {
        "fare": {
            "unknown_zone": pickup_known,
            "no_fare": col("base_passenger_fare").isNotNull(),
            "no_distance": trip.is_priced(),
        },
        "wait": {
            "unknown_zone": pickup_known,
            "no_time": trip.has_valid_wait().isNotNull(),
            "negative_wait": trip.has_valid_wait(),
        },
        "shared": {
            "not_requested": trip.is_shared_request(),
            "unknown_zone": both_known,
        },
        "pay": {"no_gross": trip.gross_fare().isNotNull()},
        "rush": {
            "no_time": col("pickup_datetime").isNotNull(),
            "off_peak": trip.is_rush_hour(),
            "unknown_zone": both_known,
            "no_duration": col("trip_time").isNotNull(),
        },
    }


def _exclusion_reason(rules: Mapping[str, Column]) -> Column:
    reasons = [
        when(~condition.eqNullSafe(True), reason) for reason, condition in rules.items()
    ]
    return coalesce(*reasons, lit("used"))


def count_exclusions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and share per month, pre-aggregate and outcome (``used`` or an exclusion reason)."""
    outcomes = {
        name: _exclusion_reason(rules) for name, rules in _inclusion_rules().items()
    }
    monthly_total = F.sum("trip_count").over(Window.partitionBy("month"))
    return (
        flag_known_zones(trips, zones)
        .withColumns(outcomes)
        .groupBy("month", *outcomes)
        .agg(trip_count())
        .withColumn("month_trips", monthly_total)
        .unpivot(
            ["month", "trip_count", "month_trips"],
            list(outcomes),
            "aggregate_name",
            "outcome",
        )
        .groupBy("month", "aggregate_name", "outcome")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            (F.sum("trip_count") / F.max("month_trips")).alias("share"),
        )
    )


def count_late_and_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Count first occurrences, cross-file duplicates and within-file duplicates per file month and pickup month.

    Trips have no ID, so duplicates are rows that match on all columns. Only fingerprints are shuffled,
    and partial aggregation first reduces duplicates to the set of file months they appear in.
    """
    hashed = trips.withColumns(
        {
            "picked_up_in": trunc(trip.pickup_date(), "month"),
            **fingerprint(TRIP_COLUMNS),
        }
    )
    occurrences = (
        hashed.groupBy(*FINGERPRINT, "picked_up_in")
        .agg(sort_array(collect_set("month")).alias("months"))
        .select("picked_up_in", posexplode("months").alias("earlier_filings", "month"))
    )
    prior_file_count = col("earlier_filings")
    pickup_month = clock.month_of(col("picked_up_in"))
    return (
        occurrences.unionByName(
            hashed.select("picked_up_in", "month"), allowMissingColumns=True
        )
        .groupBy("month", "picked_up_in")
        .agg(
            count_if(prior_file_count.isNull()).alias("row_count"),
            count_if(prior_file_count == 0).alias("first_filed"),
            count_if(prior_file_count > 0).alias("refiled"),
        )
        .select(
            col("month").alias("file_month"),
            pickup_month.alias("pickup_month"),
            (clock.month_index(col("month")) - clock.month_index(pickup_month)).alias(
                "months_late"
            ),
            "row_count",
            "first_filed",
            "refiled",
            (col("row_count") - col("first_filed") - col("refiled")).alias("repeated"),
        )
    )


def excluded_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of trips excluded from each pre-aggregate, by month and reason."""
    tables = InputTables(spark, data_dir)
    return count_exclusions(tables.trips, tables.zone_lookup)


def late_and_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of late, early and duplicate trips in each monthly file."""
    return count_late_and_duplicate_trips(InputTables(spark, data_dir).trips)
