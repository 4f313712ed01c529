"""Zone clustering by hourly pickup profile on weekdays and weekends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from farelake.functions import clock, trip
from farelake.operators.clustering import assign_clusters, k_means
from farelake.operators.joins import broadcast_if_small
from farelake.operators.zones import join_pickup_zone
from farelake.plans.monthly import trip_count
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Warehouse

CLUSTER_CENTRES = Table(
    "zone_cluster_centres",
    "cluster_id bigint, zone_count bigint, centre array<double>",
    monthly=False,
)

_HOURS = 24


def build_pickup_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Build a ``profile`` per zone with at least ``min_trips``: pickup shares for 24 weekday, then 24 weekend hours."""
    pickup_time = col("pickup_datetime")
    slot = trip.pickup_hour() + _HOURS * clock.is_weekend(pickup_time).cast("int")
    shares = transform(
        sequence(lit(0), lit(2 * _HOURS - 1)),
        lambda hour: coalesce(try_element_at("by_slot", hour), lit(0))
        / col("trip_count"),
    )
    return (
        join_pickup_zone(trips.filter(pickup_time.isNotNull()), zones)
        .groupBy(col("pulocationid").alias("locationid"), slot.alias("slot"))
        .agg(trip_count())
        .groupBy("locationid")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            map_from_entries(collect_list(struct("slot", "trip_count"))).alias(
                "by_slot"
            ),
        )
        .filter(col("trip_count") >= min_trips)
        .select("locationid", "trip_count", shares.alias("profile"))
    )


def cluster_zones(warehouse: Warehouse, profiles: DataFrame, k: int = 4) -> DataFrame:
    """Store ``k`` cluster centres, and add each zone's ``cluster_id`` and ``distance`` from its centre.

    The ``cluster_id`` is the smallest zone id in the cluster.
    """
    profiles = checkpoint_dataframe(profiles)
    assignments = assign_clusters(profiles, "profile", k_means(profiles, "profile", k))
    clusters = assignments.groupBy("centre").agg(
        F.min("locationid").alias("cluster_id"), count("*").alias("zone_count")
    )
    centres = broadcast_if_small(warehouse.store(CLUSTER_CENTRES, clusters))
    return assignments.join(centres, "centre").select(
        *profiles.columns, "cluster_id", "distance"
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters, such as commuter and nightlife, by hourly pickup profile."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, CLUSTER_CENTRES.name)
    return cluster_zones(
        warehouse, build_pickup_profiles(tables.trips, tables.zone_lookup)
    )
