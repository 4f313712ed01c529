"""Shared-ride analyses: missed matches and pooling regions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    get,
    lag,
    lead,
    posexplode,
    when,
)

from farelake.functions import clock, trip
from farelake.operators.graphs import find_roots
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranking import top_k_within
from farelake.operators.zones import ROUTE, join_zone_pair
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables


def _count_matchable_requests(
    partition_keys: Sequence[str], max_gap: timedelta
) -> Column:
    """Count a time bucket's unmatched requests that have another within ``max_gap`` in the same partition.

    Requests in the same bucket are always within ``max_gap`` of each other. A bucket's only request can
    match only in an adjacent bucket.
    """
    bucket_window = Window.partitionBy(*partition_keys).orderBy("slot")
    gap_interval = clock.duration(max_gap)
    matches_previous = (
        col("earliest") - lag("latest").over(bucket_window) <= gap_interval
    )
    matches_next = lead("earliest").over(bucket_window) - col("latest") <= gap_interval
    unmatched_count = col("unmatched")
    return when(
        (unmatched_count > 1) | matches_previous | matches_next, unmatched_count
    ).otherwise(0)


def count_missed_matches(
    trips: DataFrame, zones: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count each route's unmatched shared requests that had another within ``max_gap``, for any and the same licensee.

    Requests are first aggregated to counts and min/max timestamps per time bucket. This avoids a
    self-join and bounds the row count of even the busiest route by the number of buckets.
    """
    requested_at = col("request_datetime")
    unmatched_at = when(~trip.is_shared_match(), requested_at)
    licensee_col = "hvfhs_license_num"
    licensee_buckets = (
        join_zone_pair(
            trips.filter(trip.is_shared_request() & requested_at.isNotNull()), zones
        )
        .groupBy(
            *ROUTE, licensee_col, clock.time_bucket(requested_at, max_gap).alias("slot")
        )
        .agg(
            count("*").alias("requests"),
            count(unmatched_at).alias("unmatched"),
            F.min(unmatched_at).alias("earliest"),
            F.max(unmatched_at).alias("latest"),
        )
        .repartition(*ROUTE)
    )
    missed_same_licensee = when(
        col(licensee_col).isNotNull(),
        _count_matchable_requests([*ROUTE, licensee_col], max_gap),
    ).otherwise(0)

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return (
        licensee_buckets.withColumn("missed_same_licensee", missed_same_licensee)
        .groupBy(*ROUTE, "slot")
        .agg(
            *sum_columns("requests", "unmatched", "missed_same_licensee"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        .withColumn("missed_any", _count_matchable_requests(ROUTE, max_gap))
        .groupBy(*ROUTE)
        .agg(
            *sum_columns("requests", "unmatched", "missed_any", "missed_same_licensee")
        )
    )


def _find_top_partner_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For each zone with matched rides, find the other zone it shares the most with. Break ties by lowest id."""
    is_pooled_interzone = (
        trip.is_shared_request()
        & trip.is_shared_match()
        & (col(ROUTE[0]) != col(ROUTE[1]))
    )
    endpoints = posexplode(array(*ROUTE)).alias("end", "locationid")
    pair_counts = (
        join_zone_pair(trips.filter(is_pooled_interzone), zones)
        .select(*ROUTE, endpoints)
        .groupBy("locationid", get(array(*ROUTE), 1 - col("end")).alias("partner_id"))
        .count()
    )
    top_partners = top_k_within(
        pair_counts, ["locationid"], [desc("count"), asc("partner_id")], "rank", 1
    )
    return top_partners.select("locationid", "partner_id")


def find_pooling_regions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone with its top partner and its region, a connected component of the top-partner graph.

    Edge weights never decrease along a path, so every path ends in a cycle of two mutual partners.
    Removing the outgoing edge of the one with the lower id turns each component into a tree.
    """
    top_partners = _find_top_partner_zones(trips, broadcast_if_small(zones))
    edges = checkpoint_dataframe(
        zones.select("locationid").join(top_partners, "locationid", "left")
    )
    zone_id = col("locationid")
    partner_id = col("partner_id")
    partner_edges = edges.select(
        zone_id.alias("partner_id"), partner_id.alias("partners_partner")
    )
    is_root = partner_id.isNull() | (
        (col("partners_partner") == zone_id) & (zone_id < partner_id)
    )
    forest = edges.join(partner_edges, "partner_id", "left").select(
        zone_id.alias("id"),
        when(is_root, zone_id).otherwise(partner_id).alias("parent"),
    )
    zone_roots = find_roots(forest).withColumnRenamed("id", "locationid")
    regions = zone_roots.groupBy("root").agg(
        F.min(zone_id).alias("region_id"), count("*").alias("region_size")
    )
    return edges.join(zone_roots, "locationid").join(regions, "root").drop("root")


def missed_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched shared requests on each route that had a potential match within five minutes."""
    tables = InputTables(spark, data_dir)
    return count_missed_matches(tables.trips, tables.zone_lookup)


def shared_ride_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into pooling service areas by linking each to the zone it shares the most rides with."""
    tables = InputTables(spark, data_dir)
    return find_pooling_regions(tables.trips, tables.zones)
