"""Graph analyses with zones as vertices and the trips between them as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from farelake.functions import trip
from farelake.operators.graphs import page_rank, shortest_paths
from farelake.operators.joins import broadcast_if_small
from farelake.operators.percentiles import PercentileSpec, duration_percentiles
from farelake.operators.zones import join_zone_pair
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables

_EDGE_COLUMN_MAPPING = {"pulocationid": "src", "dolocationid": "dst"}


def rank_zones_by_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's PageRank ``score``, with edges weighted by trip count."""
    valid_trips = join_zone_pair(trips, broadcast_if_small(zones)).withColumnsRenamed(
        _EDGE_COLUMN_MAPPING
    )
    edges = valid_trips.groupBy("src", "dst").agg(count("*").alias("weight"))
    scores = page_rank(zones.select(col("locationid").alias("id")), edges)
    return zones.select("locationid", "zone_name").join(
        scores.withColumnRenamed("id", "locationid"), "locationid"
    )


def compute_rush_travel_times(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute the shortest-path travel time for each connected zone pair, along with the direct time if any.

    An edge is a route with at least ``min_trips`` rush-hour trips, and its cost is their median duration.
    """
    rush_trips = join_zone_pair(
        trips.filter(trip.is_rush_hour() & (col("trip_time") > 0)), zones
    )
    interzone_trips = rush_trips.withColumnsRenamed(_EDGE_COLUMN_MAPPING).filter(
        col("src") != col("dst")
    )
    median_spec = PercentileSpec("trip_time", {"cost": 0.5}, count="trips")
    routes = duration_percentiles(interzone_trips, ["src", "dst"], median_spec)
    edges = checkpoint_dataframe(routes.filter(col("trips") >= min_trips))
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), ["src", "dst"], "left")
        .withColumnsRenamed(
            {
                "src": "from_id",
                "dst": "to_id",
                "cost": "best_seconds",
                "hops": "leg_count",
            }
        )
        .drop("trips")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, modeling a vehicle that always starts its next trip in its last dropoff zone."""
    tables = InputTables(spark, data_dir)
    return rank_zones_by_flow(tables.trips, tables.zones)


def fastest_rush_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest rush-hour travel times between zones, including pairs with no direct trips."""
    tables = InputTables(spark, data_dir)
    return compute_rush_travel_times(tables.trips, tables.zone_lookup)
