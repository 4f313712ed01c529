"""Joins between trips and the zone lookup.

Pass a lookup prepared with ``broadcast_if_small``, such as the readers' ``zone_lookup``. Its size
is then checked only once, and none of these joins shuffles the trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

ROUTE = ("pulocationid", "dolocationid")
ZONE_PAIR = ("pickup_zone", "dropoff_zone")
BOROUGH_PAIR = ("pickup_borough", "dropoff_borough")

_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def project_zones(zones: DataFrame, role: str) -> DataFrame:
    """Select the lookup columns, aliased for the given ``role``: ``pickup`` or ``dropoff``."""
    return zones.select(
        col("locationid").alias(_ID_COLUMNS[role]),
        col("zone_name").alias(f"{role}_zone"),
        col("borough").alias(f"{role}_borough"),
    )


def join_pickup_zone(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``pickup_zone`` and ``pickup_borough``. By default, drop trips with an unmatched pickup id."""
    return trips.join(project_zones(zones, "pickup"), "pulocationid", how)


def join_zone_pair(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add the pickup and dropoff zones and boroughs. By default, drop trips where either id is unmatched."""
    return join_pickup_zone(trips, zones, how).join(
        project_zones(zones, "dropoff"), "dolocationid", how
    )


def flag_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add non-null ``pickup_known`` and ``dropoff_known`` flags, keeping every trip."""
    for role, id_col in _ID_COLUMNS.items():
        flag_col = f"{role}_known"
        known_ids = zones.select(
            col("locationid").alias(id_col), lit(True).alias(flag_col)
        )
        trips = trips.join(known_ids, id_col, "left").withColumn(
            flag_col, col(flag_col).isNotNull()
        )
    return trips
