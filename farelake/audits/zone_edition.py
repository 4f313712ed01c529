"""Impact analysis for a new version of the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from farelake.operators.zones import ROUTE
from farelake.plans.monthly import trip_count
from farelake.sources.tables import InputTables
from farelake.sources.zone_csv import parse_valid_zones


def diff_zones(current_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return the zones that were added, removed, moved to another borough or only renamed in ``new_zones``."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["borough"].eqNullSafe(new["borough"]), "moved")
        .when(~old["zone_name"].eqNullSafe(new["zone_name"]), "renamed")
    )
    zone_attrs = struct("borough", "zone_name")
    return (
        current_zones.select("locationid", zone_attrs.alias("old"))
        .join(
            new_zones.select("locationid", zone_attrs.alias("new")),
            "locationid",
            "full",
        )
        .select(
            "locationid",
            change_type.alias("change"),
            old["zone_name"].alias("old_zone"),
            new["zone_name"].alias("new_zone"),
        )
        .filter(col("change").isNotNull())
    )


def with_affected_trips(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of trips that start or end in each zone, and the file months that contain them."""
    zone_usage = (
        trips.select(
            "month", explode(array_distinct(array(*ROUTE))).alias("locationid")
        )
        .groupBy("locationid", "month")
        .agg(trip_count())
        .groupBy("locationid")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            sort_array(collect_list("month")).alias("months"),
        )
    )
    return changes.join(zone_usage, "locationid", "left").withColumns(
        {
            "trip_count": coalesce("trip_count", lit(0)),
            "months": coalesce("months", array()),
        }
    )


def zone_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each change in the hand-edited zone CSV, with its affected trip count and the months to rebuild."""
    tables = InputTables(spark, data_dir)
    return with_affected_trips(
        diff_zones(tables.zones, parse_valid_zones(tables.zone_csv_lines)), tables.trips
    )
