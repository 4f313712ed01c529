"""Overview reports: a drill-down from city to zone, and a per-zone scorecard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from farelake.functions import trip
from farelake.functions.ratios import percent_of
from farelake.operators.joins import join_null_safe
from farelake.operators.percentiles import (
    PercentileSpec,
    exact_percentiles,
    pooled_percentiles,
)
from farelake.operators.versions import with_month
from farelake.operators.zones import join_pickup_zone
from farelake.periods import ALL_MONTHS
from farelake.plans.monthly import trip_count
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Warehouse

DRILLDOWN = Table(
    "drilldown",
    "month string, area_level string, pickup_borough string, pickup_zone string,"
    " trip_count bigint, median_dollars_per_mile double, p90_wait double",
    compact=True,
)

# Grouping columns for each level of the area hierarchy.
_AREA_LEVELS = {
    "city": (),
    "borough": ("pickup_borough",),
    "zone": ("pickup_borough", "pickup_zone"),
}


def _area_struct(level: str) -> Column:
    area_cols = [
        (
            col(name)
            if name in _AREA_LEVELS[level]
            else lit(None).cast("string").alias(name)
        )
        for name in _AREA_LEVELS["zone"]
    ]
    return struct(lit(level).alias("area_level"), *area_cols)


def drilldown_views(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, median fare per mile and p90 wait by city, borough and zone, per month and overall.

    Each (file, pickup location) group belongs to six rollup groups. Only the small table of group keys
    is exploded sixfold, never the trip rows.
    """
    base_keys = ["filename", "pulocationid"]
    rollup_keys = ["month", "area_level", *_AREA_LEVELS["zone"]]
    base_counts = join_pickup_zone(
        with_month(trips.groupBy(*base_keys).agg(trip_count())), zones
    )
    periods = explode(array("month", lit(ALL_MONTHS))).alias("month")
    membership = checkpoint_dataframe(
        base_counts.select(
            *base_keys,
            "trip_count",
            periods,
            inline(array(*map(_area_struct, _AREA_LEVELS)))
        )
    )
    percentiles = pooled_percentiles(
        trips.withColumns(
            {"fare": trip.dollars_per_mile(), "wait": trip.wait_seconds()}
        ),
        membership.drop("trip_count"),
        rollup_keys,
        PercentileSpec("fare", {"median_dollars_per_mile": 0.5}),
        PercentileSpec("wait", {"p90_wait": 0.9}),
    )
    rollup_counts = membership.groupBy(*rollup_keys).agg(
        F.sum("trip_count").alias("trip_count")
    )
    return join_null_safe(rollup_counts, percentiles, rollup_keys)


def score_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the metrics of all five questions for every zone, including zones with no trips."""
    is_shared_request = trip.is_shared_request()
    trip_metrics = trips.select(
        col("pulocationid").alias("locationid"),
        trip.dollars_per_mile().alias("dollars_per_mile"),
        trip.wait_seconds().alias("wait_seconds"),
        when(trip.is_rush_hour(), col("trip_time")).alias("rush_time"),
        when(is_shared_request, trip.is_shared_match().cast("int")).alias(
            "request_matched"
        ),
        trip.gross_fare().alias("gross_fare"),
        "driver_pay",
    )
    zone_metrics = exact_percentiles(
        trip_metrics,
        ["locationid"],
        PercentileSpec("dollars_per_mile", {"median_dollars_per_mile": 0.5}),
        PercentileSpec("wait_seconds", {"p90_wait": 0.9}),
        PercentileSpec("rush_time", {"median_rush_time": 0.5}),
        totals=[
            trip_count(),
            avg("request_matched").alias("match_rate"),
            percent_of(F.sum("driver_pay"), F.sum("gross_fare")).alias(
                "driver_pay_pct"
            ),
        ],
    )
    return zones.join(zone_metrics, "locationid", "left").select(
        "locationid",
        "zone_name",
        "borough",
        coalesce("trip_count", lit(0)).alias("trip_count"),
        "median_dollars_per_mile",
        "p90_wait",
        "match_rate",
        "driver_pay_pct",
        "median_rush_time",
    )


def drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the city, borough and zone rollups by month, so that a map click only needs a lookup."""
    tables = InputTables(spark, data_dir)
    rollups = drilldown_views(tables.trips, tables.zone_lookup)
    return Warehouse.in_scratch(spark, DRILLDOWN.name).store(DRILLDOWN, rollups)


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare, wait, shared-ride, driver pay and rush-hour duration metrics for each pickup zone."""
    tables = InputTables(spark, data_dir)
    return score_zones(tables.trips, tables.zones)
