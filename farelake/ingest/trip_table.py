"""An enriched table of trips from the latest version of each file, for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from farelake import schemas
from farelake.functions import trip
from farelake.operators.versions import get_latest_trip_files, filter_to_versions
from farelake.operators.zones import join_zone_pair
from farelake.sources.tables import InputTables
from farelake.store.ledger import record_ingested, recorded_drops
from farelake.store.warehouse import Table, Warehouse

CURRENT_TRIPS = Table(
    "current_trips",
    "month string, etag string, hvfhs_license_num string, pickup_datetime timestamp_ntz,"
    " pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string,"
    " hour_of_day int, day_of_week int, is_rush boolean,"
    " wait_seconds double, dollars_per_mile double, gross_fare double",
)

# This table has its own ledger because it may be refreshed on a different schedule from the aggregates.
CURRENT_TRIPS_LEDGER = Table(
    "current_trips_ledger", schemas.LEDGER_ENTRIES_SCHEMA, monthly=False
)


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone names and derived trip metrics without dropping any rows."""
    return join_zone_pair(trips, zones, "left").withColumns(
        {
            **trip.time_parts(),
            "is_rush": coalesce(trip.is_rush_hour(), lit(False)),
            "wait_seconds": trip.wait_seconds(),
            "dollars_per_mile": trip.dollars_per_mile(),
            "gross_fare": trip.gross_fare(),
        }
    )


def publish_current_trips(
    warehouse: Warehouse, archived_trips: DataFrame, zones: DataFrame
) -> None:
    """Overwrite only the month partitions whose latest version in ``archived_trips`` is not the published one."""
    with warehouse.update() as txn:
        published_files = recorded_drops(txn, CURRENT_TRIPS_LEDGER)
        if pending_files := [
            file
            for file in get_latest_trip_files(archived_trips)
            if file not in published_files
        ]:
            txn.replace_months(
                CURRENT_TRIPS,
                enrich(filter_to_versions(archived_trips, pending_files), zones),
            )
            record_ingested(txn, pending_files, CURRENT_TRIPS_LEDGER)


def current_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the trips from the latest file versions, enriched with zone names and metrics."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, CURRENT_TRIPS.name)
    publish_current_trips(warehouse, tables.all_versions, tables.zone_lookup)
    return warehouse.read(CURRENT_TRIPS)
