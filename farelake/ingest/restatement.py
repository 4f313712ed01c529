"""Restate stored data with the names from a new version of the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from farelake.audits.zone_edition import with_affected_trips, diff_zones
from farelake.functions.files import FileVersion
from farelake.ingest.load import ingest, ingest_newest
from farelake.operators.joins import broadcast_if_small
from farelake.operators.versions import filter_to_versions
from farelake.plans.monthly import FARE_MEDIANS
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from farelake.sources.zone_csv import parse_valid_zones
from farelake.store.ledger import recorded_drops
from farelake.store.warehouse import Warehouse


def restate_for_zone_changes(
    warehouse: Warehouse,
    archived_trips: DataFrame,
    current_zones: DataFrame,
    new_zones: DataFrame,
) -> list[FileVersion]:
    """Re-ingest only the served files that have trips in a changed zone, and return those files.

    Trips are read from ``archived_trips`` and joined to ``new_zones``. All restated files are committed
    atomically, so queries never see a mix of old and new zone names.
    """
    new_zones = checkpoint_dataframe(new_zones)
    ingested = recorded_drops(warehouse.snapshot())
    changes = with_affected_trips(
        diff_zones(current_zones, new_zones),
        filter_to_versions(archived_trips, ingested),
    )
    affected_months = {
        month for (month,) in changes.select(explode("months")).distinct().collect()
    }
    affected_files = [file for file in ingested if file.month in affected_months]
    ingest(
        warehouse,
        affected_files,
        filter_to_versions(archived_trips, affected_files),
        broadcast_if_small(new_zones),
    )
    return affected_files


def rebuild_after_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest file versions, apply the hand-edited zone CSV, and return the restated fare medians."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    ingest_newest(warehouse, tables.all_versions, tables.zone_lookup)
    restate_for_zone_changes(
        warehouse,
        tables.all_versions,
        tables.zones,
        parse_valid_zones(tables.zone_csv_lines),
    )
    return warehouse.read(FARE_MEDIANS)
