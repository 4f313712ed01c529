"""Archived input tables, stored as ``NAME.parquet`` files or folders under one root folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.operators.joins import broadcast_if_small
from farelake.operators.versions import with_month
from farelake.store.folder import Folder

# Conservative estimate of the ratio of in-memory size to Parquet file size.
_PARQUET_EXPANSION = 32


class InputTables:
    """Reads the tables in ``folder`` with their declared schemas, adding the source file's month to trips.

    A table's files are listed on first access, so every step of a job sees the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def address(self, *names: str) -> str:
        """Return a glob pattern for the named tables, which a file stream accepts for both files and folders."""
        return f"{self.folder}/{{{','.join(names)}}}.parquet"

    def _read(self, schema: str, *names: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}.parquet" for name in names)
        )

    @cached_property
    def trips(self) -> DataFrame:
        """One row per trip, from the first published version of each monthly file."""
        return with_month(self._read(schemas.ARCHIVED_TRIPS_SCHEMA, "trips"))

    @cached_property
    def republished_trips(self) -> DataFrame:
        """The full contents of each republished file version."""
        return with_month(
            self._read(schemas.ARCHIVED_TRIPS_SCHEMA, "republished_trips")
        )

    @cached_property
    def all_versions(self) -> DataFrame:
        """Trips from all published file versions."""
        return with_month(
            self._read(schemas.ARCHIVED_TRIPS_SCHEMA, "trips", "republished_trips")
        )

    @cached_property
    def zones(self) -> DataFrame:
        """The current zones, one row per ``locationid``."""
        return self._read(schemas.ZONES_SCHEMA, "zones")

    @cached_property
    def zone_lookup(self) -> DataFrame:
        """``zones`` with a broadcast hint if small. Its size is estimated from file sizes, without a Spark job."""
        stored_bytes = Folder(self.spark, self.folder).size("zones.parquet")
        return broadcast_if_small(self.zones, stored_bytes * _PARQUET_EXPANSION)

    @cached_property
    def zone_csv_lines(self) -> DataFrame:
        """A newer, hand-edited version of the zone lookup as numbered lines of raw CSV."""
        return self._read(schemas.ZONE_CSV_LINES_SCHEMA, "zone_csv_lines")

    @cached_property
    def bucket_listings(self) -> DataFrame:
        """The poll log: one row per bucket poll and listed object."""
        return self._read(schemas.POLLS_SCHEMA, "bucket_listings")

    @cached_property
    def file_tracking(self) -> DataFrame:
        """The ingestion ledger from a previous installation."""
        return self._read(schemas.LEDGER_ENTRIES_SCHEMA, "file_tracking")

    @cached_property
    def view_requests(self) -> DataFrame:
        """The view requests submitted by users."""
        return self._read(schemas.VIEW_REQUESTS_SCHEMA, "view_requests")
