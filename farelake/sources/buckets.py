"""Trip file sources for ingestion: a live folder or an archive of its past contents."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from farelake.functions.files import FileVersion, is_ingest_candidate
from farelake.operators.joins import broadcast_if_small
from farelake.operators.versions import filter_to_versions
from farelake.sources.drops import validate_trip_files, list_trip_files, read_trip_files
from farelake.sources.tables import InputTables
from farelake.sources.zone_csv import read_csv_lines, load_validated_zones

# Filename of the zone lookup that the provider publishes alongside the trip files.
ZONE_FILE = "taxi_zone_lookup.csv"


class Bucket(Protocol):
    """Interface that a sync cycle uses to access the provider's files."""

    def listing(self) -> DataFrame:
        """Return the ``filename`` and ``etag`` of each currently available trip file."""

    def faults(self, file_versions: Sequence[FileVersion]) -> dict[str, str]:
        """Return an error message for each unreadable file, keyed by filename."""

    def read(self, file_versions: Sequence[FileVersion]) -> DataFrame:
        """Read trips from validated files, with ``filename`` and ``month`` columns."""

    def zone_lookup(self) -> DataFrame:
        """Return the zone lookup, ready to be joined to trips."""


@dataclass(frozen=True)
class FolderBucket:
    """A folder or object-store prefix that holds the monthly trip files and the zone CSV."""

    spark: SparkSession
    folder: str
    tag_by_content: bool = False

    def listing(self) -> DataFrame:
        return list_trip_files(self.spark, self.folder, self.tag_by_content).select(
            "filename", "etag"
        )

    def faults(self, file_versions: Sequence[FileVersion]) -> dict[str, str]:
        return validate_trip_files(
            self.spark, self.folder, [version.filename for version in file_versions]
        )

    def read(self, file_versions: Sequence[FileVersion]) -> DataFrame:
        return read_trip_files(
            self.spark, self.folder, [version.filename for version in file_versions]
        )

    def zone_lookup(self) -> DataFrame:
        lines = read_csv_lines(self.spark, f"{self.folder}/{ZONE_FILE}")
        return broadcast_if_small(load_validated_zones(lines))


def latest_listing(polls: DataFrame) -> DataFrame:
    """Return the trip files listed by the most recent poll in the poll log."""
    is_latest = col("listed_at") == polls.select(F.max("listed_at")).scalar()
    return polls.filter(is_latest & is_ingest_candidate(col("filename"))).select(
        "filename", "etag"
    )


@dataclass(frozen=True)
class ArchiveBucket:
    """A bucket backed by the input tables: a poll log and the rows of each file version."""

    tables: InputTables

    def listing(self) -> DataFrame:
        return latest_listing(self.tables.bucket_listings)

    def faults(self, file_versions: Sequence[FileVersion]) -> dict[str, str]:
        archived = {
            row.filename
            for row in self.read(file_versions).select("filename").distinct().collect()
        }
        missing = [
            version for version in file_versions if version.filename not in archived
        ]
        return {
            version.filename: f"the archive has no rows of version {version.etag}"
            for version in missing
        }

    def read(self, file_versions: Sequence[FileVersion]) -> DataFrame:
        return filter_to_versions(self.tables.all_versions, file_versions)

    def zone_lookup(self) -> DataFrame:
        return self.tables.zone_lookup

    def reopened(self) -> "ArchiveBucket":
        """Return a new instance that includes any files added since this one was opened."""
        return ArchiveBucket(InputTables(self.tables.spark, self.tables.folder))

    def readable(self, versions: DataFrame) -> DataFrame:
        """Filter ``versions`` to the ``filename`` and ``etag`` pairs that have trips in the archive.

        The filename and ETag filters are pushed down to the scan, so it skips the row groups of all other versions.
        """
        filenames, etags = versions.select(
            collect_set("filename"), collect_set("etag")
        ).first()
        candidates = self.tables.all_versions.filter(
            col("etag").isin(etags) & col("filename").isin(filenames)
        )
        return versions.join(
            candidates.select("filename", "etag").distinct(), ["filename", "etag"]
        )
