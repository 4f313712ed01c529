"""Incremental sync cycle: list the bucket, compare it with the ledger, and ingest new or updated files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from farelake.functions.files import (
    FileVersion,
    month_from_filename,
    is_monthly_trip_file,
)
from farelake.ingest.load import ingest, kept_aggregates, unfilled_months
from farelake.operators.versions import collect_trip_files
from farelake.plans.monthly import PAY_TOTALS
from farelake.session import checkpoint_dataframe
from farelake.sources.buckets import ArchiveBucket, Bucket
from farelake.sources.drops import (
    INVALID_FILENAME_REASON,
    SPARK_EXCEPTIONS,
    describe_failure,
)
from farelake.sources.tables import InputTables
from farelake.sources.zone_csv import EmptyZoneLookupError
from farelake.store.ledger import LEDGER, compare_with_ledger, due_files, merge_entries
from farelake.store.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

# Files in a batch share Spark jobs. A long backfill commits its progress after each batch.
FILES_PER_COMMIT = 12


class IngestFailed(RuntimeError):
    """Raised when some readable files fail to ingest. They remain pending; the other files were ingested."""


def _log_ingest_failure(filename: str, reason: str) -> None:
    logger.warning("Could not ingest %s, which stays due: %s", filename, reason)


def _filter_readable(bucket: Bucket, files: Sequence[FileVersion]) -> list[FileVersion]:
    errors = bucket.faults(files) if files else {}
    for filename, error in errors.items():
        _log_ingest_failure(filename, error)
    return [file for file in files if file.filename not in errors]


def ingest_files(
    warehouse: Warehouse,
    bucket: Bucket,
    files: Sequence[FileVersion],
    files_per_commit: int = FILES_PER_COMMIT,
) -> list[FileVersion]:
    """Ingest files in batches and return those that succeeded.

    A failed batch is retried one file at a time so that a bad file cannot block the rest. A failed file
    is logged and gets no ledger entry, so the next cycle retries it.
    """
    ingested = []
    for start in range(0, len(files), files_per_commit):
        batch = files[start : start + files_per_commit]
        try:
            ingest(warehouse, batch, bucket.read(batch), bucket.zone_lookup())
        except (*SPARK_EXCEPTIONS, EmptyZoneLookupError) as exc:
            if len(batch) > 1:
                ingested += ingest_files(warehouse, bucket, batch, files_per_commit=1)
            else:
                _log_ingest_failure(batch[0].filename, describe_failure(exc))
        else:
            logger.info(
                "Ingested %s",
                ", ".join(f"{filename} at version {etag}" for filename, etag in batch),
            )
            ingested += batch
    return ingested


def _build_sync_report(
    ledger_diff: DataFrame, ingested: Sequence[FileVersion], snapshot: Snapshot
) -> DataFrame:
    was_ingested = col("filename").isin([file.filename for file in ingested])
    was_pending = col("change").isin("new", "updated")
    totals = (
        snapshot.read(PAY_TOTALS, [file.month for file in ingested])
        .groupBy("filename")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("gross_fare").alias("gross_fare"),
        )
    )
    return ledger_diff.join(totals, "filename", "left").select(
        "filename",
        when(was_pending & ~was_ingested, "failed")
        .otherwise(col("change"))
        .alias("outcome"),
        when(was_ingested, col("etag"))
        .otherwise(col("ledger_etag"))
        .alias("ledger_etag"),
        when(was_ingested, coalesce("trip_count", lit(0))).alias("trip_count"),
        "gross_fare",
    )


def sync(
    warehouse: Warehouse,
    bucket: Bucket,
    rebuild: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Run one sync cycle and report each file's ``outcome`` and ``ledger_etag``, with totals if ingested.

    The outcome is ``new``, ``updated``, ``failed``, ``unchanged`` or ``unlisted``. Data is retained for files
    removed from the bucket. All sync state is in the warehouse, so rerunning after a crash resumes the sync.
    ``rebuild`` treats unchanged files as updated, which is needed after the zone lookup changes.
    A file missing from a table that was added later is always treated as updated, to backfill that table.
    """
    snapshot = warehouse.snapshot()
    filename = col("filename")
    change = col("change")
    reingest = lit(rebuild) | month_from_filename(filename).isin(
        unfilled_months(snapshot, kept_aggregates(snapshot))
    )
    diff = checkpoint_dataframe(
        compare_with_ledger(bucket.listing(), snapshot.read(LEDGER))
    )
    diff = diff.withColumn(
        "change", when(reingest & (change == "unchanged"), "updated").otherwise(change)
    )
    for invalid_file in (
        due_files(diff).filter(~is_monthly_trip_file(filename)).collect()
    ):
        _log_ingest_failure(invalid_file.filename, INVALID_FILENAME_REASON)
    pending_files = collect_trip_files(due_files(diff))
    ingested = ingest_files(
        warehouse, bucket, _filter_readable(bucket, pending_files), files_per_commit
    )
    return _build_sync_report(diff, ingested, warehouse.snapshot())


def get_last_seen_versions(polls: DataFrame) -> DataFrame:
    """Return each trip file version in a poll log with its latest ``listed_at`` timestamp."""
    last_seen = polls.groupBy("filename", "etag").agg(
        F.max("listed_at").alias("listed_at")
    )
    return last_seen.filter(is_monthly_trip_file(col("filename")))


def ingest_latest_versions(
    warehouse: Warehouse, archive: ArchiveBucket, listed_versions: DataFrame
) -> None:
    """Ingest the most recently listed readable version of each file.

    Only versions listed after the one in the ledger are considered, so a stale poll never overwrites
    newer data and polls with no changes read no trips. While a listed version is missing from the
    archive, each cycle checks for it using Parquet statistics and dictionaries.

    Raises ``IngestFailed`` if a version present in the archive could not be ingested.
    """
    ledger_versions = warehouse.read(LEDGER).select(
        "filename", col("etag").alias("ledger_etag")
    )
    listed_at = col("listed_at")
    ledger_listed_at = when(col("etag") == col("ledger_etag"), listed_at)
    newer_versions = checkpoint_dataframe(
        listed_versions.join(ledger_versions, "filename", "left")
        .withColumn(
            "recorded_at", F.max(ledger_listed_at).over(Window.partitionBy("filename"))
        )
        .filter(col("recorded_at").isNull() | (listed_at > col("recorded_at")))
    )
    if not newer_versions.isEmpty():
        latest = (
            archive.readable(newer_versions)
            .groupBy("filename")
            .agg(max_by("etag", listed_at).alias("etag"))
        )
        pending_files = collect_trip_files(latest)
        if failed := sorted(
            set(pending_files) - set(ingest_files(warehouse, archive, pending_files))
        ):
            raise IngestFailed(
                f"Could not ingest {', '.join(file.filename for file in failed)}"
            )


def sync_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an existing ledger, run one sync cycle against the latest poll, and report each file's outcome."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    merge_entries(warehouse, tables.file_tracking)
    return sync(warehouse, ArchiveBucket(tables))
