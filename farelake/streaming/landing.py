"""Deduplicate the trip stream, where duplicates can occur within a file or in files months apart.

Because that gap is unbounded, Spark's streaming deduplication would keep a second copy of every trip
in the state store. Batches are deduplicated against the target table instead. Duplicates share a pickup time,
so a batch is only compared with the partitions for its pickup months, and only their fingerprints are read.
A small batch's fingerprints are broadcast to avoid shuffling the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelake.functions import clock, trip
from farelake.functions.hashing import FINGERPRINT, fingerprint
from farelake.operators.joins import broadcast_if_small
from farelake.plans.monthly import trip_count
from farelake.schemas import TRIP_COLUMNS, TRIP_FILE_SCHEMA
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Snapshot, Table, Transaction
from farelake.streaming.runner import LiveTable, read_trip_stream

# In this table, ``month`` is the pickup month rather than the source file's month.
DISTINCT_TRIPS = Table(
    "distinct_trips",
    f"{TRIP_FILE_SCHEMA}, fingerprint_high bigint, fingerprint_low bigint, month string",
)

_UNDATED_PARTITION = "undated"
_FINGERPRINT_BYTES = 16


def deduplicate_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct trips that are not already stored, with their fingerprints."""
    distinct_trips = batch.distinct().withColumns(fingerprint(TRIP_COLUMNS))
    if not snapshot.months(DISTINCT_TRIPS):
        return distinct_trips
    month_counts = dict(batch.groupBy("month").count().collect())
    keys = list(FINGERPRINT)
    size_bytes = sum(month_counts.values()) * _FINGERPRINT_BYTES
    batch_keys = batch.withColumns(fingerprint(TRIP_COLUMNS)).select(keys)
    existing_keys = (
        snapshot.read(DISTINCT_TRIPS, month_counts)
        .select(keys)
        .join(broadcast_if_small(batch_keys, size_bytes), keys, "left_semi")
    )
    return distinct_trips.join(
        broadcast_if_small(existing_keys, size_bytes), keys, "left_anti"
    )


def live_distinct_trips(trips: DataFrame) -> LiveTable:
    """Build a live table of trips deduplicated on all trip columns, treating nulls as equal."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(DISTINCT_TRIPS, deduplicate_batch(txn, batch))

    month = coalesce(clock.month_of(col("pickup_datetime")), lit(_UNDATED_PARTITION))
    return LiveTable(
        DISTINCT_TRIPS,
        trips.select(*TRIP_COLUMNS, month.alias("month")),
        "append",
        apply_batch,
    )


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the trip stream, then total trips and driver pay per pickup date and licensee."""
    trips = read_trip_stream(spark, InputTables(spark, data_dir).address("trips"))
    distinct_trips = live_distinct_trips(trips).run_to_end()
    return distinct_trips.groupBy(
        trip.pickup_date().alias("pickup_date"), "hvfhs_license_num"
    ).agg(trip_count(), F.sum("driver_pay").alias("driver_pay"))
