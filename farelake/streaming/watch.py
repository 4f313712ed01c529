"""Streaming ingestion that keeps the warehouse up to date automatically."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake import schemas
from farelake.ingest.cycle import (
    IngestFailed,
    ingest_latest_versions,
    get_last_seen_versions,
    sync,
)
from farelake.ingest.load import ingested_files
from farelake.session import checkpoint_dataframe
from farelake.sources.buckets import ArchiveBucket, Bucket
from farelake.sources.drops import SPARK_EXCEPTIONS, describe_failure
from farelake.sources.tables import InputTables
from farelake.store.warehouse import ConcurrentUpdateError, Warehouse
from farelake.streaming.runner import read_file_stream, start_stream

logger = logging.getLogger(__name__)

POLL_INTERVAL = "30 seconds"


def watch_bucket(
    warehouse: Warehouse, bucket: Bucket, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Run a sync cycle at the trigger interval ``every`` until stopped. Cycles never overlap.

    Spark's file source tracks paths and would miss a file republished under the same name, so the
    stream acts only as a trigger and the ledger determines what to ingest. If a whole cycle fails,
    e.g. because the bucket is unreachable, the error is logged and the next cycle retries.
    """

    def run_sync_cycle(_batch: DataFrame, _batch_id: int) -> None:
        try:
            sync(warehouse, bucket)
        except (*SPARK_EXCEPTIONS, ConcurrentUpdateError) as error:
            logger.warning(
                "The cycle failed and will be repeated: %s", describe_failure(error)
            )

    trigger_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(
        trigger_stream, warehouse, "watch", run_sync_cycle, "append", every
    )


def follow_polls(
    warehouse: Warehouse,
    archive: ArchiveBucket,
    polls: DataFrame,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Ingest the latest readable version of each file listed in a stream of external bucket polls.

    The streaming state is one timestamp per version, so poll order and batching do not matter. A failed
    file is retried on the next poll. If ``every`` is None there is no next poll, so the stream fails instead.
    """

    def ingest_batch(last_seen_versions: DataFrame, _batch_id: int) -> None:
        try:
            ingest_latest_versions(
                warehouse, archive.reopened(), checkpoint_dataframe(last_seen_versions)
            )
        except IngestFailed as error:
            if every is None:
                raise
            logger.warning("%s; the next poll tries again", error)

    return start_stream(
        get_last_seen_versions(polls),
        warehouse,
        "polls",
        ingest_batch,
        "complete",
        every,
    )


def stream_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the poll log into an empty warehouse and return the ingested files in the final snapshot."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    polls = read_file_stream(
        spark, tables.address("bucket_listings"), schemas.POLLS_SCHEMA
    )
    follow_polls(warehouse, ArchiveBucket(tables), polls, every=None).awaitTermination()
    return ingested_files(warehouse.snapshot())
