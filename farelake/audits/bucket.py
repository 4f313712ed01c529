"""Audits of the bucket poll log: the current ingestion backlog and each object's version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lead, lit, row_number, when

from farelake.functions import clock
from farelake.operators.joins import broadcast_if_small
from farelake.operators.sequences import merge_intervals, running_totals
from farelake.session import checkpoint_dataframe
from farelake.sources.buckets import latest_listing
from farelake.sources.tables import InputTables
from farelake.store.ledger import compare_with_ledger, due_files
from farelake.store.warehouse import Table, Warehouse

VERSION_HISTORY = Table(
    "version_history",
    "filename string, version_no int, etag string, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    " poll_count bigint, ended_by string",
    monthly=False,
)

_POLLS_PER_BLOCK = 10_000


def find_ingest_backlog(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that are new or updated as of the latest poll, with when each version was first listed."""
    listing_stats = polls.groupBy("filename", "etag").agg(
        F.min("listed_at").alias("first_listed_at"), count("*").alias("polls_waiting")
    )
    pending_files = due_files(compare_with_ledger(latest_listing(polls), ledger))
    return pending_files.withColumnRenamed("change", "reason").join(
        listing_stats, ["filename", "etag"]
    )


def _number_polls(polls: DataFrame) -> DataFrame:
    """Assign a sequential ``poll_no`` to each distinct ``listed_at`` in chronological order."""
    poll_times = polls.select("listed_at").distinct().withColumn("one", lit(1))
    poll_date = clock.day_of(col("listed_at"))
    return running_totals(
        poll_times, [], "listed_at", poll_date, {"poll_no": "one"}
    ).drop("one")


def build_version_intervals(polls: DataFrame) -> DataFrame:
    """Build one validity interval per run of consecutive polls that listed an object with the same ETag.

    An object that appears in every poll is a skewed key. Intervals are therefore merged within blocks
    of polls first, and only those partial intervals are merged per object.
    """
    poll_numbers = broadcast_if_small(checkpoint_dataframe(_number_polls(polls)))
    listings = polls.join(poll_numbers, "listed_at").select(
        "filename",
        "etag",
        floor(col("poll_no") / _POLLS_PER_BLOCK).alias("block"),
        col("poll_no").alias("first_poll"),
        col("poll_no").alias("last_poll"),
        col("listed_at").alias("valid_from"),
    )

    def merge_consecutive(intervals: DataFrame, *keys: str) -> DataFrame:
        valid_from = F.min("valid_from").alias("valid_from")
        return merge_intervals(
            intervals, keys, "first_poll", "last_poll", gap=lit(1), totals=[valid_from]
        )

    version_intervals = merge_consecutive(
        merge_consecutive(listings, "filename", "etag", "block"), "filename", "etag"
    )
    file_window = Window.partitionBy("filename").orderBy("first_poll")
    next_poll_no = col("poll_no")
    ended_by = when(
        lead("first_poll").over(file_window) == next_poll_no, "replaced"
    ).when(next_poll_no.isNotNull(), "vanished")
    return version_intervals.join(
        poll_numbers, next_poll_no == col("last_poll") + 1, "left"
    ).select(
        "filename",
        row_number().over(file_window).alias("version_no"),
        "etag",
        "valid_from",
        col("listed_at").alias("valid_to"),
        (col("last_poll") - col("first_poll") + 1).alias("poll_count"),
        ended_by.alias("ended_by"),
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files pending ingestion and how long they have waited, without reading trips or modifying state."""
    tables = InputTables(spark, data_dir)
    return find_ingest_backlog(tables.bucket_listings, tables.file_tracking)


def drop_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of each bucket object, with each version's validity interval and end reason."""
    version_intervals = build_version_intervals(
        InputTables(spark, data_dir).bucket_listings
    )
    return Warehouse.in_scratch(spark, VERSION_HISTORY.name).store(
        VERSION_HISTORY, version_intervals
    )
