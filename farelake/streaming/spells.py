"""Long-wait sessions: closely spaced long waits in one zone, indicating a vehicle shortage.

Spark's session windows need a watermark to emit incremental results, which would drop late trips.
Instead, each micro-batch is merged into the stored sessions, so a late trip can still merge two sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, lit, when

from farelake.functions import clock, trip
from farelake.operators.sequences import merge_intervals
from farelake.operators.zones import join_pickup_zone
from farelake.plans.monthly import trip_count
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Transaction
from farelake.streaming.runner import LiveTable, get_affected_months, read_trip_stream

WAIT_SESSIONS = Table(
    "live_wait_spells",
    "locationid bigint, first_request timestamp_ntz, last_request timestamp_ntz,"
    " trip_count bigint, max_wait double, month string",
    compact=True,
)


def _with_month(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("month", clock.month_of(col("first_request")))


def _build_partial_sessions(long_waits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate trips by zone and time bucket of length ``gap``; each group falls within one session.

    This bounds the rows to sort per zone by the number of time buckets, regardless of skew.
    """
    time_bucket = clock.time_bucket(col("request_datetime"), gap).alias("slot")
    partial_sessions = long_waits.groupBy(
        col("pulocationid").alias("locationid"), time_bucket
    ).agg(
        F.min("request_datetime").alias("first_request"),
        F.max("request_datetime").alias("last_request"),
        trip_count(),
        F.max(trip.wait_seconds()).alias("max_wait"),
    )
    return _with_month(partial_sessions.drop("slot"))


def live_wait_spells(
    trips: DataFrame,
    zones: DataFrame,
    long_wait: timedelta = timedelta(minutes=10),
    gap: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Sessionize waits of at least ``long_wait`` per zone, grouping requests at most ``gap`` apart."""

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        stored = transaction.read(WAIT_SESSIONS).withColumn("is_new", lit(False))
        intervals = stored.unionByName(
            _build_partial_sessions(batch, gap).withColumn("is_new", lit(True))
        )
        aggregations = [
            F.sum("trip_count").alias("trip_count"),
            F.max("max_wait").alias("max_wait"),
            when(bool_or("is_new"), collect_set("month")).alias("changed_months"),
        ]
        merged = merge_intervals(
            intervals,
            ["locationid"],
            "first_request",
            "last_request",
            clock.duration(gap),
            aggregations,
        )
        sessions = checkpoint_dataframe(_with_month(merged))
        changed_months = get_affected_months(
            sessions.select(explode("changed_months").alias("month"))
        )
        transaction.replace_months(
            WAIT_SESSIONS,
            sessions.filter(col("month").isin(changed_months)),
            changed_months,
        )

    long_waits = join_pickup_zone(
        trips.filter(trip.wait_seconds() >= long_wait.total_seconds()), zones
    )
    wait_events = long_waits.select(
        "pulocationid", "request_datetime", "pickup_datetime"
    )
    return LiveTable(WAIT_SESSIONS, wait_events, "append", merge_batch)


def stream_long_wait_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into per-zone sessions of waits of at least 10 minutes, with a 30-minute session gap."""
    tables = InputTables(spark, data_dir)
    trips = read_trip_stream(spark, tables.address("trips"))
    return live_wait_spells(trips, tables.zone_lookup).run_to_end().drop("month")
