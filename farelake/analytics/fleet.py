"""Fleet analyses: peak trip concurrency and net vehicle flow per zone."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from farelake.functions import clock
from farelake.operators.sequences import (
    full_partition_window,
    preceding_rows_window,
    cumulative_window,
)
from farelake.periods import REPORTING_WINDOW, Period
from farelake.sources.tables import InputTables

_LICENSEE_COLUMN = "hvfhs_license_num"


def _build_event_spans(trips: DataFrame, window: Period) -> DataFrame:
    """Build one span per licensee and pickup or dropoff timestamp, with trips clipped to ``window``.

    A span holds its first event time (``start``), its net change in active trips (``net``), the maximum
    cumulative change within it (``peak``), and the earliest time that maximum is reached (``peak_at``).
    """
    clipped_start = greatest("pickup_datetime", clock.start_of_day(window.start))
    clipped_end = least("dropoff_datetime", clock.start_of_day(window.end))
    return (
        trips.filter(
            (col("dropoff_datetime") > col("pickup_datetime"))
            & (clipped_end > clipped_start)
        )
        .select(
            _LICENSEE_COLUMN,
            stack(lit(2), clipped_start, lit(1), clipped_end, lit(-1)).alias(
                "start", "change"
            ),
        )
        .groupBy(_LICENSEE_COLUMN, "start")
        .agg(F.sum("change").alias("net"))
        .withColumns({"peak": col("net"), "peak_at": col("start")})
    )


def _merge_spans(spans: DataFrame, bucket_fn: Callable[[Column], Column]) -> DataFrame:
    """Merge each licensee's spans that start in the same time bucket, as assigned by ``bucket_fn``."""
    bucket_window = Window.partitionBy("unit", _LICENSEE_COLUMN).orderBy("start")
    return (
        spans.withColumn("unit", bucket_fn(col("start")))
        .withColumn(
            "peak",
            col("peak")
            + coalesce(F.sum("net").over(preceding_rows_window(bucket_window)), lit(0)),
        )
        .withColumn(
            "peak_at",
            when(
                col("peak") == F.max("peak").over(full_partition_window(bucket_window)),
                col("peak_at"),
            ),
        )
        .groupBy("unit", _LICENSEE_COLUMN)
        .agg(
            F.min("start").alias("start"),
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
            F.min("peak_at").alias("peak_at"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame, window: Period) -> DataFrame:
    """Compute the peak concurrent trip count and when it was first reached, per licensee and day in ``window``.

    Concurrency is a running sum over all of a licensee's pickups and dropoffs. It is aggregated by minute,
    then by day, so that no window partition holds more than one minute of the largest fleet's events.
    """
    minute_spans = _merge_spans(
        _build_event_spans(trips, window),
        lambda start: clock.time_bucket(start, timedelta(minutes=1)),
    )
    day_spans = _merge_spans(minute_spans, clock.day_of).withColumnRenamed(
        "unit", "day"
    )
    licensee_window = Window.partitionBy(_LICENSEE_COLUMN).orderBy("day")
    fill_end_date = coalesce(date_sub(lead("day").over(licensee_window), 1), "day")
    gap_filled_days = day_spans.withColumns(
        {
            "at_end": F.sum("net").over(cumulative_window(licensee_window)),
            "quiet_until": fill_end_date,
        }
    ).withColumn("service_date", explode(sequence("day", "quiet_until")))

    midnight = clock.start_of_day(col("service_date"))
    has_events = col("service_date") == col("day")
    carryover_count = when(has_events, col("at_end") - col("net")).otherwise(
        col("at_end")
    )
    # The carryover from the previous day is the peak unless it is exceeded or trips end exactly at midnight.
    is_peak_at_event = has_events & ((col("peak") > 0) | (col("start") == midnight))
    return gap_filled_days.select(
        _LICENSEE_COLUMN,
        "service_date",
        (carryover_count + when(is_peak_at_event, col("peak")).otherwise(0)).alias(
            "peak_trips"
        ),
        when(is_peak_at_event, col("peak_at")).otherwise(midnight).alias("peak_at"),
    ).filter(col("peak_trips") > 0)


def compute_hourly_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's hourly departures and arrivals, and its cumulative net inflow since midnight.

    Pickups and dropoffs are counted independently, so an unknown zone or time on one does not exclude the other.
    """

    def build_event(zone_col: str, timestamp_col: str, is_arrival: bool) -> Column:
        return struct(
            col(zone_col).alias("locationid"),
            clock.hour_start(col(timestamp_col)).alias("hour_start"),
            lit(is_arrival).alias("is_arrival"),
        )

    events = array(
        build_event("pulocationid", "pickup_datetime", False),
        build_event("dolocationid", "dropoff_datetime", True),
    )
    intraday_window = cumulative_window(
        Window.partitionBy("locationid", clock.day_of(col("hour_start"))).orderBy(
            "hour_start"
        )
    )
    return (
        trips.select(inline(events))
        .filter(col("hour_start").isNotNull())
        .join(zones, "locationid", "left_semi")
        .groupBy("locationid", "hour_start")
        .agg(
            count_if(~col("is_arrival")).alias("departures"),
            count_if("is_arrival").alias("arrivals"),
        )
        .withColumn(
            "running_balance",
            F.sum(col("arrivals") - col("departures")).over(intraday_window),
        )
    )


def peak_concurrent_trips(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """Report each licensee's daily peak of concurrent trips, a lower bound on its fleet size."""
    return compute_daily_peak_concurrency(InputTables(spark, data_dir).trips, window)


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's hourly inflow, outflow and running daily balance, for rebalancing idle vehicles."""
    tables = InputTables(spark, data_dir)
    return compute_hourly_flows(tables.trips, tables.zone_lookup)
