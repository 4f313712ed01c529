"""Reports maintained incrementally from a stream of trips.

Trips arrive months late and a few have timestamps years in the future, so a watermark would drop valid rows.
None is needed: Spark keeps state here only per file version, day or hour, never per trip.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from farelake.functions import clock, trip
from farelake.operators.sequences import trailing_totals
from farelake.operators.versions import is_latest_version, with_month
from farelake.operators.zones import BOROUGH_PAIR, join_pickup_zone, join_zone_pair
from farelake.periods import SHARED_RIDE_DAYS
from farelake.plans.monthly import count_wait_values, pay_aggregations, trip_count
from farelake.plans.wait_cache import compute_wait_percentiles
from farelake.schemas import VERSION_COLUMNS
from farelake.serving.questions import with_pay_share
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Transaction
from farelake.streaming.runner import LiveTable, read_trip_stream, upsert

PAY_SHARE = Table(
    "live_pay_share",
    "month string, hvfhs_license_num string, etag string, trip_count bigint,"
    " gross_fare double, driver_pay double, driver_pay_pct double",
    monthly=False,
)
HOURLY_DEMAND = Table(
    "live_hourly_demand",
    "hour_start timestamp_ntz, pickup_zone string, trip_count bigint, priced_count bigint,"
    " mean_dollars_per_mile double, month string",
    compact=True,
)
MORNING_WAIT_VALUES = Table(
    "live_morning_wait_values",
    "month string, pickup_zone string, wait_seconds double, trip_count bigint",
)
MORNING_WAITS = Table(
    "live_morning_waits",
    "month string, pickup_zone string, p50 double, p90 double, sample_size bigint",
    compact=True,
)
TRAILING_MATCH_RATES = Table(
    "live_trailing_match_rates",
    "window_end date, pickup_borough string, dropoff_borough string,"
    " shared_requests bigint, shared_matches bigint, match_rate double",
    monthly=False,
)


def live_pay_share(versioned_trips: DataFrame) -> LiveTable:
    """Build a live table of pay totals per month and licensee, using the latest version seen of each file.

    State is kept for every version, so a version's rows may span batches and versions may arrive out of order.
    """

    def apply_batch(txn: Transaction, totals: DataFrame) -> None:
        latest_totals = totals.withColumn("is_newest", is_latest_version()).filter(
            "is_newest"
        )
        txn.replace_table(PAY_SHARE, with_pay_share(with_month(latest_totals)))

    totals = versioned_trips.groupBy(*VERSION_COLUMNS, "hvfhs_license_num").agg(
        *pay_aggregations()
    )
    return LiveTable(PAY_SHARE, totals, "complete", apply_batch)


def live_hourly_demand(trips: DataFrame, zones: DataFrame) -> LiveTable:
    """Build a live table of hourly pickups and mean fare per mile by zone. Batches rewrite only affected months."""
    hourly_demand = (
        join_pickup_zone(trips.filter(col("pickup_datetime").isNotNull()), zones)
        .groupBy(
            clock.hour_start(col("pickup_datetime")).alias("hour_start"), "pickup_zone"
        )
        .agg(
            trip_count(),
            count(trip.dollars_per_mile()).alias("priced_count"),
            avg(trip.dollars_per_mile()).alias("mean_dollars_per_mile"),
        )
        .withColumn("month", clock.month_of(col("hour_start")))
    )

    def apply_batch(txn: Transaction, updates: DataFrame) -> None:
        upsert(txn, HOURLY_DEMAND, updates, ["hour_start", "pickup_zone"])

    return LiveTable(HOURLY_DEMAND, hourly_demand, "update", apply_batch)


def live_morning_waits(
    trips: DataFrame, zones: DataFrame, hour: int = trip.MORNING_HOUR
) -> LiveTable:
    """Build a live table of exact wait time percentiles per month and zone for one pickup hour.

    Exact percentiles require a count for every distinct wait time. The counts are stored in a table rather
    than in streaming state, and each batch recomputes the percentiles of its affected months from that table.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        if months := txn.append(MORNING_WAIT_VALUES, count_wait_values(batch, zones)):
            counts = txn.read(MORNING_WAIT_VALUES, months)
            txn.replace_months(
                MORNING_WAITS,
                compute_wait_percentiles(counts, ["pickup_zone", "month"]),
            )

    projected_trips = trips.select(
        "month", "pulocationid", "request_datetime", "pickup_datetime"
    )
    return LiveTable(
        MORNING_WAITS,
        projected_trips.filter(trip.pickup_hour() == hour),
        "append",
        apply_batch,
    )


def live_match_rates(
    trips: DataFrame, zones: DataFrame, days: int = SHARED_RIDE_DAYS
) -> LiveTable:
    """Build a live table of shared-ride match rates per borough pair over the ``days`` days before each date.

    Each request is counted once, by pickup date. The sliding windows are derived from the daily counts.
    """
    aggregations = {
        "shared_requests": count("*"),
        "shared_matches": count_if(trip.is_shared_match()),
    }
    daily_counts = (
        join_zone_pair(
            trips.filter(trip.is_shared_request() & col("pickup_datetime").isNotNull()),
            zones,
        )
        .groupBy(trip.pickup_date().alias("pickup_date"), *BOROUGH_PAIR)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    def apply_batch(txn: Transaction, all_daily_counts: DataFrame) -> None:
        window_totals = trailing_totals(
            all_daily_counts, BOROUGH_PAIR, "pickup_date", list(aggregations), days
        )
        match_rates = window_totals.withColumn(
            "match_rate", try_divide("shared_matches", "shared_requests")
        )
        txn.replace_table(TRAILING_MATCH_RATES, match_rates)

    return LiveTable(TRAILING_MATCH_RATES, daily_counts, "complete", apply_batch)


def stream_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all file versions into the pay report, replacing a month's totals when it is republished."""
    path = InputTables(spark, data_dir).address("trips", "republished_trips")
    return live_pay_share(read_trip_stream(spark, path)).run_to_end()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into hourly pickups and prices per zone, updating past hours as late data arrives."""
    tables = InputTables(spark, data_dir)
    trips = read_trip_stream(spark, tables.address("trips"))
    return live_hourly_demand(trips, tables.zone_lookup).run_to_end().drop("month")


def stream_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into exact 8 AM wait percentiles per month and zone."""
    tables = InputTables(spark, data_dir)
    return live_morning_waits(
        read_trip_stream(spark, tables.address("trips")), tables.zone_lookup
    ).run_to_end()


def stream_trailing_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into each borough pair's shared-ride match rate over sliding 90-day windows."""
    tables = InputTables(spark, data_dir)
    return live_match_rates(
        read_trip_stream(spark, tables.address("trips")), tables.zone_lookup
    ).run_to_end()
