"""Batch-process the user request log, answering each request as of its own timestamp.

Requests are never joined to raw trips. Each distinct result is computed once, however many users requested it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from farelake.functions import clock, trip
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.ranking import rank_within, top_k_within
from farelake.operators.sequences import trailing_totals
from farelake.operators.versions import version_window, with_month
from farelake.operators.zones import join_zone_pair
from farelake.periods import REPORTING_WINDOW, SHARED_RIDE_DAYS, WAIT_DAYS, Period
from farelake.plans.monthly import (
    fare_values,
    median_fares,
    pay_aggregations,
    trip_count,
)
from farelake.plans.wait_cache import compute_windowed_wait_percentiles
from farelake.schemas import VERSION_COLUMNS
from farelake.serving.menu import QUESTION_REGISTRY
from farelake.serving.questions import fare_ranking_order, with_pay_share
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables


def request_periods(
    requests: DataFrame, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, the date range its question covers (end exclusive)."""
    question = col("question")
    request_date = clock.day_of(col("asked_at"))
    month_start = trunc(request_date, "month")
    status = (
        when(request_date.isNull(), "no_clock")
        .when(question.isin(*QUESTION_REGISTRY), "ok")
        .otherwise("unknown_question")
    )
    date_exprs = {
        "period_start": when(question == "1", add_months(month_start, -1))
        .when(question == "2", date_sub(request_date, WAIT_DAYS))
        .when(question == "3", date_sub(request_date, SHARED_RIDE_DAYS))
        .otherwise(window.start),
        "period_end": when(question == "1", month_start)
        .when(question.isin("2", "3"), request_date)
        .otherwise(window.end),
        "split_date": when(question == "5", window.midpoint),
    }
    period_cols = [
        when(col("status") == "ok", expr).alias(name)
        for name, expr in date_exprs.items()
    ]
    return requests.withColumn("status", status).select(
        "request_id", "status", *period_cols
    )


def _filter_requests(requests: DataFrame, question_id: str) -> DataFrame:
    return requests.filter(
        (col("question") == question_id) & col("asked_at").isNotNull()
    )


def _get_zone_clicks(
    requests: DataFrame, question_id: str, zones: DataFrame
) -> DataFrame:
    """Return a question's requests that clicked a known zone, with the zone name and ``as_of`` request date."""
    clicks = _filter_requests(requests, question_id).join(zones, "locationid")
    as_of = clock.day_of(col("asked_at")).alias("as_of")
    return clicks.select(
        "request_id", "locationid", col("zone_name").alias("pickup_zone"), as_of
    )


def point_in_time_pay(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the selected month's totals for each pay request, from the file version current at request time.

    Trips are first aggregated per version, each valid until the next is published, so the point-in-time
    join runs against a few rows per month instead of raw trips.
    """
    totals = checkpoint_dataframe(
        versions.groupBy(*VERSION_COLUMNS, "hvfhs_license_num").agg(*pay_aggregations())
    )
    validity_intervals = with_month(
        totals.select(*VERSION_COLUMNS).distinct()
    ).withColumn("replaced_at", lead("published_at").over(version_window()))
    asked_at = col("asked_at")
    replaced_at = col("replaced_at")
    as_of_condition = (
        (col("picked_month") == col("month"))
        & (col("published_at") <= asked_at)
        & (replaced_at.isNull() | (asked_at < replaced_at))
    )
    return (
        _filter_requests(requests, "4")
        .join(
            broadcast_if_small(checkpoint_dataframe(validity_intervals)),
            as_of_condition,
        )
        .join(broadcast_if_small(with_pay_share(totals)), list(VERSION_COLUMNS))
        .select(
            "request_id",
            "hvfhs_license_num",
            "etag",
            "gross_fare",
            "driver_pay",
            "driver_pay_pct",
            replaced_at.isNotNull().alias("superseded"),
        )
    )


def clicked_zone_fares(
    requests: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the clicked zone's most expensive fare cell and its ``city_rank`` for each fare request.

    Uses the last complete month before the request. The cell's columns are null if the zone had no
    priced trips in that month.
    """
    join_keys = ["month", "pickup_zone"]
    clicks = _get_zone_clicks(requests, "1", zones).withColumn(
        "month", clock.month_of(add_months("as_of", -1))
    )
    ranked_cells = rank_within(
        median_fares(fare_values(trips, zones)),
        ["month"],
        fare_ranking_order(),
        "city_rank",
    )
    top_cells = top_k_within(
        ranked_cells, join_keys, [asc("city_rank")], "zone_rank", 1
    )
    return join_null_safe(
        clicks, broadcast_if_small(checkpoint_dataframe(top_cells)), join_keys, "left"
    ).select(
        "request_id",
        *join_keys,
        "hour_of_day",
        "day_of_week",
        "median_dollars_per_mile",
        "trip_count",
        "city_rank"
    )


def clicked_zone_waits(
    requests: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    lookback_days: int = WAIT_DAYS,
    hour: int = trip.MORNING_HOUR,
) -> DataFrame:
    """Return the clicked zone's wait percentiles over the ``lookback_days`` before each wait request."""
    join_keys = ["locationid", "as_of"]
    clicks = _get_zone_clicks(requests, "2", zones)
    requested_keys = broadcast_if_small(
        checkpoint_dataframe(clicks.select(*join_keys).distinct())
    )
    daily_counts = checkpoint_dataframe(
        trips.filter(trip.has_valid_wait() & (trip.pickup_hour() == hour))
        .groupBy(
            col("pulocationid").alias("locationid"),
            trip.pickup_date().alias("pickup_date"),
            trip.wait_seconds().alias("wait_seconds"),
        )
        .agg(trip_count())
    )
    as_of_dates = sequence(
        date_add("pickup_date", 1), date_add("pickup_date", lookback_days)
    )
    zone_days = daily_counts.select("locationid", "pickup_date").distinct()
    windows = zone_days.withColumn("as_of", explode(as_of_dates)).join(
        requested_keys, join_keys, "left_semi"
    )
    percentiles = broadcast_if_small(
        checkpoint_dataframe(
            compute_windowed_wait_percentiles(daily_counts, windows, "locationid")
        )
    )
    return clicks.join(percentiles, join_keys, "left").select(
        "request_id",
        "pickup_zone",
        "p50",
        "p90",
        zeroifnull("sample_size").alias("sample_size"),
    )


def clicked_zone_match_rates(
    requests: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    lookback_days: int = SHARED_RIDE_DAYS,
) -> DataFrame:
    """Return the clicked zone's shared-ride match rate over the ``lookback_days`` before each question 3 request."""
    conditions = {
        "total_requests": trip.is_shared_request(),
        "matches": trip.is_shared_match(),
    }
    daily_counts = (
        join_zone_pair(
            trips.filter(trip.is_shared_request() | trip.is_shared_match()), zones
        )
        .filter(col("pickup_datetime").isNotNull())
        .groupBy(
            col("pulocationid").alias("locationid"),
            trip.pickup_date().alias("pickup_date"),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    rolling_totals = trailing_totals(
        daily_counts, ["locationid"], "pickup_date", list(conditions), lookback_days
    )
    as_of_totals = broadcast_if_small(
        checkpoint_dataframe(rolling_totals.withColumnRenamed("window_end", "as_of"))
    )
    clicks = _get_zone_clicks(requests, "3", zones)
    return clicks.join(as_of_totals, ["locationid", "as_of"], "left").select(
        "request_id",
        "pickup_zone",
        try_divide("matches", "total_requests").alias("match_rate"),
        zeroifnull("total_requests").alias("total_requests"),
    )


def resolve_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request and resolve the date range its question covers."""
    return request_periods(InputTables(spark, data_dir).view_requests)


def pay_report_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time pay totals for each request, flagging those since superseded by a correction."""
    tables = InputTables(spark, data_dir)
    return point_in_time_pay(tables.view_requests, tables.all_versions)


def zone_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked zone's most expensive fare cell and its citywide rank for the month before the request."""
    tables = InputTables(spark, data_dir)
    return clicked_zone_fares(tables.view_requests, tables.trips, tables.zone_lookup)


def zone_wait_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked zone's 8 AM wait percentiles over the 30 days before the request."""
    tables = InputTables(spark, data_dir)
    return clicked_zone_waits(tables.view_requests, tables.trips, tables.zone_lookup)


def zone_shared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked zone's shared-ride match rate over the 90 days before the request."""
    tables = InputTables(spark, data_dir)
    return clicked_zone_match_rates(
        tables.view_requests, tables.trips, tables.zone_lookup
    )
