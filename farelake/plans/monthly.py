"""Pre-aggregates for the five questions, with one partition per monthly file.

Counts and sums are additive across months. Percentiles are not, so fares and wait times are stored as
full distributions. They are stored as rows, which distribute across the cluster, unlike one array per
group. Wait times repeat often, so they are stored as a count per distinct value. Fares per mile are
nearly unique, so they are stored unaggregated, which avoids a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from farelake.functions import trip
from farelake.functions.files import filename_for_month
from farelake.operators.percentiles import (
    PercentileSpec,
    log_bin_index,
    duration_percentiles,
    exact_percentiles,
)
from farelake.operators.versions import with_month
from farelake.operators.zones import (
    BOROUGH_PAIR,
    ZONE_PAIR,
    join_pickup_zone,
    join_zone_pair,
)
from farelake.plans.aggregate import Aggregate, build_state

# Grouping keys of a fare cell. Keyed by zone name, so location ids with the same name are grouped together.
FARE_CELL = ("pickup_zone", "hour_of_day", "day_of_week")

# Number of log-scale bins per factor of e, used to sort a value list bin by bin.
_LIST_BIN_RESOLUTION = 8.0


def trip_count() -> Column:
    """Return the row count of a group, aliased as ``trip_count``."""
    return count("*").alias("trip_count")


def pay_aggregations() -> list[Column]:
    """Return the aggregate expressions for ``trip_count``, ``gross_fare`` and ``driver_pay``.

    A trip with a null gross fare still contributes its driver pay. A sum with no non-null inputs is null.
    """
    return [
        trip_count(),
        F.sum(trip.gross_fare()).alias("gross_fare"),
        F.sum("driver_pay").alias("driver_pay"),
    ]


def fare_values(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return priced trips from known pickup zones, with their fare cell keys and ``dollars_per_mile``."""
    fare_cols = {
        "location_id": col("pulocationid"),
        "dollars_per_mile": trip.dollars_per_mile(),
    }
    return join_pickup_zone(trips.filter(trip.is_priced()), zones).withColumns(
        trip.time_parts() | fare_cols
    )


def median_fares(fares: DataFrame, per: Sequence[str] = ("month",)) -> DataFrame:
    """Compute the exact median and trip count from ``fare_values``, grouped by fare cell and the ``per`` columns."""
    median_spec = PercentileSpec(
        "dollars_per_mile", {"median_dollars_per_mile": 0.5}, count="trip_count"
    )
    return exact_percentiles(fares, [*FARE_CELL, *per], median_spec)


def count_wait_values(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per file, pickup id, hour and wait time. Zone names are joined last to avoid shuffling them."""
    derived_cols = {
        "hour_of_day": trip.pickup_hour(),
        "wait_seconds": trip.wait_seconds(),
    }
    grouped = (
        trips.filter(trip.has_valid_wait())
        .withColumns(derived_cols)
        .groupBy("month", "pulocationid", *derived_cols)
    )
    return join_pickup_zone(grouped.agg(trip_count()), zones).withColumnRenamed(
        "pulocationid", "location_id"
    )


def count_shared_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count shared-ride requests and matched requests per file and directed zone pair."""
    return with_month(
        join_zone_pair(trips.filter(trip.is_shared_request()), zones)
        .groupBy("filename", *ZONE_PAIR)
        .agg(
            count("*").alias("shared_requests"),
            count_if(trip.is_shared_match()).alias("shared_matches"),
        )
    )


def total_pay(trips: DataFrame) -> DataFrame:
    """Sum gross fare and driver pay per file and licensee, including trips with unknown zones."""
    return with_month(
        trips.groupBy("filename", "hvfhs_license_num").agg(*pay_aggregations())
    )


def median_rush_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median duration and count of rush-hour trips per file and directed borough pair."""
    rush_trips = join_zone_pair(trips.filter(trip.is_timed_rush_trip()), zones)
    median_spec = PercentileSpec("trip_time", {"median_time": 0.5}, count="sample_size")
    return with_month(
        duration_percentiles(rush_trips, [*BOROUGH_PAIR, "filename"], median_spec)
    )


FARE_VALUES = Aggregate(
    "fare_values",
    "month string, location_id bigint, hour_of_day int, day_of_week int, pickup_zone string,"
    " pickup_borough string, dollars_per_mile double",
    plan=fare_values,
)
FARE_MEDIANS = Aggregate(
    "fare_medians",
    "month string, pickup_zone string, hour_of_day int, day_of_week int,"
    " median_dollars_per_mile double, trip_count bigint",
    compact=True,
    plan=lambda trips, zones: median_fares(fare_values(trips, zones)),
)
WAIT_VALUES = Aggregate(
    "wait_values",
    "month string, location_id bigint, hour_of_day int, pickup_zone string,"
    " wait_seconds double, trip_count bigint",
    sorted_by=("hour_of_day",),
    plan=count_wait_values,
)
SHARED_COUNTS = Aggregate(
    "shared_counts",
    "filename string, pickup_zone string, dropoff_zone string,"
    " shared_requests bigint, shared_matches bigint, month string",
    compact=True,
    plan=count_shared_rides,
)
PAY_TOTALS = Aggregate(
    "pay_totals",
    "filename string, hvfhs_license_num string, trip_count bigint,"
    " gross_fare double, driver_pay double, month string",
    plan=lambda trips, _zones: total_pay(trips),
)
RUSH_MEDIANS = Aggregate(
    "rush_medians",
    "filename string, pickup_borough string, dropoff_borough string, month string,"
    " median_time double, sample_size bigint",
    compact=True,
    plan=median_rush_times,
)

# One aggregate per question, in question order.
MONTHLY_AGGREGATES = (FARE_VALUES, WAIT_VALUES, SHARED_COUNTS, PAY_TOTALS, RUSH_MEDIANS)


def collect_value_lists(
    df: DataFrame, value_col: str, output_col: str, count_col: str | None = None
) -> DataFrame:
    """Collect ``value_col`` into one ascending array per file and group, grouping by all other columns.

    Values are binned, and the bins are sorted in parallel and then concatenated. If ``count_col`` holds each
    value's frequency, values are expanded only after concatenation, so the repeats are never shuffled.

    This format is for export to tools that expect plain lists. Each array must fit in one row, so the
    library never reads it and computes percentiles from the stored rows instead.
    """
    keys = [
        column for column in df.columns if column not in (value_col, count_col, "month")
    ]
    group_keys = [xxhash64("month", *keys), "month", *keys]
    entry = struct(value_col, count_col) if count_col else col(value_col)
    bins = df.groupBy(
        *group_keys, log_bin_index(col(value_col), _LIST_BIN_RESOLUTION).alias("band")
    )
    sorted_bins = bins.agg(sort_array(collect_list(entry)).alias("entries"))
    entries = flatten(sort_array(collect_list(struct("band", "entries")))["entries"])
    if count_col:
        entries = flatten(
            transform(
                entries, lambda x: array_repeat(x[value_col], x[count_col].cast("int"))
            )
        )
    value_lists = sorted_bins.groupBy(*group_keys).agg(entries.alias(output_col))
    return value_lists.select(
        filename_for_month(col("month")).alias("filename"), *keys, output_col
    )


def _materialize_aggregate(
    spark: SparkSession, data_dir: str, aggregate: Aggregate
) -> DataFrame:
    return build_state(spark, data_dir, aggregate).read(aggregate)


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all fares per mile and return a ``dpm_values`` array per file, pickup id, hour and weekday."""
    return collect_value_lists(
        _materialize_aggregate(spark, data_dir, FARE_VALUES),
        "dollars_per_mile",
        "dpm_values",
    )


def fare_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the full heat map of median fare per mile by month, zone, hour and weekday."""
    return _materialize_aggregate(spark, data_dir, FARE_MEDIANS)


def wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all wait times and return a ``wait_values`` array, in seconds, per file, pickup id and hour."""
    return collect_value_lists(
        _materialize_aggregate(spark, data_dir, WAIT_VALUES),
        "wait_seconds",
        "wait_values",
        "trip_count",
    )


def shared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return shared-ride request and match counts per file and zone pair."""
    return _materialize_aggregate(spark, data_dir, SHARED_COUNTS).drop("month")


def pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return trip count, gross fare and driver pay per file and licensee."""
    return _materialize_aggregate(spark, data_dir, PAY_TOTALS)


def rush_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the median rush-hour duration per file and borough pair."""
    return _materialize_aggregate(spark, data_dir, RUSH_MEDIANS)
