"""Audits of the changes in republished files and whether the served results reflect them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
)

from farelake import schemas
from farelake.functions import trip
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranking import rank_within
from farelake.operators.versions import (
    is_latest_version,
    list_file_months,
    get_latest_trip_files,
    version_window,
    filter_to_versions,
    with_month,
)
from farelake.plans.monthly import FARE_CELL, fare_values, median_fares, trip_count
from farelake.serving.questions import HOTSPOT_CELLS, fare_ranking_order
from farelake.session import ROWS_PER_TASK, checkpoint_dataframe, get_size_limit
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Warehouse

# Rows removed (``old``) or added (``new``) by each version, with the number of copies of each.
TRIP_CHANGES = Table(
    "trip_changes",
    f"filename string, etag string, side string, copies bigint, {schemas.TRIP_FILE_SCHEMA}, month string",
)

_VERSION_KEYS = ["filename", "etag"]
_NON_FARE_COLUMNS = [
    name for name in schemas.TRIP_COLUMNS if name != "base_passenger_fare"
]


def _sum_where(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with ``row_count``.

    Nearly every trip has a unique key, so map-side aggregation would barely reduce the shuffle
    while forcing each task to hold all of its input rows.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_size_limit(spark, ROWS_PER_TASK))
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def build_version_chain(versions: DataFrame) -> DataFrame:
    """Return one row per file version with its ``trip_count``, ``previous_etag`` and ``next_etag``."""
    return (
        versions.groupBy(*schemas.VERSION_COLUMNS)
        .agg(trip_count())
        .withColumn("previous_etag", lag("etag").over(version_window()))
        .withColumn("next_etag", lead("etag").over(version_window()))
        .drop("published_at")
    )


def diff_versions(versions: DataFrame, version_chain: DataFrame) -> DataFrame:
    """Compute the row-level diff between each version and its predecessor, in the ``TRIP_CHANGES`` schema.

    Each row contributes +1 to its own version and -1 to the next. Unchanged rows cancel out in a single
    aggregation, so trips need no primary key and duplicates are never joined to each other. Files that
    were published only once are skipped.
    """
    file_stats = version_chain.groupBy("filename").agg(
        F.sum("trip_count").alias("trips"), count("previous_etag").alias("later")
    )
    republished_counts = {
        row.filename: row.trips for row in file_stats.filter(col("later") > 0).collect()
    }
    row_columns = ["filename", *schemas.TRIP_COLUMNS]
    republished_trips = (
        versions.filter(col("filename").isin(list(republished_counts)))
        .join(broadcast_if_small(version_chain), _VERSION_KEYS)
        .select(
            *row_columns,
            when(col("previous_etag").isNotNull(), col("etag")).alias("own_etag"),
            "next_etag",
        )
    )
    deltas = stack(lit(2), "own_etag", lit(1), "next_etag", lit(-1))
    net_delta = col("net")
    return with_month(
        _repartition_by_keys(
            republished_trips, row_columns, sum(republished_counts.values())
        )
        .select(*row_columns, deltas.alias("etag", "vote"))
        .filter(col("etag").isNotNull())
        .groupBy(*_VERSION_KEYS, *schemas.TRIP_COLUMNS)
        .agg(F.sum("vote").alias("net"))
        .filter(net_delta != 0)
        .withColumns(
            {
                "side": when(net_delta > 0, "new").otherwise("old"),
                "copies": F.abs(net_delta),
            }
        )
    )


def summarize_changes(changes: DataFrame, version_chain: DataFrame) -> DataFrame:
    """Return the unchanged, repriced, added and removed row counts and net fare change per republished version.

    An old and a new row that differ only in base fare count as one repriced trip. This triggers a count
    of ``changes``, so pass a materialized DataFrame.
    """
    is_new = col("side") == "new"
    copies = col("copies")
    old_count, new_count = col("old"), col("new")
    trip_keys = [*_VERSION_KEYS, *_NON_FARE_COLUMNS]
    totals = (
        _repartition_by_keys(changes, trip_keys, changes.count())
        .groupBy(trip_keys)
        .agg(
            _sum_where(~is_new, copies).alias("old"),
            _sum_where(is_new, copies).alias("new"),
            F.sum(when(is_new, copies).otherwise(-copies) * trip.fare_cents()).alias(
                "cents"
            ),
        )
        .groupBy(*_VERSION_KEYS)
        .agg(
            F.sum(least(old_count, new_count)).alias("repriced"),
            _sum_where(new_count > old_count, new_count - old_count).alias("added"),
            _sum_where(old_count > new_count, old_count - new_count).alias("removed"),
            F.sum("cents").alias("fare_change_cents"),
        )
    )
    unchanged_count = (col("trip_count") - col("repriced") - col("added")).alias(
        "unchanged"
    )
    return (
        version_chain.filter(col("previous_etag").isNotNull())
        .join(totals, _VERSION_KEYS, "left")
        .fillna(0)
        .select(
            *_VERSION_KEYS,
            "previous_etag",
            unchanged_count,
            "repriced",
            "added",
            "removed",
            "fare_change_cents",
        )
    )


def compare_hotspot_ranks(
    trips_before: DataFrame,
    trips_after: DataFrame,
    zones: DataFrame,
    k: int = HOTSPOT_CELLS,
) -> DataFrame:
    """Return the before and after rank and median of each cell in the monthly top ``k`` of either dataset."""
    combined_trips = trips_before.withColumn("side", lit("before")).unionByName(
        trips_after.withColumn("side", lit("after"))
    )
    cells = median_fares(fare_values(combined_trips, zones), per=["month", "side"])
    ranked_cells = rank_within(cells, ["month", "side"], fare_ranking_order(), "rank")
    pivot_exprs = [
        F.max(when(col("side") == side, col(column))).alias(f"{name}_{side}")
        for name, column in (("rank", "rank"), ("median", "median_dollars_per_mile"))
        for side in ("before", "after")
    ]
    return (
        ranked_cells.groupBy("month", *FARE_CELL)
        .agg(*pivot_exprs)
        .filter(least("rank_before", "rank_after") <= k)
    )


def reconcile(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare trip and fare totals of the ledger and latest versions, assigning a ``status`` per file and licensee."""
    totals = versions.groupBy(*schemas.VERSION_COLUMNS, "hvfhs_license_num").agg(
        count("*").alias("trips"), F.sum(trip.fare_cents()).alias("fare_cents")
    )
    pivot_exprs = [
        _sum_where(col(side), col(metric)).alias(f"{side}_{metric}")
        for metric in ("trips", "fare_cents")
        for side in ("served", "current")
    ]
    status = (
        when(col("served_trips") == 0, "missing")
        .when(col("served_trips") != col("current_trips"), "stale")
        .when(col("served_fare_cents") != col("current_fare_cents"), "stale")
        .otherwise("current")
    )
    return (
        totals.withColumn("current", is_latest_version())
        .join(
            ledger.select(*_VERSION_KEYS, lit(True).alias("served")),
            _VERSION_KEYS,
            "left",
        )
        .filter(col("served") | col("current"))
        .groupBy("filename", "hvfhs_license_num")
        .agg(*pivot_exprs)
        .withColumn("status", status)
    )


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the row-level diff of each republished file and return a summary by change type."""
    versions = InputTables(spark, data_dir).all_versions
    version_chain = checkpoint_dataframe(build_version_chain(versions))
    changes = Warehouse.in_scratch(spark, TRIP_CHANGES.name).store(
        TRIP_CHANGES, diff_versions(versions, version_chain)
    )
    return summarize_changes(changes, version_chain)


def correction_hotspot_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections changed the top 100 fare cells of each republished month."""
    tables = InputTables(spark, data_dir)
    corrected_months = list_file_months(tables.republished_trips)
    corrected_files = [
        file
        for file in get_latest_trip_files(tables.all_versions)
        if file.month in corrected_months
    ]
    trips_before = tables.trips.filter(
        col("filename").isin([file.filename for file in corrected_files])
    )
    return compare_hotspot_ranks(
        trips_before,
        filter_to_versions(tables.all_versions, corrected_files),
        tables.zone_lookup,
    )


def audit_stale_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which licensees' totals are missing or stale under an existing ledger, and by how much."""
    tables = InputTables(spark, data_dir)
    return reconcile(tables.file_tracking, tables.all_versions)
