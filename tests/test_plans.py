"""Test that the scans, joins and shuffles in physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import avg, lit, median, percentile

from farelake.ingest.cycle import ingest_latest_versions, get_last_seen_versions
from farelake.ingest.trip_table import enrich
from farelake.ingest.validation import with_verdict
from farelake.operators.percentiles import PercentileSpec, exact_percentiles
from farelake.operators.versions import filter_to_latest_versions
from farelake.periods import REPORTING_WINDOW
from farelake.plans import monthly
from farelake.plans.monthly import (
    FARE_MEDIANS,
    FARE_VALUES,
    PAY_TOTALS,
    SHARED_COUNTS,
    WAIT_VALUES,
    fare_values,
)
from farelake.serving.backfill import rank_waits_by_day
from farelake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from farelake.sources.buckets import ArchiveBucket
from farelake.sources.tables import InputTables
from farelake.streaming.landing import DISTINCT_TRIPS, deduplicate_batch
from tests.builders import settings
from tests.comparing import assert_same_rows, get_physical_plan, work_done


@pytest.fixture
def tables(spark, sample_dir):
    """Yield the input tables with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield InputTables(spark, sample_dir)


def get_aggregate_plan(aggregate, tables):
    return get_physical_plan(
        aggregate.plan(tables.trips, tables.zone_lookup).to(aggregate.schema)
    )


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "aggregate, columns, pushed",
    [
        (FARE_VALUES, 5, "GreaterThan(trip_miles,0.0)"),
        (WAIT_VALUES, 4, "IsNotNull(request_datetime)"),
        (SHARED_COUNTS, 5, "EqualNullSafe(shared_request_flag,Y)"),
        (PAY_TOTALS, 10, ""),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    tables, aggregate, columns, pushed
):
    scan = next(
        node
        for node in get_aggregate_plan(aggregate, tables).split("\n\n")
        if "/trips.parquet" in node
    )
    assert re.search(r"ReadSchema: struct<(.*)>", scan).group(1).count(":") == columns
    assert pushed in scan


@pytest.mark.parametrize("per_trip", [fare_values, enrich, with_verdict])
def test_per_trip_transforms_do_not_shuffle(tables, per_trip):
    plan = get_physical_plan(
        per_trip(filter_to_latest_versions(tables.all_versions), tables.zone_lookup)
    )
    assert "Exchange" not in get_plan_operators(plan)
    assert "EqualTo(etag," in plan


def test_zone_lookup_over_size_limit_is_not_broadcast(spark, tables):
    with settings(spark, {MAX_BROADCAST_BYTES: 1000}):
        assert "BroadcastExchange" not in get_plan_operators(
            get_aggregate_plan(SHARED_COUNTS, tables)
        )


def test_fare_medians_use_one_pruned_scan_and_one_shuffle(tables):
    plan = get_aggregate_plan(FARE_MEDIANS, tables)
    scan = next(node for node in plan.split("\n\n") if "/trips.parquet" in node)
    assert (
        plan.count("/trips.parquet") == get_plan_operators(plan).count("Exchange") == 1
    )
    assert re.search(r"ReadSchema: struct<(.*)>", scan).group(1).count(":") == 5
    assert "GreaterThan(trip_miles,0.0)" in scan
    assert not re.search("Python|SortMergeJoin|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "limit", [100_000, 200, 5], ids=["sorted whole", "some crowded", "huge input"]
)
def test_percentiles_with_totals_scan_trips_only_twice(spark, tables, limit):
    keys = ["pulocationid", "dolocationid"]
    totals = [avg("tips").alias("tips")]
    specs = [
        PercentileSpec("trip_miles", {"p50": 0.5}),
        PercentileSpec("driver_pay", {"p90": 0.9}),
    ]
    with settings(spark, {MAX_GROUP_ROWS: limit}), work_done(spark) as metrics:
        result = exact_percentiles(tables.trips, keys, *specs, totals=totals).toArrow()
    assert metrics.plans.count("/trips.parquet") == 2
    expected_df = tables.trips.groupBy(keys).agg(
        median("trip_miles"), percentile("driver_pay", 0.9), *totals
    )
    assert_same_rows(result, expected_df)


def test_noop_ingest_skips_archive_scan_despite_missing_listed_version(
    spark, tables, warehouse
):
    archive = ArchiveBucket(tables)
    last_seen_versions = get_last_seen_versions(tables.bucket_listings)
    assert archive.readable(archive.listing()).count() < archive.listing().count()
    ingest_latest_versions(warehouse, archive, last_seen_versions)
    with work_done(spark) as metrics:
        ingest_latest_versions(warehouse, archive, last_seen_versions)
    assert metrics.rows_read < tables.trips.count() / 10


def test_rolling_windows_do_not_replicate_rows_per_window(spark):
    waits_df = spark.range(200_000).selectExpr(
        "date_add(DATE '2024-09-01', int(id % 60)) AS pickup_date",
        "'Harbour' AS pickup_zone",
        "8 AS hour_of_day",
        "bigint(exp(17 + id / 50000)) AS wait_micros",
        "1L AS trip_count",
    )
    with work_done(spark) as metrics:
        rank_waits_by_day(waits_df, REPORTING_WINDOW).collect()
    assert metrics.rows_shuffled < 3 * waits_df.count()


def test_value_lists_are_shuffled_as_counts(spark):
    counts_df = spark.range(10).selectExpr(
        "'2024-09' AS month", "double(9 - id) AS wait", "1000L AS trips"
    )
    with work_done(spark) as metrics:
        waits = (
            monthly.collect_value_lists(counts_df, "wait", "waits", "trips")
            .first()
            .waits
        )
    assert waits == sorted(list(range(10)) * 1000) and metrics.rows_shuffled <= 20


def test_deduplicating_small_late_batch_does_not_shuffle_stored_trips(
    spark, tables, warehouse
):
    trips_df = tables.trips.drop("filename", "etag", "published_at")
    warehouse.store(DISTINCT_TRIPS, deduplicate_batch(warehouse.snapshot(), trips_df))
    duplicates_df = trips_df.filter("trip_time % 500 = 0")
    new_trips = duplicates_df.withColumn("tips", lit(-1.0)).distinct().toArrow()
    with work_done(spark) as metrics:
        result_df = deduplicate_batch(
            warehouse.snapshot(),
            duplicates_df.union(spark.createDataFrame(new_trips, trips_df.schema)),
        )
        assert_same_rows(result_df.select(trips_df.columns), new_trips)
    assert 0 < metrics.rows_shuffled < trips_df.count() / 10
