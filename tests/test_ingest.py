"""Ingestion tests: after any file arrivals, failures or corrections, state matches a rebuild from the final files."""

import time

import pytest
from farelake.ingest.cycle import sync
from farelake.ingest.trip_table import CURRENT_TRIPS, publish_current_trips
from farelake.ingest.validation import (
    CHECKED_TRIPS,
    read_accepted_trips,
    count_verdicts,
    read_quarantined_trips,
)
from farelake.plans.aggregate import refresh_aggregates
from farelake.plans.monthly import PAY_TOTALS
from farelake.serving.desk import QueryService
from farelake.serving.menu import ask, serve_all_questions
from farelake.sources.buckets import ZONE_FILE, FolderBucket
from farelake.streaming.watch import stream_drops, watch_bucket
from tests.builders import (
    ZONES,
    at,
    trip_filename,
    write_trip_file,
    make_trip,
    make_trips_df,
    make_zones_df,
)
from tests.comparing import assert_same_rows, collect_tuples


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_monthly_trips(fare=10.0):
    return [
        make_trip(base_passenger_fare=fare, shared_request_flag="Y", wait=fare * factor)
        for factor in (1, 2, 2)
    ]


@pytest.fixture
def folder(tmp_path):
    write_trip_file(tmp_path / "bucket", "2024-09", make_monthly_trips())
    write_trip_file(tmp_path / "bucket", "2024-10", make_monthly_trips())
    return tmp_path / "bucket"


@pytest.fixture
def bucket(spark, folder):
    return FolderBucket(spark, str(folder))


def outcomes(report_df):
    return [
        outcome
        for _, outcome in sorted(
            collect_tuples(report_df.select("filename", "outcome"))
        )
    ]


def test_repeated_sync_creates_no_commit(warehouse, bucket):
    assert outcomes(sync(warehouse, bucket)) == ["new", "new"]
    commit_no = warehouse.snapshot().commit_no
    assert outcomes(sync(warehouse, bucket)) == ["unchanged", "unchanged"]
    assert warehouse.snapshot().commit_no == commit_no


@pytest.mark.parametrize("content", [b"half an upload", b""])
def test_unreadable_file_is_skipped_and_retried(
    warehouse, bucket, folder, caplog, content
):
    # Simulate an uploaded file that is not valid Parquet.
    (folder / trip_filename("2024-09")).write_bytes(content)
    assert outcomes(sync(warehouse, bucket)) == ["failed", "new"]
    assert f"Could not ingest {trip_filename('2024-09')}" in caplog.text
    write_trip_file(folder, "2024-09", make_monthly_trips())
    assert outcomes(sync(warehouse, bucket)) == ["new", "unchanged"]


def test_invalid_filename_is_reported(warehouse, bucket, folder, caplog):
    (folder / "trips_october.parquet").write_bytes(
        (folder / trip_filename("2024-10")).read_bytes()
    )
    assert outcomes(sync(warehouse, bucket)) == ["new", "new", "failed"]
    assert "trips_october.parquet, which stays due: its name is not" in caplog.text


def test_corrupt_data_pages_fail_only_the_affected_file(warehouse, bucket, folder):
    # Simulate corruption by zeroing the first data pages while leaving the footer intact.
    path = folder / trip_filename("2024-09")
    content = path.read_bytes()
    path.write_bytes(content[:4] + bytes(400) + content[404:])
    assert outcomes(sync(warehouse, bucket)) == ["failed", "new"]
    assert warehouse.snapshot().months(PAY_TOTALS) == ["2024-10"]


def test_unusable_zone_lookup_blocks_ingestion(warehouse, bucket, folder, caplog):
    valid_csv = (folder / ZONE_FILE).read_text()
    # Simulate a lookup file with the wrong delimiter, then one with a single malformed row.
    (folder / ZONE_FILE).write_text(valid_csv.replace(",", ";"))
    assert outcomes(sync(warehouse, bucket)) == ["failed", "failed"]
    (folder / ZONE_FILE).write_text(f"{valid_csv}7,Too,Few\n")
    assert outcomes(sync(warehouse, bucket)) == ["new", "new"]
    assert "left out: {'malformed': 1}" in caplog.text


def test_state_is_retained_for_files_removed_from_bucket(
    spark, warehouse, bucket, tmp_path
):
    sync(warehouse, bucket)
    write_trip_file(tmp_path / "later", "2024-11", make_monthly_trips())
    assert outcomes(sync(warehouse, FolderBucket(spark, str(tmp_path / "later")))) == [
        "unlisted"
    ] * 2 + ["new"]
    assert warehouse.snapshot().months(PAY_TOTALS) == ["2024-09", "2024-10", "2024-11"]


def test_reply_is_cached_until_date_or_state_changes(warehouse, bucket, folder):
    sync(warehouse, bucket)
    service = QueryService(warehouse)
    initial_reply = service.reply(2, at("2024-10-02 08:00"))
    assert service.reply(2, at("2024-10-02 23:59")) is initial_reply
    assert service.reply(2, at("2024-10-03")).rows == ()

    write_trip_file(folder, "2024-10", make_monthly_trips(fare=30.0))
    sync(warehouse, bucket)
    updated_reply = service.reply(2, at("2024-10-02 08:00"))
    assert [reply.rows[0].p90 for reply in (initial_reply, updated_reply)] == [20, 60]


def test_watcher_tolerates_missing_bucket_and_detects_republished_file(
    spark, warehouse, tmp_path
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert watcher.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    def get_top_fares():
        return collect_tuples(
            ask(warehouse.snapshot(), 1).rows.select("median_dollars_per_mile")
        )

    folder = tmp_path / "not there yet"
    bucket = FolderBucket(spark, str(folder))
    watcher = watch_bucket(warehouse, bucket, every="200 milliseconds")
    try:
        wait_until(lambda: watcher.lastProgress)
        write_trip_file(folder, "2024-09", make_monthly_trips())
        wait_until(lambda: get_top_fares() == [(5,)])
        watcher.stop()
        watcher = watch_bucket(warehouse, bucket, every="200 milliseconds")
        wait_until(lambda: len(watcher.recentProgress) > 1)
        write_trip_file(folder, "2024-09", make_monthly_trips(fare=30.0))
        wait_until(lambda: get_top_fares() == [(15,)])
    finally:
        watcher.stop()


def test_revalidating_file_replaces_its_accepted_and_quarantined_rows(spark, warehouse):
    tables = [CHECKED_TRIPS]
    zones_df = make_zones_df(spark)
    original_trips = [
        make_trip(),
        make_trip(trip_time=0, dolocationid=999),
        make_trip("2024-10", tips=None),
    ]
    refresh_aggregates(
        warehouse, tables, make_trips_df(spark, original_trips), zones_df
    )
    assert_same_rows(
        count_verdicts(warehouse.snapshot()).select("verdict"),
        [("ok",), ("zone+duration",), ("amount",)],
    )
    corrected_df = make_trips_df(spark, [make_trip(), make_trip()])
    refresh_aggregates(warehouse, tables, corrected_df, zones_df)
    assert_same_rows(read_accepted_trips(warehouse.snapshot()), corrected_df)
    assert_same_rows(
        read_quarantined_trips(warehouse.snapshot()).select("month", "verdict"),
        [("2024-10", "amount")],
    )


def test_trip_table_rewrites_only_republished_months(spark, warehouse):
    trip_versions = [make_trip(), make_trip("2024-10"), make_trip("2024-10")]
    zones_df = make_zones_df(spark)
    publish_current_trips(warehouse, make_trips_df(spark, trip_versions), zones_df)
    september_files = warehouse.read(CURRENT_TRIPS, ["2024-09"]).inputFiles()
    trip_versions.append(
        make_trip("2024-10", etag='"second"', published_at=at("2025-02-01"))
    )
    publish_current_trips(warehouse, make_trips_df(spark, trip_versions), zones_df)
    stored_df = warehouse.read(CURRENT_TRIPS).select("month", "etag")
    assert_same_rows(stored_df, [("2024-09", '"first"'), ("2024-10", '"second"')])
    assert warehouse.read(CURRENT_TRIPS, ["2024-09"]).inputFiles() == september_files
