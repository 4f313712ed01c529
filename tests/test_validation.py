"""Tests that trip validation writes its output without any task buffering its whole partition."""

import re

from farelake.ingest.validation import validate_trips
from tests.builders import trip_filename, make_trip, write_tables
from tests.comparing import assert_same_rows, work_done


def write_mixed_validity_tables(output_dir, num_files):
    """Write interleaved valid and invalid trips for ``num_files`` files; return the path and expected status counts."""
    months = [
        f"{2020 + index // 12}-{index % 12 + 1:02d}" for index in range(num_files)
    ]
    trips = [
        make_trip(month, trip_miles=miles)
        for miles in (2.0, 0.0, 3.0)
        for month in months
    ]
    expected_counts = [
        (trip_filename(month), *status_count)
        for month in months
        for status_count in (("ok", 2), ("distance", 1))
    ]
    return write_tables(output_dir, trips=trips), expected_counts


def test_partitioned_write_avoids_sort_in_default_session(spark, tmp_path):
    data_dir, expected_counts = write_mixed_validity_tables(tmp_path, 6)
    with work_done(spark) as metrics:
        assert_same_rows(validate_trips(spark.newSession(), data_dir), expected_counts)
    assert "WriteFiles" in metrics.plans
    assert not re.search(r"\bSort\b", metrics.plans)


def test_preserves_all_trips_when_partitions_exceed_max_concurrent_writers(
    spark, tmp_path
):
    data_dir, expected_counts = write_mixed_validity_tables(tmp_path, 20)
    assert_same_rows(validate_trips(spark.newSession(), data_dir), expected_counts)


def test_preserves_session_max_concurrent_writers_config(spark, tmp_path):
    data_dir, expected_counts = write_mixed_validity_tables(tmp_path, 2)
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(config_key, "0")
    assert_same_rows(validate_trips(session, data_dir), expected_counts)
    assert session.conf.get(config_key) == "0"
