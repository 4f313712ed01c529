"""Tests for trip measure expressions and date periods."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from farelake.functions import clock
from farelake.functions import trip as measures
from farelake.functions.files import (
    FileVersion,
    month_from_filename,
    is_monthly_trip_file,
)
from farelake.functions.ratios import abs_pct_change
from farelake.periods import REPORTING_WINDOW, Period
from tests.builders import at, trip_filename, make_df, make_trip, make_trips_df
from tests.comparing import collect_tuples


def values(spark, trips, column):
    return [
        value for (value,) in collect_tuples(make_trips_df(spark, trips).select(column))
    ]


def test_dollars_per_mile_requires_fare_and_positive_distance(spark):
    cases = [
        (10.0, 2.0),
        (-4.0, 2.0),
        (0.0, 2.0),
        (None, 2.0),
        (10.0, 0.0),
        (10.0, -1.0),
        (10.0, None),
    ]
    trips = [
        make_trip(base_passenger_fare=fare, trip_miles=miles) for fare, miles in cases
    ]
    assert values(spark, trips, measures.dollars_per_mile()) == [
        5.0,
        -2.0,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_wait_seconds_preserves_fractions_and_zero_and_nulls_negatives(spark):
    trips = [
        make_trip(wait=0),
        make_trip(wait=0.75),
        make_trip(wait=-1),
        make_trip(request_datetime=None),
        make_trip(wait=1e9),
    ]
    assert values(spark, trips, measures.wait_seconds()) == [0.0, 0.75, None, None, 1e9]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    pickup_col = col("pickup_datetime")
    dst_gap_df = make_trips_df(
        spark, [make_trip(pickup="2024-03-10 02:10", wait=1199.5)]
    )
    result_df = dst_gap_df.select(
        measures.wait_seconds(), measures.pickup_hour(), clock.hour_start(pickup_col)
    )
    assert collect_tuples(result_df) == [(1199.5, 2, at("2024-03-10 02:00"))]


def test_day_of_week_uses_iso_numbering(spark):
    trips = [make_trip(pickup="2024-09-01"), make_trip(pickup="2024-09-02")]
    assert values(spark, trips, measures.time_parts()["day_of_week"]) == [7, 1]


def test_rush_hours_are_start_inclusive_and_end_exclusive(spark):
    monday_times = [
        "06:59",
        "07:00",
        "09:59",
        "10:00",
        "15:59",
        "16:00",
        "18:59",
        "19:00",
    ]
    trips = [make_trip(pickup=f"2024-09-02 {time}") for time in monday_times] + [
        make_trip(pickup="2024-09-07 08:00")
    ]
    assert values(spark, trips, measures.is_rush_hour().cast("int")) == [
        0,
        1,
        1,
        0,
        0,
        1,
        1,
        0,
        0,
    ]


def test_gross_fare_is_null_if_any_component_is_null(spark):
    trips = [
        make_trip(),
        *(make_trip(**{column: None}) for column in measures.GROSS_FARE_PARTS),
    ]
    assert values(spark, trips, measures.gross_fare()) == [20.0] + [None] * 7


def test_flag_is_true_only_for_exact_uppercase_y(spark):
    trips = [
        make_trip(shared_request_flag=flag) for flag in ("Y", "y", "Y ", "N", "", None)
    ]
    assert values(spark, trips, measures.is_shared_request()) == [True] + [False] * 5


def test_unknown_licensee_name_falls_back_to_code(spark):
    trips = [
        make_trip(hvfhs_license_num=code)
        for code in ("HV0003", "HV0004", "HV0005", "hv0003", None)
    ]
    names = values(spark, trips, measures.licensee_name(col("hvfhs_license_num")))
    assert names == ["Uber", "Via", "Lyft", "hv0003", None]


def test_abs_pct_change_is_non_negative_and_null_for_zero_baseline(spark):
    changes_df = make_df(
        spark,
        [(100.0, 70.0), (100.0, 120.0), (-50.0, 0.0), (0.0, 50.0)],
        "a double, b double",
    )
    assert collect_tuples(changes_df.select(abs_pct_change(col("a"), col("b")))) == [
        (30,),
        (20,),
        (100,),
        (None,),
    ]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    times = [
        "1969-12-31 23:54:59.9",
        "1969-12-31 23:55",
        "1969-12-31 23:59:59.9",
        "1970-01-01 00:00",
    ]
    bucket_col = clock.time_bucket(col("pickup_datetime"), timedelta(minutes=5))
    buckets = values(spark, [make_trip(pickup=time) for time in times], bucket_col)
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]


def test_month_is_parsed_only_from_valid_filenames(spark):
    filenames = [
        trip_filename("2024-09"),
        trip_filename("2024-13"),
        trip_filename("2024-9"),
        f"{trip_filename('2024-09')}\n",
        "x.parquet",
    ]
    files_df = make_df(
        spark, [(name,) for name in filenames], "filename string"
    ).filter(is_monthly_trip_file(col("filename")))
    assert collect_tuples(files_df.select(month_from_filename(col("filename")))) == [
        ("2024-09",)
    ]
    assert FileVersion(filenames[0], "tag").month == "2024-09"


@pytest.mark.parametrize(
    "newest, days, first",
    [
        ("2024-12", 30, "2024-11"),
        ("2025-03", 30, "2025-01"),
        ("2025-05", 30, "2025-04"),
        ("2024-12", 90, "2024-09"),
        ("2025-03", 90, "2024-12"),
        ("2025-05", 90, "2025-01"),
    ],
)
def test_month_lookback_is_measured_in_days(newest, days, first):
    period = Period.months_reaching_back(newest, days)
    assert (period.first_month, period.last_month) == (first, newest)


def test_relative_periods_ignore_time_of_day():
    now = at("2025-01-01 23:59")
    assert Period.month_before(now) == Period(date(2024, 12, 1), date(2025, 1, 1))
    assert Period.days_before(now, 30) == Period(date(2024, 12, 2), date(2025, 1, 1))
    assert REPORTING_WINDOW.midpoint == date(2024, 11, 1)


def test_rejects_empty_period():
    with pytest.raises(ValueError, match="must end after"):
        Period(date(2025, 1, 1), date(2025, 1, 1))
