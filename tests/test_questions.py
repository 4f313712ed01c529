"""Test the five analytical queries against hand-computed results, plus query dispatch and the CLI."""

import json
import re
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.errors import AnalysisException

from farelake.cli import main
from farelake.periods import DEFAULT_AS_OF, REPORTING_WINDOW, Period
from farelake.plans.aggregate import refresh_aggregates
from farelake.plans.daily import (
    DAILY_RUSH_TIMES,
    DAILY_SHARED_COUNTS,
    DAILY_WAITS,
    MONTHLY_RUSH_TIMES,
)
from farelake.plans.monthly import FARE_MEDIANS, PAY_TOTALS, RUSH_MEDIANS, SHARED_COUNTS
from farelake.serving import as_of, questions
from farelake.serving.menu import UnknownQuestionError, ask
from tests.builders import (
    trip_filename,
    write_trip_file,
    make_trip,
    make_trips_df,
    write_tables,
    make_zones_df,
)
from tests.comparing import assert_same_rows, collect_tuples


def build_snapshot(warehouse, trips, *aggregates):
    refresh_aggregates(
        warehouse,
        aggregates,
        make_trips_df(warehouse.spark, trips),
        make_zones_df(warehouse.spark),
    )
    return warehouse.snapshot()


def test_fare_cells_group_and_break_ties_by_zone_name(warehouse):
    fares = {1: 8.0, 4: 12.0, 6: 10.0, 3: 10.0000001}
    trips = [
        make_trip(pulocationid=zone, base_passenger_fare=fare)
        for zone, fare in fares.items()
    ]
    result_df = questions.dearest_cells(
        build_snapshot(warehouse, trips, FARE_MEDIANS)
    ).rows
    assert collect_tuples(result_df.select("pickup_zone", "trip_count")) == [
        ("Airfield", 1),
        ("Harbour", 2),
        (None, 1),
    ]


def test_as_of_fare_cells_require_200_trips_and_complete_month(warehouse):
    snapshot = build_snapshot(
        warehouse, [make_trip(pulocationid=2)] * 199 + [make_trip()] * 200, FARE_MEDIANS
    )
    assert questions.dearest_cells(snapshot).rows.count() == 2
    assert collect_tuples(
        as_of.rank_fare_cells_as_of(snapshot, date(2024, 10, 1)).rows
    ) == [("Harbour", 8, 1, 5.0, 200)]
    assert as_of.rank_fare_cells_as_of(snapshot, date(2024, 9, 30)).rows.count() == 0


def test_trailing_window_ends_before_as_of_date_regardless_of_source_file(warehouse):
    waits = {"2024-12-01": 1, "2024-12-02": 10, "2024-12-31": 20, "2025-01-01": 1000}
    snapshot = build_snapshot(
        warehouse,
        [make_trip(pickup=f"{day} 08:03", wait=wait) for day, wait in waits.items()],
        DAILY_WAITS,
    )
    assert_same_rows(
        as_of.rank_waits_as_of(snapshot, DEFAULT_AS_OF).rows,
        [("Harbour", 15.0, 19.0, 2)],
    )


def test_only_as_of_match_rate_counts_unrequested_matches(warehouse):
    def make_trips(count, request_flag, match_flag, **overrides):
        return [
            make_trip(
                pickup="2024-12-02",
                shared_request_flag=request_flag,
                shared_match_flag=match_flag,
                **overrides,
            )
        ] * count

    trips = (
        make_trips(100, "Y", "Y")
        + make_trips(400, "Y", None)
        + make_trips(450, "N", "Y")
        + make_trips(499, "Y", "Y", dolocationid=3)
    )
    snapshot = build_snapshot(warehouse, trips, SHARED_COUNTS, DAILY_SHARED_COUNTS)
    assert collect_tuples(questions.best_matching_pairs(snapshot).rows) == [
        ("Harbour", "Market", 0.2, 500)
    ]
    assert collect_tuples(
        as_of.rank_match_rates_as_of(snapshot, DEFAULT_AS_OF).rows
    ) == [("Harbour", "Market", 1.1, 500)]


def test_driver_pay_is_included_when_gross_fare_is_null_or_zero(warehouse):
    trips = [
        make_trip(),
        make_trip(tips=None, driver_pay=15.0),
        make_trip("2024-08", base_passenger_fare=-10.0),
    ]
    snapshot = build_snapshot(warehouse, trips, PAY_TOTALS)
    september_row = ("2024-09", "HV0003", "Uber", 20.0, 25.0, 125.0)
    assert collect_tuples(questions.pay_shares(snapshot).rows) == [
        ("2024-08", "HV0003", "Uber", 0.0, 10.0, None),
        september_row,
    ]
    assert collect_tuples(questions.pay_shares(snapshot, REPORTING_WINDOW).rows) == [
        september_row
    ]


def test_half_period_uses_mean_of_monthly_medians_except_in_exact_query(warehouse):
    durations = {
        "2024-09-02": [100, 100, 100],
        "2024-10-07": [400],
        "2024-11-04": [150],
        "2024-12-02": [150],
    }
    trips = [
        make_trip(day[:7], f"{day} 08:00", trip_time=time)
        for day, times in durations.items()
        for time in times
    ]
    snapshot = build_snapshot(
        warehouse, trips, RUSH_MEDIANS, DAILY_RUSH_TIMES, MONTHLY_RUSH_TIMES
    )
    monthly_df = questions.biggest_rush_shifts(snapshot, min_trips=2).rows
    assert collect_tuples(monthly_df) == [("North", "North", 250.0, 150.0, 40.0, 4, 2)]
    exact_df = as_of.rank_rush_shifts(snapshot, REPORTING_WINDOW).rows
    assert collect_tuples(exact_df) == [("North", "North", 100.0, 150.0, 50.0, 4, 2)]


def test_increase_from_zero_ranks_first(warehouse):
    route_times = {
        (1, 1): (100, 120),
        (1, 3): (100, 70),
        (3, 3): (0, 50),
        (5, 1): (1, 900),
        (6, 1): (1, 900),
    }
    trips = [
        make_trip(month, pulocationid=pickup, dolocationid=dropoff, trip_time=time)
        for (pickup, dropoff), times in route_times.items()
        for month, time in zip(("2024-09", "2024-10"), times)
    ]
    result = questions.biggest_rush_shifts(
        build_snapshot(warehouse, trips, RUSH_MEDIANS), min_trips=1
    )
    assert collect_tuples(result.rows.select("pct_change")) == [
        (None,),
        (30.0,),
        (20.0,),
    ]


@pytest.mark.parametrize("number", [None, "", "0", "6", " 2", "04", "q1"])
def test_missing_or_unknown_question_raises(warehouse, number):
    with pytest.raises(UnknownQuestionError, match=r"choose one of 1 \(fares\)"):
        ask(warehouse.snapshot(), number)


def test_as_of_query_raises_without_daily_tables(warehouse):
    with pytest.raises(LookupError, match="daily_waits"):
        ask(build_snapshot(warehouse, [make_trip()], PAY_TOTALS), 2, DEFAULT_AS_OF)


@pytest.mark.parametrize(
    "start, end", [("2024-09-01", "2024-12-01"), ("2024-08-20", "2024-12-09")]
)
def test_exact_medians_over_partial_months_count_late_rows_once(warehouse, start, end):
    window = Period(date.fromisoformat(start), date.fromisoformat(end))
    weekdays = [
        day
        for offset in range(160)
        if (day := date(2024, 12, 31) - timedelta(days=offset)).weekday() < 5
    ]
    times = {day: 100 + day.toordinal() ** 2 % 997 for day in weekdays}
    trips = [
        make_trip(f"2024-{9 + day.day % 4:02d}", f"{day} 08:00", trip_time=time)
        for day, time in times.items()
    ]
    snapshot = build_snapshot(warehouse, trips, DAILY_RUSH_TIMES, MONTHLY_RUSH_TIMES)
    times_by_half = [
        [time for day, time in times.items() if half_start <= day < half_end]
        for half_start, half_end in (
            (window.start, window.midpoint),
            (window.midpoint, window.end),
        )
    ]
    result_df = ask(snapshot, 5, DEFAULT_AS_OF, window).rows.select(
        "med_1", "med_2", "size_1", "size_2"
    )
    assert collect_tuples(result_df) == [
        (*map(median, times_by_half), *map(len, times_by_half))
    ]


def test_cli_syncs_and_runs_queries(spark, tmp_path, capsys):
    def run_cli(*argv):
        exit_code = main([argv[0], str(tmp_path / "state"), *argv[1:]])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    bucket_dir = tmp_path / "bucket"
    write_trip_file(
        bucket_dir, "2024-09", [make_trip(wait=wait) for wait in (100, 200)]
    )
    # Simulate an uploaded file that is not valid Parquet.
    (bucket_dir / trip_filename("2024-10")).write_bytes(b"half an upload")
    assert run_cli("init", "--sketches") == (0, [])
    exit_code, report = run_cli("sync", str(bucket_dir))
    assert (exit_code, [row["outcome"] for row in report]) == (1, ["new", "failed"])
    expected_row = {
        "row_no": 1,
        "pickup_zone": "Harbour",
        "p50": 150,
        "p90": 190,
        "sample_size": 2,
    }
    assert (
        run_cli("ask", "2")
        == run_cli("ask", "2", "--now", "2024-09-03T06:00")
        == (0, [expected_row])
    )
    assert run_cli("ask", "2", "--now", "2024-09-02T23:00") == (0, [])
    assert [(row["month"], row["trip_count"]) for row in run_cli("status")[1]] == [
        ("2024-09", 2)
    ]


def test_cli_lists_and_runs_jobs_without_overwriting_output(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    jobs = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert "pay_totals" in [entry["job"] for entry in jobs] and all(
        entry["purpose"] for entry in jobs
    )

    command = [
        "run",
        "pay_totals",
        write_tables(tmp_path / "tables", trips=[make_trip()]),
        str(tmp_path / "result"),
    ]
    assert main(command) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert collect_tuples(spark.read.parquet(command[-1]).select("gross_fare")) == [
        (20.0,)
    ]
