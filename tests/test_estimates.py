"""Tests that approximate aggregates stay within their error bounds on groups far larger than the sketch size."""

import math
import random

import pytest
from farelake.serving import estimates
from tests.builders import make_trip, write_tables
from tests.comparing import run_sql, collect_tuples

KNOWN_ROUTES = """
    trips SEMI JOIN zones pu ON pu.locationid = pulocationid SEMI JOIN zones dz ON dz.locationid = dolocationid
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset and return its directory.

    One group holds half of all trips. There are thousands of rare routes, and routes on both sides of the 1%
    heavy-hitter threshold.
    """
    rng = random.Random(5)
    trips = []
    for index in range(60_000):
        zone = rng.choice([1, rng.randrange(1, 120)])
        destination = rng.choice(
            [int(rng.paretovariate(0.4)) % 120, rng.randrange(120)]
        )
        trips.append(
            make_trip(
                f"2024-{10 + index % 3}",
                f"2024-12-{rng.choice(['02', '09'])} 08:00",
                rng.expovariate(1 / 300),
                hvfhs_license_num=rng.choice(["HV0003", "HV0003", None]),
                pulocationid=zone,
                dolocationid=destination,
                base_passenger_fare=rng.lognormvariate(index % 3, 1),
                shared_request_flag="Y",
            )
        )
    zones = [(zone, "North", f"Zone {zone}", "Core") for zone in range(120)]
    return write_tables(tmp_path_factory.mktemp("crowded"), trips=trips, zones=zones)


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_one_percent_in_rank(estimate, values, quantile):
    last_index = len(values) - 1
    low = values[math.floor((quantile - 0.01) * last_index)]
    high = values[math.ceil((quantile + 0.01) * last_index)]
    assert low <= estimate <= high


def test_fare_medians_within_error_bounds(spark, data_dir):
    sql = """
        SELECT zone_name, hour(pickup_datetime), isodow(pickup_datetime),
               list_sort(list(base_passenger_fare / trip_miles))
        FROM trips JOIN zones ON locationid = pulocationid
        WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
        GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in collect_tuples(run_sql(sql, data_dir))}
    for *group_key, count, median in collect_tuples(
        estimates.approx_fare_medians(spark, data_dir)
    ):
        values = exact.pop(tuple(group_key))
        assert count == len(values)
        assert_within_one_percent_in_rank(median, values, 0.5)
    assert not exact


def test_wait_percentiles_within_error_bounds(spark, data_dir):
    sql = """
        SELECT zone_name, hour(pickup_datetime),
               list_sort(list((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6))
        FROM trips JOIN zones ON locationid = pulocationid
        WHERE pickup_datetime >= request_datetime
          AND pickup_datetime::DATE BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
        GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in collect_tuples(run_sql(sql, data_dir))}
    for *group_key, count, p50, p90 in collect_tuples(
        estimates.approx_wait_percentiles(spark, data_dir)
    ):
        values = exact.pop(tuple(group_key))
        assert count == len(values) and p50 <= p90
        assert_within_one_percent_in_rank(p50, values, 0.5)
        assert_within_one_percent_in_rank(p90, values, 0.9)
    assert not exact


def test_distinct_routes_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT month, hvfhs_license_num, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest([substr(filename, 16, 7), 'all']) AS month FROM {KNOWN_ROUTES})
        GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in collect_tuples(run_sql(sql, data_dir))}
    for *group_key, count, estimate in collect_tuples(
        estimates.approx_distinct_routes(spark, data_dir)
    ):
        trip_count, route_count = exact.pop(tuple(group_key))
        assert count == trip_count and estimate >= 1
        assert abs(estimate - route_count) <= max(2, 0.05 * route_count)
    assert not exact


def test_heavy_routes_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT pulocationid, dolocationid, count(*) FROM {KNOWN_ROUTES} WHERE shared_request_flag = 'Y' GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in collect_tuples(run_sql(sql, data_dir))}
    total = sum(exact.values())
    for *route, estimate, total_requests in collect_tuples(
        estimates.approx_heavy_routes(spark, data_dir)
    ):
        request_count = exact.pop(tuple(route))
        assert total_requests == total
        assert (
            request_count >= 0.009 * total
            and 0 <= request_count - estimate <= 0.001 * total
        )
    assert all(request_count < 0.01 * total for request_count in exact.values())
