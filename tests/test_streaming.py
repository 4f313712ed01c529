"""Tests that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake import schemas
from farelake.plain_sql import get_reference_sql
from farelake.streaming import landing, reports, spells
from farelake.streaming.runner import read_trip_stream
from tests.builders import make_arrow_table, at, make_trip, make_zones_df
from tests.comparing import assert_same_rows, collect_tuples

# For each live table: its builder, its streaming input tables and the reference SQL for its expected final result.
LIVE_TABLES = {
    "pay share": (
        lambda trips_df, _zones_df: reports.live_pay_share(trips_df),
        ["trips", "republished_trips"],
        get_reference_sql(reports.stream_pay_share),
    ),
    "hourly demand": (
        reports.live_hourly_demand,
        ["trips"],
        get_reference_sql(reports.stream_hourly_demand),
    ),
    "waits": (
        reports.live_morning_waits,
        ["trips"],
        get_reference_sql(reports.stream_wait_percentiles),
    ),
    "match rates": (
        reports.live_match_rates,
        ["trips"],
        get_reference_sql(reports.stream_trailing_match_rates),
    ),
    "spells": (
        spells.live_wait_spells,
        ["trips"],
        get_reference_sql(spells.stream_long_wait_sessions),
    ),
    "distinct trips, sent twice": (
        lambda trips_df, _zones_df: landing.live_distinct_trips(trips_df),
        ["trips", "trips"],
        "SELECT DISTINCT * EXCLUDE (filename, etag, published_at) FROM trips",
    ),
}


class FileStreamFeeder:
    """Write a new Parquet file to a streaming source directory on each call to ``send``."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder

    def send(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(tmp_path):
    return FileStreamFeeder(tmp_path / "inbox")


def test_late_trip_merges_sessions_and_clears_later_month_partition(
    spark, warehouse, inbox
):
    def send_trips(*minute_offsets):
        pickup_times = [
            at("2024-09-30 23:40") + timedelta(minutes=offset)
            for offset in minute_offsets
        ]
        inbox.send(
            make_arrow_table(
                [make_trip(pickup=str(pickup), wait=600) for pickup in pickup_times],
                schemas.ARCHIVED_TRIPS_SCHEMA,
            )
        )

    live_table = spells.live_wait_spells(
        read_trip_stream(spark, str(inbox.folder)), make_zones_df(spark)
    )
    send_trips(0, 60)
    assert_same_rows(
        live_table.run_to_end(warehouse).select("month"), [("2024-09",), ("2024-10",)]
    )
    send_trips(30)
    merged_session = (
        1,
        at("2024-09-30 23:30"),
        at("2024-10-01 00:30"),
        3,
        600.0,
        "2024-09",
    )
    assert collect_tuples(live_table.run_to_end(warehouse)) == [merged_session]
