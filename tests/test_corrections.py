"""Tests that file version diffs are exact and that partition sizes stay bounded as files grow."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from farelake.audits.corrections import (
    diff_versions,
    correction_diff,
    summarize_changes,
    build_version_chain,
)
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from tests.builders import at, trip_filename, settings, make_trip, write_tables
from tests.comparing import assert_same_rows, get_physical_plan

SMALL_TASK_CONF = {"spark.farelake.rowsPerTask": 100}
SECOND_VERSION = {"etag": '"second"', "published_at": at("2025-02-01")}
THIRD_VERSION = {"etag": '"third"', "published_at": at("2025-03-01")}


def shuffles_before_aggregation(df):
    return (
        re.search(
            r"^\(\d+\) (Exchange|\w+Aggregate)", get_physical_plan(df), re.MULTILINE
        ).group(1)
        == "Exchange"
    )


@pytest.mark.parametrize("size", [500, 2000])
def test_diff_of_fully_repriced_file_has_bounded_partition_size(spark, tmp_path, size):
    v1_rows = [make_trip(trip_time=seconds) for seconds in range(size)]
    v2_rows = [row | SECOND_VERSION | {"base_passenger_fare": 11.0} for row in v1_rows]
    versions_df = InputTables(
        spark, write_tables(tmp_path, trips=v1_rows, republished_trips=v2_rows)
    ).all_versions
    chain_df = checkpoint_dataframe(build_version_chain(versions_df))
    with settings(spark, SMALL_TASK_CONF | {"spark.sql.debug.maxToStringFields": 100}):
        changes_df = diff_versions(versions_df, chain_df)
        assert shuffles_before_aggregation(changes_df)
        checkpointed_df = checkpoint_dataframe(changes_df)
        summary_df = summarize_changes(checkpointed_df, chain_df)
        num_summary_partitions = int(
            re.search(
                r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(summary_df)
            ).group(1)
        )
    assert (
        checkpointed_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    assert num_summary_partitions >= checkpointed_df.count() / 100
    assert_same_rows(
        summary_df,
        [(trip_filename("2024-09"), '"second"', '"first"', 0, size, 0, 0, 100 * size)],
    )


def test_colocates_equal_rows_with_nulls_signed_zeros_and_duplicates(spark, tmp_path):
    unchanged_rows = [
        make_trip(tips=None),
        make_trip(tips=float("nan")),
        *[make_trip()] * 300,
    ]
    v1_rows = [*unchanged_rows, make_trip(tolls=0.0), make_trip(trip_time=1)]
    v2_rows = [
        *unchanged_rows,
        make_trip(tolls=-0.0),
        make_trip(trip_time=1, base_passenger_fare=None),
        make_trip(),
    ]
    republished_rows = [row | SECOND_VERSION for row in v2_rows] + [
        row | THIRD_VERSION for row in unchanged_rows
    ]
    with settings(spark, SMALL_TASK_CONF):
        summary_df = correction_diff(
            spark,
            write_tables(tmp_path, trips=v1_rows, republished_trips=republished_rows),
        )
    expected = [
        ('"second"', '"first"', 303, 1, 1, 0, 0),
        ('"third"', '"second"', 302, 0, 0, 3, -2000),
    ]
    assert_same_rows(summary_df.drop("filename"), expected)
