"""Test the generic DataFrame operators against brute-force reference results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, repeat

from farelake.operators import percentiles
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.percentiles import (
    PercentileSpec,
    exact_percentiles,
    pooled_percentiles,
)
from farelake.operators.sequences import (
    merge_intervals,
    running_totals,
    trailing_totals,
)
from farelake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.builders import make_df, settings
from tests.comparing import assert_same_rows, get_physical_plan, collect_tuples

FRACTIONS = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "most": 1.0}


def edge_case_distributions() -> list[tuple]:
    rng = random.Random(1)
    samplers = {
        "spread": lambda: rng.lognormvariate(5, 1),
        "both signs": lambda: rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300),
        "narrow": lambda: 1000 + rng.random() * 1e-7,
        "one hot value": lambda: rng.choice([300.0, 300.0, 300 + rng.random()]),
        "mostly null": lambda: rng.choice([None] * 9 + [rng.random()]),
        "all null": lambda: None,
        None: lambda: float(rng.randrange(3)),
    }
    rows = [
        (name, sampler(), rng.randint(1, 4))
        for name, sampler in samplers.items()
        for _ in range(1500)
    ]
    return [*rows, ("single", 7.0, 1), ("two", 1.0, 1), ("two", 2.0, 1)]


def test_percentiles_interpolate(spark):
    waits_df = make_df(
        spark, [("a", wait) for wait in (10, 20, 30, 100)], "zone string, wait bigint"
    )
    result_df = exact_percentiles(
        waits_df, ["zone"], PercentileSpec("wait", {"p50": 0.5, "p90": 0.9}, "n")
    )
    assert_same_rows(result_df, [("a", 25.0, 79.0, 4)])


@pytest.mark.parametrize(
    "limit", [1_000_000, 100, 0], ids=["direct", "mixed", "all narrowed"]
)
@pytest.mark.parametrize("weight", [None, "copies"])
def test_percentiles_match_numpy_for_every_strategy(spark, limit, weight):
    rows = edge_case_distributions()
    groups = defaultdict(list)
    for name, value, frequency in rows:
        groups[name] += [] if value is None else [value] * (frequency if weight else 1)
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        result_df = exact_percentiles(
            make_df(spark, rows, "name string, value double, copies bigint"),
            ["name"],
            PercentileSpec("value", FRACTIONS, count="n"),
            weight=weight,
            totals=[F.count("*").alias("rows")],
        )
    row_counts = Counter(name for name, _, _ in rows)
    actual = {name: stats for name, *stats in collect_tuples(result_df)}
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = (
            np.quantile(values, list(FRACTIONS.values())) if values else [np.nan] * 5
        )
        assert actual[name][5:] == [len(values), row_counts[name]]
        assert (None in actual[name]) == (not values)
        np.testing.assert_allclose(
            np.array(actual[name][:5], float), expected, rtol=1e-12, err_msg=str(name)
        )


def test_skewed_group_is_reduced_before_single_task_aggregation(spark, monkeypatch):
    input_row_counts = []
    original_fn = percentiles._directly

    def row_count_spy(df, *args):
        input_row_counts.append(df.count())
        return original_fn(df, *args)

    monkeypatch.setattr(percentiles, "_directly", row_count_spy)
    skewed_df = spark.range(400_001).select(
        lit("hot").alias("zone"), (600 + col("id") / 1e6).alias("v")
    )
    with settings(spark, {MAX_GROUP_ROWS: 10_000}):
        result_df = exact_percentiles(
            skewed_df, ["zone"], PercentileSpec("v", {"p50": 0.5})
        )
    assert collect_tuples(result_df) == [("hot", 600.2)]
    assert sum(input_row_counts) <= 10_000


def test_percentiles_handle_skewed_keys_among_many_small_groups(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([0, None, *rng.sample(range(3000), 4)]), rng.gauss(0, 50))
        for _ in range(15_000)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        values_df = make_df(spark, rows, "key bigint, value double")
        result_df = exact_percentiles(
            values_df, ["key"], PercentileSpec("value", {"p90": 0.9}, "n")
        )
    expected = [
        (key, float(np.quantile(values, 0.9)), len(values))
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_composite_keys_with_nulls_in_different_columns_are_distinct(spark):
    rows = [("a", None, 1.0), (None, "a", 2.0), (None, None, 3.0), ("", None, 4.0)]
    values_df = make_df(spark, rows, "pickup string, dropoff string, value double")
    assert_same_rows(
        exact_percentiles(
            values_df, ["pickup", "dropoff"], PercentileSpec("value", {"p50": 0.5})
        ),
        rows,
    )


def test_pooled_percentiles_combine_members_of_overlapping_groups(spark):
    rows = [row[:2] for row in edge_case_distributions() if row[0]]
    names = sorted({name for name, _ in rows})
    pools = {
        "everything": names,
        None: ["narrow", "spread"],
        "tiny": ["two", "single", "all null"],
    }
    membership = [(pool, name) for pool, members in pools.items() for name in members]
    result_df = pooled_percentiles(
        make_df(spark, rows, "name string, value double"),
        make_df(spark, membership, "pool string, name string"),
        ["pool"],
        PercentileSpec("value", FRACTIONS, count="n"),
    )
    expected = []
    for pool, members in pools.items():
        values = [
            value for name, value in rows if name in members and value is not None
        ]
        expected.append(
            (pool, *np.quantile(values, list(FRACTIONS.values())).tolist(), len(values))
        )
    assert_same_rows(result_df, expected)


def test_broadcast_limit_accounts_for_string_length(spark):
    names_df = spark.range(3).withColumn("name", repeat(lit("x"), 1000))
    with settings(
        spark, {MAX_BROADCAST_BYTES: 2000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "BroadcastHashJoin" not in get_physical_plan(
            spark.range(1000).join(broadcast_if_small(names_df), "id")
        )


@pytest.mark.parametrize("limit, is_broadcast", [(800, True), (799, False)])
def test_broadcasts_only_dataframes_within_size_limit(spark, limit, is_broadcast):
    with settings(
        spark, {MAX_BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = spark.range(1000).join(broadcast_if_small(spark.range(100)), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [("a", 1), (None, 2), ("b", 3)], "key string, x bigint")
    right_df = make_df(spark, [("a", 10), (None, 20)], "key string, y bigint")
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"]), [("a", 1, 10), (None, 2, 20)]
    )
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left_anti"), [("b", 3)]
    )


def test_running_totals_carry_across_blocks(spark):
    rows = [
        (key, step, step % 7 - 2) for key in ("a", None) for step in range(-20, 40, 3)
    ]
    result_df = running_totals(
        make_df(spark, rows, "key string, step bigint, n bigint"),
        ["key"],
        "step",
        floor(col("step") / 10),
        {"so_far": "n"},
    )
    expected = [
        (*row, sum(n for key, step, n in rows if key == row[0] and step <= row[1]))
        for row in rows
    ]
    assert_same_rows(result_df, expected)


def test_trailing_totals_match_per_window_sums(spark):
    start_date = date(2024, 2, 27)
    rows = [
        (key, start_date + timedelta(days), days + 1)
        for key in ("a", None)
        for days in (0, 1, 1, 6, 30)
    ]
    expected = Counter()
    for key, day, count in rows:
        for offset in range(1, 6):
            expected[day + timedelta(offset), key] += count
    result_df = trailing_totals(
        make_df(spark, rows, "key string, day date, n bigint"), ["key"], "day", ["n"], 5
    )
    assert_same_rows(
        result_df, [(*window, total) for window, total in expected.items()]
    )


def test_intervals_merge_when_overlapping_or_within_max_gap(spark):
    intervals = [
        ("a", 0, 50),
        ("a", 5, 6),
        ("a", 52, 53),
        ("a", 56, 57),
        ("a", 56, 57),
        (None, 0, 1),
    ]
    intervals = make_df(spark, intervals, "key string, start bigint, end bigint")
    merged_df = merge_intervals(
        intervals, ["key"], "start", "end", lit(2), [F.count("*")]
    )
    assert_same_rows(merged_df, [("a", 0, 53, 3), ("a", 56, 57, 2), (None, 0, 1, 1)])
