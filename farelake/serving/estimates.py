"""Approximate aggregates with known error bounds, merged from stored sketches without scanning trips."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
)

from farelake.operators.zones import ROUTE
from farelake.periods import ALL_MONTHS, DEFAULT_AS_OF, WAIT_DAYS, Period
from farelake.plans.aggregate import build_state
from farelake.plans.daily import read_daily_aggregate
from farelake.plans.monthly import FARE_CELL
from farelake.plans.sketches import (
    BUSY_ROUTES,
    FARE_SKETCHES,
    LISTED_ROUTE_SHARE,
    QUANTILE_SKETCH_SIZE,
    ROUTE_SKETCHES,
    WAIT_SKETCHES,
)
from farelake.store.warehouse import Snapshot

# Minimum share of all shared-ride requests for a route to count as a heavy hitter.
HEAVY_ROUTE_SHARE = 0.01


def _merged_quantiles(
    sketches: DataFrame,
    keys: Sequence[str],
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("all")
    )
    quantiles = [
        kll_sketch_get_quantile_double("all", lit(p)).alias(name)
        for name, p in probabilities.items()
    ]
    return merged.select(
        *keys, kll_sketch_get_n_double("all").alias(count_col), *quantiles
    )


def estimate_fare_medians(state: Snapshot) -> DataFrame:
    """Return the exact trip count and approximate median fare per mile for each fare cell, over all months."""
    return _merged_quantiles(
        state.read(FARE_SKETCHES), FARE_CELL, "trip_count", {"median_estimate": 0.5}
    )


def estimate_waits(state: Snapshot, period: Period) -> DataFrame:
    """Return the exact sample size and approximate wait percentiles per zone and hour in ``period``."""
    daily_sketches = read_daily_aggregate(state, WAIT_SKETCHES, period)
    probabilities = {"p50_estimate": 0.5, "p90_estimate": 0.9}
    return _merged_quantiles(
        daily_sketches, ["pickup_zone", "hour_of_day"], "sample_size", probabilities
    )


def estimate_distinct_routes(state: Snapshot) -> DataFrame:
    """Return each licensee's exact trip count and approximate distinct route count, per month and for ``all``."""
    return (
        state.read(ROUTE_SKETCHES)
        .withColumn("month", explode(array("month", lit(ALL_MONTHS))))
        .groupBy("month", "hvfhs_license_num")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("route_estimate"),
        )
    )


def estimate_heavy_routes(
    state: Snapshot, min_share: float = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Return every route with at least ``min_share`` of all requests.

    The summaries undercount by less than ``LISTED_ROUTE_SHARE``, so the threshold is lowered by that amount.
    The result may therefore include false positives just below ``min_share``.
    """
    if min_share <= LISTED_ROUTE_SHARE:
        raise ValueError(
            f"The stored summaries only resolve shares above {LISTED_ROUTE_SHARE}"
        )
    summaries = state.read(BUSY_ROUTES)
    return (
        summaries.select(inline("busy_routes"))
        .groupBy(*ROUTE)
        .agg(F.sum("requests").alias("request_estimate"))
        .withColumn(
            "total_requests", summaries.select(F.sum("total_requests")).scalar()
        )
        .filter(
            col("request_estimate")
            >= (min_share - LISTED_ROUTE_SHARE) * col("total_requests")
        )
    )


def approx_fare_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's all-time median fare per mile within 1% rank error, without storing the fares."""
    return estimate_fare_medians(build_state(spark, data_dir, FARE_SKETCHES))


def approx_wait_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate wait percentiles per zone and hour for the 30 days before ``as_of``, within 1% rank error."""
    return estimate_waits(
        build_state(spark, data_dir, WAIT_SKETCHES),
        Period.days_before(as_of, WAIT_DAYS),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each licensee's coverage as the number of distinct directed zone pairs it served."""
    return estimate_distinct_routes(build_state(spark, data_dir, ROUTE_SKETCHES))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate routes for a pooling service: those with about 1% or more of all shared-ride requests."""
    return estimate_heavy_routes(build_state(spark, data_dir, BUSY_ROUTES))
