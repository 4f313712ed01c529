"""Fixed-effects model that separates cell-specific surges from zone, hour and weekday price effects.

Log fare per mile is fitted by least squares as the sum of a zone effect, an hour effect and a
weekday effect. The zone effects are eliminated by demeaning within each zone (the
Frisch-Waugh-Lovell theorem). This leaves 31 normal equations (24 hours and 7 weekdays) regardless of the
number of zones and trips. Spark aggregates them, and the driver solves them exactly without iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    explode,
    get,
    lit,
    log,
    sequence,
    try_divide,
    when,
)

from farelake.functions import trip
from farelake.operators.zones import join_pickup_zone
from farelake.plans.monthly import trip_count
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables

_HOURS = 24
_NUM_TIME_EFFECTS = _HOURS + 7

# Eigenvalues below this fraction of the largest per-effect trip count are treated as rounding error.
_RELATIVE_TOLERANCE = 1e-13


def _time_effect_terms() -> list[Column]:
    """Return the indices of a cell's hour and weekday effects among the 31 time effects."""
    return [col("hour_of_day"), _HOURS + col("day_of_week") - 1]


def _weighted_zone_mean(value: Column) -> Column:
    """Return the trip-weighted mean of ``value`` per zone. Each window partition has at most 168 cells."""
    zone_window = Window.partitionBy("locationid")
    return F.sum(value * col("trip_count")).over(zone_window) / F.sum(
        "trip_count"
    ).over(zone_window)


def _build_normal_equations(cells: DataFrame) -> DataFrame:
    """Build the normal equations as entries of (``row``, ``column``, value, trip count of the row's effect).

    Column 31 is the right-hand side. Every column is demeaned within each zone.
    """
    col_idx = col("column")
    num_trips = col("trip_count")
    value = col("value")
    design_value = when(col_idx == _NUM_TIME_EFFECTS, col("log_rate")).otherwise(
        col_idx.isin(*_time_effect_terms()).cast("double")
    )
    zone_column_window = Window.partitionBy("locationid", "column")
    zone_mean = F.sum(num_trips * value).over(zone_column_window) / F.sum(
        num_trips
    ).over(zone_column_window)
    return (
        cells.withColumn("row", explode(array(*_time_effect_terms())))
        .withColumn("column", explode(sequence(lit(0), lit(_NUM_TIME_EFFECTS))))
        .groupBy("locationid", "row", "column")
        .agg(
            F.sum(num_trips).alias("trip_count"),
            (F.sum(num_trips * design_value) / F.sum(num_trips)).alias("value"),
        )
        .withColumn("centred", value - zone_mean)
        .groupBy("row", "column")
        .agg(F.sum(num_trips * col("centred")), F.sum(num_trips))
    )


def _fit_time_effects(cells: DataFrame) -> list[float]:
    """Solve the normal equations. The solution is not unique, but all solutions give the same fitted values."""
    augmented_matrix = np.zeros((_NUM_TIME_EFFECTS, _NUM_TIME_EFFECTS + 1))
    max_trip_count = 0
    for row_idx, col_idx, value, row_trip_count in _build_normal_equations(
        cells
    ).collect():
        augmented_matrix[row_idx, col_idx] = value
        max_trip_count = max(max_trip_count, row_trip_count)
    eigenvalues, eigenvectors = np.linalg.eigh(augmented_matrix[:, :-1])
    above_tolerance = eigenvalues > _RELATIVE_TOLERANCE * max_trip_count
    eigenvectors = eigenvectors[:, above_tolerance]
    return (
        eigenvectors
        @ (eigenvectors.T @ augmented_matrix[:, -1] / eigenvalues[above_tolerance])
    ).tolist()


def fit_cell_effects(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each cell's observed geometric mean fare per mile, its fitted value, and their ratio."""
    is_valid = (
        trip.is_priced()
        & (col("base_passenger_fare") > 0)
        & col("pickup_datetime").isNotNull()
    )
    cells = checkpoint_dataframe(
        join_pickup_zone(trips.filter(is_valid), zones)
        .withColumns({"locationid": col("pulocationid"), **trip.time_parts()})
        .groupBy("locationid", "hour_of_day", "day_of_week")
        .agg(
            trip_count(),
            avg(log("base_passenger_fare") - log("trip_miles")).alias("log_rate"),
        )
    )
    coefficients = lit(_fit_time_effects(cells))
    hour_effect, weekday_effect = (
        get(coefficients, term) for term in _time_effect_terms()
    )
    time_effect = hour_effect + weekday_effect
    zone_effect = _weighted_zone_mean(col("log_rate") - time_effect)
    return (
        cells.withColumns(
            {
                "observed_rate": exp("log_rate"),
                "expected_rate": exp(zone_effect + time_effect),
            }
        )
        .withColumn("lift", try_divide("observed_rate", "expected_rate"))
        .drop("log_rate")
    )


def surge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``lift`` (observed over expected fare per mile) of each (zone, hour, weekday) cell."""
    tables = InputTables(spark, data_dir)
    return fit_cell_effects(tables.trips, tables.zone_lookup)
