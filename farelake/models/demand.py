"""Week-ahead forecast of daily pickups per zone, to cover the gap until the next file arrives."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from farelake.functions import clock, trip
from farelake.models.evaluation import mae_aggregates, record_metrics
from farelake.operators.versions import list_file_months
from farelake.periods import REPORTING_WINDOW, Period
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Warehouse

DEMAND_FORECAST = Table(
    "demand_forecast",
    "locationid bigint, forecast_date date, actual_pickups bigint,"
    " forecast_pickups double, baseline_pickups double",
    monthly=False,
)

FORECAST_DAYS = 7

# Half-lives of the exponential decay weights for a zone's long-term and recent demand.
_LONG_TERM_HALF_LIFE_DAYS = 56
_RECENT_HALF_LIFE_DAYS = 10

# Prior strength: recent days outweigh the long-term mean once their expected pickups exceed this count.
_PRIOR_PICKUPS = 40


def count_daily_pickups(
    trips: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Count ``pickups`` per zone for every ``day`` of the period, including days with no pickups."""
    pickup_counts = (
        trips.filter(period.holds(trip.pickup_date()))
        .groupBy(
            col("pulocationid").alias("locationid"), trip.pickup_date().alias("day")
        )
        .agg(count("*").alias("pickups"))
    )
    days = explode(sequence(lit(period.start), lit(period.last_day))).alias("day")
    return (
        zones.select("locationid", days)
        .join(pickup_counts, ["locationid", "day"], "left")
        .fillna(0, "pickups")
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median (Choi, 1994), the count that minimizes expected absolute error."""
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0))


def forecast_pickups(
    daily_pickups: DataFrame, forecast_start: date, baseline_start: date
) -> DataFrame:
    """Forecast the days in ``daily_pickups`` from ``forecast_start`` onwards, using only earlier days.

    A zone's long-term weekday or weekend mean is scaled by recent demand on the same day of the week. The
    scaling is the Bayesian update of a gamma prior on a Poisson rate: strong for a busy zone, and weak for a
    quiet one, whose recent days are mostly noise. The baseline is the zone's unweighted daily mean
    since ``baseline_start``.
    """
    day, pickups = col("day"), col("pickups")
    age_days = when(day < forecast_start, date_diff(lit(forecast_start), day))
    long_term_weight, recent_weight = (
        0.5 ** (age_days / half_life)
        for half_life in (_LONG_TERM_HALF_LIFE_DAYS, _RECENT_HALF_LIFE_DAYS)
    )
    day_type_window = Window.partitionBy("locationid", clock.is_weekend(day))
    day_of_week_window = Window.partitionBy("locationid", clock.day_of_week(day))
    long_term_mean = try_divide(
        F.sum(long_term_weight * pickups).over(day_type_window),
        F.sum(long_term_weight).over(day_type_window),
    )
    observed = F.sum(recent_weight * pickups).over(day_of_week_window)
    expected = F.sum(recent_weight).over(day_of_week_window) * long_term_mean
    rate = coalesce(
        long_term_mean * (observed + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS),
        long_term_mean,
    )
    baseline = avg(
        when((day >= baseline_start) & (day < forecast_start), pickups)
    ).over(Window.partitionBy("locationid"))
    return daily_pickups.select(
        "locationid",
        day.alias("forecast_date"),
        pickups.alias("actual_pickups"),
        baseline.alias("baseline_pickups"),
        _poisson_median(rate).alias("forecast_pickups"),
    ).filter(col("forecast_date") >= forecast_start)


def publish_forecast(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame, window: Period
) -> None:
    """Forecast the window's last week and store it with error metrics for the model and the daily-mean baseline.

    The model is trained on every earlier day covered by a source file, including days before the window.
    """
    file_starts = [
        Period.of_months(month, month).start for month in list_file_months(trips)
    ]
    daily_pickups = count_daily_pickups(
        trips, zones, Period(min([window.start, *file_starts]), window.end)
    )
    forecast = forecast_pickups(
        daily_pickups, window.end - timedelta(days=FORECAST_DAYS), window.start
    )
    error_metrics = mae_aggregates(
        "actual_pickups", "forecast_pickups", col("baseline_pickups")
    )
    with warehouse.update() as transaction:
        transaction.replace_table(DEMAND_FORECAST, forecast)
        record_metrics(
            transaction,
            DEMAND_FORECAST.name,
            transaction.read(DEMAND_FORECAST).agg(*error_metrics),
        )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, window: Period = REPORTING_WINDOW
) -> DataFrame:
    """Return forecast and actual pickups per zone for the last seven days of the window."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, DEMAND_FORECAST.name)
    publish_forecast(warehouse, tables.trips, tables.zones, window)
    return warehouse.read(DEMAND_FORECAST).drop("baseline_pickups")
