"""Models beat their baselines on held-out data, never learn from it, and score every row however odd."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from farelake.models import trips as models
from farelake.models.demand import (
    DEMAND_FORECAST,
    publish_forecast,
    zone_demand_forecast,
)
from farelake.models.evaluation import MODEL_METRICS
from farelake.periods import REPORTING_WINDOW, Period
from farelake.sources.tables import InputTables
from tests.builders import make_trip, write_tables
from tests.comparing import assert_same_rows, run_sql, collect_tuples

# For each model: its job, the trips it is about, their outcome in SQL, and a change to that outcome.
MODELS = {
    models.DurationModel: (
        models.trip_duration_model,
        "pickup_datetime IS NOT NULL AND trip_miles > 0 AND trip_time > 0",
        "trip_time",
        ("trip_time", "trip_time * 3"),
    ),
    models.FareModel: (
        models.expected_fare_model,
        "trip_miles > 0 AND trip_time > 0 AND base_passenger_fare > 0",
        "base_passenger_fare",
        ("base_passenger_fare", "base_passenger_fare * 3"),
    ),
    models.MatchModel: (
        models.shared_match_model,
        "shared_request_flag = 'Y' AND request_datetime IS NOT NULL",
        "shared_match_flag IS NOT DISTINCT FROM 'Y'",
        ("shared_match_flag", "'N'"),
    ),
    models.WaitQuoteModel: (
        models.wait_p90_model,
        "pickup_datetime >= request_datetime AND pulocationid IN (SELECT locationid FROM zones)",
        "(epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6",
        ("pickup_datetime", "pickup_datetime + (pickup_datetime - request_datetime)"),
    ),
}

parametrize_models = pytest.mark.parametrize(
    "model", MODELS, ids=lambda model: model.__name__
)


def outcomes(model, data_dir):
    """The true outcomes of the training trips and of the held-out trips."""
    _, condition, outcome, _ = MODELS[model]
    rows = collect_tuples(
        run_sql(f"SELECT filename, {outcome} FROM trips WHERE {condition}", data_dir)
    )
    newest = max(filename for filename, _ in rows)
    return (
        [value for filename, value in rows if (filename == newest) == held]
        for held in (False, True)
    )


def held_out(spark, warehouse, model, data_dir):
    """The training outcomes, the held-out outcomes, the model's scores for them, and what it reported."""
    tables = InputTables(spark, data_dir)
    model().train_and_score(warehouse, tables.trips, tables.zone_lookup)
    actual, scores = np.array(
        [row[-2:] for row in collect_tuples(warehouse.read(model.table))], float
    ).T
    training, _ = outcomes(model, data_dir)
    return (
        training,
        actual,
        scores,
        dict(collect_tuples(warehouse.read(MODEL_METRICS).drop("model"))),
    )


@pytest.mark.parametrize(
    "model, allowed", [(models.DurationModel, 0.6), (models.FareModel, 0.7)]
)
def test_errors_are_well_below_those_of_the_median(
    spark, warehouse, sample_dir, model, allowed
):
    training, actual, predicted, reported = held_out(
        spark, warehouse, model, sample_dir
    )
    error = np.abs(actual - predicted).mean()
    baseline = np.abs(actual - np.median(training)).mean()
    assert error <= allowed * baseline
    assert reported == pytest.approx(
        {"mean_absolute_error": error, "baseline_mean_absolute_error": baseline}, 1e-4
    )


def test_match_chances_separate_the_outcomes_and_are_calibrated(
    spark, warehouse, sample_dir
):
    _, matched, chance, reported = held_out(
        spark, warehouse, models.MatchModel, sample_dir
    )
    area = (
        np.sign(chance[matched == 1][:, None] - chance[matched == 0]).mean() + 1
    ) / 2
    assert area >= 0.65 and abs(chance.mean() - matched.mean()) <= 0.08
    assert reported["area_under_roc"] == pytest.approx(area, abs=1e-3)


def test_nine_in_ten_waits_meet_their_quote_at_less_loss_than_a_flat_one(
    spark, warehouse, sample_dir
):
    training, waits, quotes, reported = held_out(
        spark, warehouse, models.WaitQuoteModel, sample_dir
    )
    loss, baseline = (
        np.maximum(0.9 * (waits - quote), 0.1 * (quote - waits)).mean()
        for quote in (quotes, np.quantile(training, 0.9))
    )
    met = (waits <= quotes).mean()
    assert 0.85 <= met <= 0.95 and loss <= 0.92 * baseline
    assert reported == pytest.approx(
        {"share_met": met, "mean_loss": loss, "baseline_mean_loss": baseline}, 1e-4
    )


@parametrize_models
def test_every_odd_trip_is_scored_and_its_outcome_plays_no_part(
    spark, warehouse, awkward_dir, model
):
    job, _, _, (column, changed) = MODELS[model]
    *_, outcome, output = model.table.schema.names
    scored = job(spark, awkward_dir)
    _, expected = outcomes(model, awkward_dir)
    assert_same_rows(scored.select(outcome), [(value,) for value in expected])
    assert all(
        0 <= score < math.inf for (score,) in collect_tuples(scored.select(output))
    )

    tables = InputTables(spark, awkward_dir)
    altered = tables.trips.withColumn(
        column, expr(f"IF(month = '2025-03', {changed}, {column})")
    )
    model().train_and_score(warehouse, altered.repartition(3), tables.zone_lookup)
    assert_same_rows(warehouse.read(model.table).select(output), scored.select(output))


@parametrize_models
def test_one_earlier_trip_is_enough_to_train_but_none_is_not(spark, tmp_path, model):
    job, *_ = MODELS[model]
    earlier = make_trip(shared_request_flag="Y")
    newest = make_trip("2024-10", shared_request_flag="Y", pulocationid=3)
    trained = job(spark, write_tables(tmp_path / "two", trips=[earlier, newest]))
    untrained = job(spark, write_tables(tmp_path / "one", trips=[newest]))
    assert [math.isfinite(row[-1]) for row in collect_tuples(trained)] == [True]
    assert untrained.count() == 0 and untrained.dtypes == trained.dtypes


@pytest.mark.parametrize("end", [date(2024, 11, 13), REPORTING_WINDOW.end])
def test_the_demand_forecast_beats_each_zones_daily_mean(
    spark, warehouse, sample_dir, end
):
    window = Period(REPORTING_WINDOW.start, end)
    tables = InputTables(spark, sample_dir)
    publish_forecast(warehouse, tables.trips, tables.zones, window)
    sql = f"""
        SELECT locationid, day, count(*) FILTER (pickup_datetime::DATE = day),
               count(*) FILTER (pickup_datetime::DATE BETWEEN DATE '{window.start}' AND DATE '{end}' - 8)
                   / {window.days - 7}
        FROM (SELECT locationid, DATE '{end}' - unnest(range(1, 8))::INT AS day FROM zones)
        LEFT JOIN trips ON pulocationid = locationid
        GROUP BY ALL
    """
    forecast = warehouse.read(DEMAND_FORECAST)
    assert_same_rows(forecast.drop("forecast_pickups"), run_sql(sql, sample_dir))
    actual, predicted, mean = np.array([row[2:] for row in collect_tuples(forecast)]).T
    error = np.abs(actual - predicted).mean()
    baseline = np.abs(actual - mean).mean()
    assert predicted.min() >= 0 and error <= 0.95 * baseline
    assert_same_rows(
        warehouse.read(MODEL_METRICS).select("value"), [(error,), (baseline,)]
    )


def test_the_forecast_week_plays_no_part_in_its_forecast(spark, warehouse, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    earlier = tables.trips.filter("pickup_datetime < TIMESTAMP_NTZ '2024-12-25'")
    publish_forecast(warehouse, earlier, tables.zones, REPORTING_WINDOW)
    forecast = zone_demand_forecast(spark, awkward_dir).drop("actual_pickups")
    assert_same_rows(
        warehouse.read(DEMAND_FORECAST).select(*forecast.columns), forecast
    )


def test_the_forecast_learns_from_files_before_its_window(spark, tmp_path):
    august = [
        make_trip("2024-08", f"2024-08-{day:02d} 09:00") for day in range(1, 32)
    ] * 20
    window = Period(date(2024, 9, 1), date(2024, 9, 9))
    forecast = zone_demand_forecast(spark, write_tables(tmp_path, trips=august), window)
    assert all(
        row.forecast_pickups > 10 for row in forecast.filter("locationid = 1").collect()
    )


def test_the_rarest_of_thousands_of_routes_has_an_effect_of_its_own(spark, tmp_path):
    def request(month, dropoff, matched="N"):
        return make_trip(
            month,
            dolocationid=dropoff,
            shared_request_flag="Y",
            shared_match_flag=matched,
        )

    common = [request("2024-09", dropoff) for dropoff in range(100, 3100)] * 3
    rows = [
        *common,
        request("2024-09", 9000, "Y"),
        request("2024-10", 9000),
        request("2024-10", 9001),
    ]
    scores = models.shared_match_model(spark, write_tables(tmp_path, trips=rows))
    chances = dict(collect_tuples(scores.select("dolocationid", "match_probability")))
    assert chances[9000] > chances[9001] + 0.1


@pytest.mark.parametrize(
    "model", [models.DurationModel, models.FareModel], ids=lambda model: model.__name__
)
def test_a_ride_of_200_miles_is_expected_to_exceed_one_of_100(spark, tmp_path, model):
    def ride(month, miles):
        return make_trip(
            month,
            trip_miles=float(miles),
            trip_time=180 * miles,
            base_passenger_fare=3.0 * miles,
        )

    job, *_ = MODELS[model]
    rows = [
        *(ride("2024-09", miles) for miles in range(1, 40)),
        ride("2024-10", 100),
        ride("2024-10", 200),
    ]
    scores = job(spark, write_tables(tmp_path, trips=rows)).orderBy("trip_miles")
    (shorter,), (longer,) = collect_tuples(scores.select(model.table.schema.names[-1]))
    assert longer > 1.5 * shorter
