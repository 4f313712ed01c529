"""Trip-level models, each trained on earlier months and evaluated on the latest month."""

import math
from abc import ABC, abstractmethod

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    try_divide,
)

from farelake.functions import clock, trip
from farelake.functions.files import filename_for_month
from farelake.models.evaluation import mae_aggregates, record_metrics
from farelake.models.regression import EFFECT_COLUMNS, Regression, log_percentile
from farelake.operators.versions import list_file_months
from farelake.operators.zones import (
    BOROUGH_PAIR,
    ROUTE,
    join_pickup_zone,
    join_zone_pair,
)
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Snapshot, Table, Warehouse

_TIME_OF_WEEK_COLUMNS = ("is_weekend", "hour_of_day")
_LICENSEE_COLUMNS = ("hvfhs_license_num",)


def _time_of_week_features(timestamp_col: str) -> dict[str, Column]:
    return {
        "is_weekend": clock.is_weekend(col(timestamp_col)),
        "hour_of_day": hour(timestamp_col),
    }


class TripModel(ABC):
    """Base class for training, saving, scoring and evaluating a trip-level model."""

    regression: Regression

    # Output table for scored trips. Its last two columns are the actual and predicted values.
    table: Table

    @property
    def effects(self) -> Table:
        """The table that stores the fitted effects."""
        return Table(f"{self.table.name}_effects", EFFECT_COLUMNS, monthly=False)

    @abstractmethod
    def examples(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Return the eligible trips with their features and ``label``."""

    def output(self) -> Column:
        """Convert the prediction to user-facing units. The default assumes a log-transformed label."""
        return exp("prediction")

    def metrics(self, scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics. Defaults to the MAE of the model and of a training-median baseline."""
        *_, actual_col, output_col = scored_df.columns
        median = math.exp(log_percentile(train_df, col("label"), 0.5))
        return scored_df.agg(*mae_aggregates(actual_col, output_col, lit(median)))

    def score(self, snapshot: Snapshot, examples: DataFrame) -> DataFrame:
        """Score the examples with the stored model."""
        *input_cols, output_col = self.table.schema.names
        predictions = self.regression.predict(snapshot.read(self.effects), examples)
        return predictions.select(*input_cols, self.output().alias(output_col))

    def train_and_score(
        self, warehouse: Warehouse, trips: DataFrame, zones: DataFrame
    ) -> None:
        """Train with the latest month held out, then store the model and the holdout scores and metrics.

        Scoring uses the stored model, so the metrics reflect what would be deployed. Nothing is stored
        if there is no earlier month to train on.
        """
        examples = self.examples(trips, zones)
        months = list_file_months(examples)
        if len(months) < 2:
            return
        # Filter on the file name so that predicate pushdown can skip row groups.
        latest_file = filename_for_month(lit(months[-1]))
        train_df = examples.filter(col("filename") < latest_file)
        holdout_df = examples.filter(col("filename") == latest_file)
        with warehouse.update() as update:
            update.replace_table(self.effects, self.regression.fit(train_df))
            update.replace_table(self.table, self.score(update, holdout_df))
            record_metrics(
                update, self.table.name, self.metrics(update.read(self.table), train_df)
            )


class DurationModel(TripModel):
    """Predicts trip duration as a power of distance, scaled by location and time-of-week factors."""

    regression = Regression(
        {
            "time": _TIME_OF_WEEK_COLUMNS,
            "boroughs": (*BOROUGH_PAIR, "is_rush"),
            "pickup": ("pulocationid",),
            "dropoff": ("dolocationid",),
        },
        numeric=("log_miles",),
    )
    table = Table(
        "predicted_durations",
        "pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint,"
        " trip_miles double, trip_time bigint, predicted_seconds double",
        monthly=False,
    )

    def examples(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        is_valid = (
            col("pickup_datetime").isNotNull()
            & (col("trip_miles") > 0)
            & (col("trip_time") > 0)
        )
        return join_zone_pair(trips.filter(is_valid), zones, "left").withColumns(
            _time_of_week_features("pickup_datetime")
            | {
                "is_rush": trip.is_rush_hour(),
                "log_miles": log1p("trip_miles"),
                "label": log("trip_time"),
            }
        )


class FareModel(TripModel):
    """Predicts the expected base fare from distance, duration and licensee.

    Location and time are deliberately excluded, so their effects show in the ratio of actual to expected fare.
    """

    regression = Regression(
        {"licensee": _LICENSEE_COLUMNS}, numeric=("log_miles", "log_minutes")
    )
    table = Table(
        "expected_fares",
        "pickup_datetime timestamp_ntz, pulocationid bigint, hvfhs_license_num string,"
        " trip_miles double, trip_time bigint, base_passenger_fare double, expected_fare double",
        monthly=False,
    )

    def examples(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        is_valid = (
            (col("trip_miles") > 0)
            & (col("trip_time") > 0)
            & (col("base_passenger_fare") > 0)
        )
        return trips.filter(is_valid).withColumns(
            {
                "log_miles": log1p("trip_miles"),
                "log_minutes": log1p(col("trip_time") / 60),
                "label": log("base_passenger_fare"),
            }
        )


class MatchModel(TripModel):
    """Predicts a shared request's match probability as the sum of route, time and licensee effects."""

    regression = Regression(
        {
            "time": _TIME_OF_WEEK_COLUMNS,
            "licensee": _LICENSEE_COLUMNS,
            "boroughs": BOROUGH_PAIR,
            "route": ROUTE,
        }
    )
    table = Table(
        "match_chances",
        "request_datetime timestamp_ntz, hvfhs_license_num string, pulocationid bigint,"
        " dolocationid bigint, matched boolean, match_probability double",
        monthly=False,
    )

    def examples(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        requests = trips.filter(
            trip.is_shared_request() & col("request_datetime").isNotNull()
        )
        is_matched = trip.is_shared_match()
        return join_zone_pair(requests, zones, "left").withColumns(
            _time_of_week_features("request_datetime")
            | {"matched": is_matched, "label": is_matched.cast("double")}
        )

    def output(self) -> Column:
        return least(greatest("prediction", lit(0.0)), lit(1.0))

    def metrics(self, scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
        labelled_df = scored_df.withColumn("label", col("matched").cast("double"))
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="match_probability", weightCol="count"
        )
        auc = evaluator.evaluate(
            labelled_df.groupBy("match_probability", "label").count()
        )
        return labelled_df.agg(
            lit(auc).alias("area_under_roc"),
            avg("match_probability").alias("mean_probability"),
            avg("label").alias("matched_share"),
        )


class WaitQuoteModel(TripModel):
    """Predicts the 90th percentile of pickup wait time.

    The typical wait is a product of location, time and licensee factors, so sparse zones rely on their
    borough's data and sparse hours on other zones' data. A global offset shifts it to the 90th percentile.
    """

    regression = Regression(
        {
            "time": _TIME_OF_WEEK_COLUMNS,
            "licensee": _LICENSEE_COLUMNS,
            "borough": ("pickup_borough",),
            "zone": ("pulocationid",),
        },
        quantile=0.9,
    )
    table = Table(
        "wait_quotes",
        "request_datetime timestamp_ntz, pulocationid bigint, hvfhs_license_num string,"
        " wait_seconds double, quoted_seconds double",
        monthly=False,
    )

    def examples(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        wait = trip.wait_seconds()
        return join_pickup_zone(trips.filter(trip.has_valid_wait()), zones).withColumns(
            _time_of_week_features("request_datetime")
            | {"wait_seconds": wait, "label": log1p(wait)}
        )

    def output(self) -> Column:
        return greatest(expm1("prediction"), lit(0.0))

    def metrics(self, scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
        quantile = self.regression.quantile

        def mean_pinball_loss(quote: Column) -> Column:
            residual = col("wait_seconds") - quote
            return avg(greatest(quantile * residual, (quantile - 1) * residual))

        baseline_quote = math.expm1(log_percentile(train_df, col("label"), quantile))
        quote = col("quoted_seconds")
        return scored_df.agg(
            avg((col("wait_seconds") <= quote).cast("int")).alias("share_met"),
            mean_pinball_loss(quote).alias("mean_loss"),
            mean_pinball_loss(lit(baseline_quote)).alias("baseline_mean_loss"),
        )


def _score_latest_month(
    spark: SparkSession, data_dir: str, model: TripModel
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, model.table.name)
    model.train_and_score(warehouse, tables.trips, tables.zone_lookup)
    return warehouse.read(model.table)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip in the latest month from its distance, zones and time of day."""
    return _score_latest_month(spark, data_dir, DurationModel())


def expected_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected fares for the latest month and add a ``surge_ratio`` that is not inflated for short trips."""
    scores = _score_latest_month(spark, data_dir, FareModel())
    return scores.withColumn(
        "surge_ratio", try_divide("base_passenger_fare", "expected_fare")
    )


def shared_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of each shared request in the latest month, using request-time features."""
    return _score_latest_month(spark, data_dir, MatchModel())


def wait_p90_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90th-percentile wait time to quote for each request in the latest month."""
    return _score_latest_month(spark, data_dir, WaitQuoteModel())
