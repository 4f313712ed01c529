"""Data quality checks: accept valid trips and quarantine invalid ones with their failure reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from farelake import schemas
from farelake.functions import trip
from farelake.operators.zones import flag_known_zones
from farelake.plans.aggregate import Aggregate, build_state
from farelake.plans.monthly import trip_count
from farelake.store.warehouse import Snapshot

_VERDICT_OK = "ok"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


def _validation_rules() -> dict[str, Column]:
    """Return the pass condition for each rule, in the order that failures are listed in ``verdict``."""
    return {
        "zone": col("pickup_known") & col("dropoff_known"),
        "wait": trip.has_valid_wait(),
        "duration": col("trip_time") > 0,
        "distance": col("trip_miles") > 0,
        "amount": trip.gross_fare().isNotNull() & col("driver_pay").isNotNull(),
        "flag": col("shared_request_flag").isin("Y", "N")
        & col("shared_match_flag").isin("Y", "N"),
    }


def with_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column containing ``ok`` or the names of all failed rules joined by ``+``."""
    failures = concat_ws(
        "+",
        *(
            when(~rule.eqNullSafe(True), name)
            for name, rule in _validation_rules().items()
        ),
    )
    validated = flag_known_zones(trips, zones).select(
        *trips.columns, failures.alias("verdict")
    )
    return validated.replace("", _VERDICT_OK, "verdict")


def _with_validation_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    status = when(col("verdict") == _VERDICT_OK, _ACCEPTED).otherwise(_QUARANTINED)
    return with_verdict(trips, zones).withColumn("status", status)


# Partition by status to write accepted and quarantined trips to separate directories in a single pass.
CHECKED_TRIPS = Aggregate(
    "checked_trips",
    f"{schemas.ARCHIVED_TRIPS_SCHEMA}, verdict string, month string, status string",
    split_by="status",
    plan=_with_validation_status,
)


def read_accepted_trips(snapshot: Snapshot) -> DataFrame:
    """Read the trips that passed validation, without the validation columns."""
    return snapshot.read(CHECKED_TRIPS, splits=[_ACCEPTED]).drop("verdict", "status")


def read_quarantined_trips(snapshot: Snapshot) -> DataFrame:
    """Read the trips that failed validation, including their ``verdict``."""
    return snapshot.read(CHECKED_TRIPS, splits=[_QUARANTINED]).drop("status")


def count_verdicts(snapshot: Snapshot) -> DataFrame:
    """Count the stored trips per file and verdict."""
    return snapshot.read(CHECKED_TRIPS).groupBy("filename", "verdict").agg(trip_count())


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into accepted and quarantined without a shuffle, then count them per file and verdict."""
    return count_verdicts(build_state(spark, data_dir, CHECKED_TRIPS))
