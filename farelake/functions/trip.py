"""Business definitions of trip-level metrics and filters.

All jobs use these expressions so that fares, wait times and rush hours are defined consistently.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, hour, signum, try_divide, when

from farelake.functions import clock

# Components of the total amount paid by the rider.
GROSS_FARE_PARTS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)

# Pickup hours that count as rush hour on Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Pickup hour used to compare wait times across zones.
MORNING_HOUR = 8

# Company names by licensee code.
COMPANY_NAMES = {"HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}


def pickup_date() -> Column:
    """Return the pickup date."""
    return clock.day_of(col("pickup_datetime"))


def pickup_hour() -> Column:
    """Return the pickup hour, from 0 to 23."""
    return hour("pickup_datetime")


def time_parts() -> dict[str, Column]:
    """Return the pickup ``hour_of_day`` and ``day_of_week``, used with the pickup zone to group fares."""
    return {
        "hour_of_day": pickup_hour(),
        "day_of_week": clock.day_of_week(col("pickup_datetime")),
    }


def is_priced() -> Column:
    """Return whether the trip has a non-null fare and a positive distance. Zero and negative fares are valid."""
    return col("base_passenger_fare").isNotNull() & (col("trip_miles") > 0)


def dollars_per_mile() -> Column:
    """Return the base fare per mile, or null if the trip has no fare or no positive distance."""
    return when(col("trip_miles") > 0, try_divide("base_passenger_fare", "trip_miles"))


def fare_cents() -> Column:
    """Round the base fare to integer cents so that sums are exact and order-independent.

    Rounds half away from zero like Spark's ``round``, but avoids its slow per-value decimal conversion.
    """
    cents = col("base_passenger_fare") * 100
    return (cents + signum(cents) * math.nextafter(0.5, 0)).cast("bigint")


def gross_fare() -> Column:
    """Return the total paid by the rider, or null if any component is null."""
    return reduce(add, map(col, GROSS_FARE_PARTS))


def has_valid_wait() -> Column:
    """Return whether the pickup is at or after the request, or null if either timestamp is null."""
    return col("pickup_datetime") >= col("request_datetime")


def wait_seconds() -> Column:
    """Return the fractional seconds from request to pickup, or null if the trip has no valid wait time."""
    return when(
        has_valid_wait(),
        clock.seconds_between(col("request_datetime"), col("pickup_datetime")),
    )


def is_rush_hour() -> Column:
    """Return whether the pickup is in a weekday morning or evening peak. Holidays are not excluded."""
    return ~clock.is_weekend(col("pickup_datetime")) & pickup_hour().isin(*RUSH_HOURS)


def is_timed_rush_trip() -> Column:
    """Return whether the trip is a rush-hour trip with a non-null duration."""
    return is_rush_hour() & col("trip_time").isNotNull()


def is_flagged(flag_col: str) -> Column:
    """Return whether a flag column is exactly ``Y``. The result is never null."""
    return col(flag_col).eqNullSafe("Y")


def is_shared_request() -> Column:
    """Return whether the rider requested a shared ride."""
    return is_flagged("shared_request_flag")


def is_shared_match() -> Column:
    """Return whether the ride was shared, even if sharing was not requested."""
    return is_flagged("shared_match_flag")


def licensee_name(code: Column) -> Column:
    """Map a licensee code to its company name, falling back to the code if it is unknown."""
    return coalesce(
        *(when(code == known_code, name) for known_code, name in COMPANY_NAMES.items()),
        code
    )
