"""Explicit schemas for all external inputs. Schema inference is never used."""

from collections.abc import Mapping

# The columns of a monthly trip file, in the provider's order.
TRIP_COLUMNS = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
}

# Lineage columns added by the trip archive to identify each row's source file and version.
VERSION_COLUMNS = {
    "filename": "string",
    "etag": "string",
    "published_at": "timestamp_ntz",
}


def _ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TRIP_FILE_SCHEMA = _ddl(TRIP_COLUMNS)
ARCHIVED_TRIPS_SCHEMA = _ddl(VERSION_COLUMNS | TRIP_COLUMNS)
ZONES_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)
ZONE_CSV_LINES_SCHEMA = "line_no bigint, raw_line string"
POLLS_SCHEMA = "listed_at timestamp_ntz, filename string, etag string"
LEDGER_ENTRIES_SCHEMA = "filename string, etag string, processed_at timestamp_ntz"
VIEW_REQUESTS_SCHEMA = "request_id bigint, asked_at timestamp_ntz, question string, locationid bigint, picked_month string"
