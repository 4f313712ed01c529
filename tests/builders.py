"""Test data builders. Rows have valid defaults, so tests override only the relevant fields."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.operators.versions import with_month
from farelake.sources.buckets import ZONE_FILE

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Airfield", "Airport"),
    (4, "South", "Harbour", "Outer"),
    (5, "N/A", "Outside", "N/A"),
    (6, None, None, None),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    "trips": schemas.ARCHIVED_TRIPS_SCHEMA,
    "republished_trips": schemas.ARCHIVED_TRIPS_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
    "zone_csv_lines": schemas.ZONE_CSV_LINES_SCHEMA,
    "bucket_listings": schemas.POLLS_SCHEMA,
    "file_tracking": schemas.LEDGER_ENTRIES_SCHEMA,
    "view_requests": schemas.VIEW_REQUESTS_SCHEMA,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip_filename(month: str) -> str:
    return f"fhvhv_tripdata_{month}.parquet"


def make_trip(
    month: str = "2024-09",
    pickup: str = "2024-09-02 08:10",
    wait: float = 300,
    **overrides,
) -> dict:
    """Build a valid trip, by default from zone 1 to 2 on a Monday morning with a gross fare of 20."""
    pickup_time = at(pickup)
    return {
        "filename": trip_filename(month),
        "etag": '"first"',
        "published_at": at("2025-01-09"),
        "hvfhs_license_num": "HV0003",
        "request_datetime": pickup_time - timedelta(seconds=wait),
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(seconds=600),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.0,
        "trip_time": 600,
        "base_passenger_fare": 10.0,
        "tolls": 1.0,
        "bcf": 1.0,
        "sales_tax": 1.0,
        "congestion_surcharge": 2.0,
        "airport_fee": 2.0,
        "tips": 3.0,
        "driver_pay": 10.0,
        "shared_request_flag": "N",
        "shared_match_flag": "N",
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping | tuple], schema_ddl: str) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def make_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_month(make_df(spark, rows, schemas.ARCHIVED_TRIPS_SCHEMA))


def make_zones_df(
    spark: SparkSession, rows: Iterable[tuple] = tuple(ZONES)
) -> DataFrame:
    return make_df(spark, rows, schemas.ZONES_SCHEMA)


def write_tables(output_dir: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty, except for zones."""
    output_dir.mkdir(exist_ok=True)
    rows_by_table.setdefault("zones", ZONES)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, ()), schema_ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_trip_file(bucket_dir: Path, month: str, rows: Iterable[Mapping]) -> Path:
    """Write a monthly trip file and the zone lookup CSV in the provider's bucket layout."""
    bucket_dir.mkdir(exist_ok=True)
    lines = [",".join(str(value or "") for value in zone) for zone in ZONES]
    (bucket_dir / ZONE_FILE).write_text(
        "\n".join(["LocationID,Borough,Zone,service_zone", *lines, ""])
    )
    pq.write_table(
        make_arrow_table(rows, schemas.TRIP_FILE_SCHEMA),
        bucket_dir / trip_filename(month),
    )
    return bucket_dir / trip_filename(month)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark session configs. Keys must start unset, as previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
