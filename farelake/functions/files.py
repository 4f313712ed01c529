"""Helpers for trip filenames, which follow the pattern ``fhvhv_tripdata_YYYY-MM.parquet``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring

_TRIP_FILE_PREFIX = "fhvhv_tripdata_"
TRIP_FILE_SUFFIX = ".parquet"
_MONTH_LENGTH = len("YYYY-MM")


class FileVersion(NamedTuple):
    """A published version of a monthly trip file."""

    filename: str
    etag: str

    @property
    def month(self) -> str:
        return self.filename[
            len(_TRIP_FILE_PREFIX) : len(_TRIP_FILE_PREFIX) + _MONTH_LENGTH
        ]


def is_ingest_candidate(filename: Column) -> Column:
    """Return whether a bucket object is a candidate for ingestion, based on its extension."""
    return filename.endswith(TRIP_FILE_SUFFIX)


def is_monthly_trip_file(filename: Column) -> Column:
    """Return whether a filename matches the trip file pattern. Each month has exactly one valid filename."""
    return filename.rlike(
        rf"\A{_TRIP_FILE_PREFIX}[0-9]{{4}}-(0[1-9]|1[0-2])\Q{TRIP_FILE_SUFFIX}\E\z"
    )


def filename_for_month(month: Column) -> Column:
    """Return the trip filename for a ``YYYY-MM`` month."""
    return concat(lit(_TRIP_FILE_PREFIX), month, lit(TRIP_FILE_SUFFIX))


def month_from_filename(filename: Column) -> Column:
    """Extract ``YYYY-MM`` from a filename. The file's trips belong to that month regardless of their timestamps."""
    return substring(filename, len(_TRIP_FILE_PREFIX) + 1, _MONTH_LENGTH)
