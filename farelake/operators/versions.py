"""Version selection for published trip files.

A version supersedes all earlier rows of its file. Versions are ordered by ``published_at``, then
``etag``. There is one file per calendar month, so per-file lists are always small enough to collect.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from farelake.functions.files import (
    FileVersion,
    month_from_filename,
    is_monthly_trip_file,
)
from farelake.schemas import VERSION_COLUMNS


def with_month(df: DataFrame) -> DataFrame:
    """Add a ``month`` column parsed from ``filename``."""
    return df.withColumn("month", month_from_filename(col("filename")))


def list_file_months(trips: DataFrame) -> list[str]:
    """Return the months of the source files in ``trips``, oldest first."""
    return sorted(
        row.month for row in with_month(trips.select("filename").distinct()).collect()
    )


def version_window() -> WindowSpec:
    """Return a window over each file's versions, oldest first. Use on per-version rows, not raw trips."""
    return Window.partitionBy("filename").orderBy("published_at", "etag")


def _version_key() -> Column:
    return struct("published_at", "etag")


def is_latest_version() -> Column:
    """Check whether a row belongs to its file's latest version. Use on aggregated rows, not raw trips."""
    return _version_key() == F.max(_version_key()).over(Window.partitionBy("filename"))


def file_versions(trips: DataFrame) -> DataFrame:
    """Return the distinct ``filename``, ``etag`` and ``published_at`` combinations in archived trips."""
    return trips.select(*VERSION_COLUMNS).distinct()


def collect_trip_files(versions: DataFrame) -> list[FileVersion]:
    """Collect the monthly trip files, oldest month first. ``versions`` must have one ``etag`` per ``filename``."""
    monthly_files = versions.filter(is_monthly_trip_file(col("filename"))).select(
        *FileVersion._fields
    )
    return sorted(FileVersion(*row) for row in monthly_files.collect())


def get_latest_trip_files(trips: DataFrame) -> list[FileVersion]:
    """Return the latest version of each file in archived trips."""
    latest_versions = (
        file_versions(trips).groupBy("filename").agg(F.max(_version_key())["etag"])
    )
    return sorted(FileVersion(*row) for row in latest_versions.collect())


def filter_to_versions(trips: DataFrame, versions: Sequence[FileVersion]) -> DataFrame:
    """Filter archived trips to ``versions``. Predicate pushdown skips other versions' Parquet row groups."""
    predicates = [
        (col("etag") == version.etag) & (col("filename") == version.filename)
        for version in versions
    ]
    return trips.filter(reduce(or_, predicates, lit(False)))


def filter_to_latest_versions(trips: DataFrame) -> DataFrame:
    """Filter to each file's latest version without shuffling the trip rows."""
    return filter_to_versions(trips, get_latest_trip_files(trips))
