"""List, validate and read the trip files in a folder or bucket.

A trip file is a Parquet file, or a folder of Parquet part files, whose name ends in ``.parquet``. Any path
that Spark can read works, such as ``s3a://bucket/prefix`` with the session's ``fs.s3a`` settings.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    md5,
    replace,
    split_part,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.functions.files import (
    TRIP_FILE_SUFFIX,
    month_from_filename,
    is_monthly_trip_file,
)
from farelake.operators.versions import with_month
from farelake.schemas import TRIP_COLUMNS, TRIP_FILE_SCHEMA
from farelake.session import empty_dataframe, run_concurrently
from farelake.store.folder import Folder

# Python exceptions raised by a failed Spark read or write.
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

INVALID_FILENAME_REASON = "its name is not that of a monthly trip file"

# Narrower types that the Parquet reader widens to the declared ones without loss.
_TYPE_WIDENING = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


class UnreadableTripFileError(ValueError):
    """Raised when a trip file is misnamed, empty or corrupt, or does not match the declared schema."""


def describe_failure(exc: Exception) -> str:
    """Return the first line of an exception's message, without the stack trace."""
    message = (
        exc.java_exception.toString() if isinstance(exc, Py4JJavaError) else str(exc)
    )
    return message.strip().partition("\n")[0]


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files even if the session is set to ignore them."""
    return spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, recursiveFileLookup=True
    )


def _trip_file_name(spark: SparkSession, folder: str) -> Column:
    """Extract the name of the top-level entry of ``folder`` from each row's source file path."""
    segment = split_part(
        col("_metadata.file_path"), lit("/"), lit(Folder(spark, folder).depth + 1)
    )
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def _content_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a content hash for each non-empty entry in the folder, keyed by ``filename``."""
    files = _strict_reader(spark).format("binaryFile").load(folder)
    hash_sum = F.sum(xxhash64("content").cast("decimal(38, 0)"))
    return files.groupBy(_trip_file_name(spark, folder).alias("filename")).agg(
        md5(hash_sum.cast("string")).alias("hash")
    )


def list_trip_files(
    spark: SparkSession, folder: str, by_content: bool = False
) -> DataFrame:
    """List the ``filename``, ``etag`` and ``month`` of every trip file in the folder, including empty ones.

    ``etag`` detects rewrites. It is derived from the store's ETags where available, so re-uploading identical bytes
    does not change it, and otherwise from sizes and modification times. ``by_content`` hashes the contents instead,
    which also detects same-size rewrites with the same timestamp, but requires a full scan and files under 2 GB.
    """
    source_folder = Folder(spark, folder)
    names = [name for name in source_folder.names() if name.endswith(TRIP_FILE_SUFFIX)]
    versions = pa.table(
        {
            "filename": names,
            "versions": ["\n".join(source_folder.versions(name)) for name in names],
        }
    )
    listing = spark.createDataFrame(versions, "filename string, versions string")
    etag = md5("versions")
    if by_content:
        listing = listing.join(_content_hashes(spark, folder), "filename", "left")
        etag = coalesce("hash", etag)
    filename = col("filename")
    month = when(is_monthly_trip_file(filename), month_from_filename(filename))
    return listing.select(filename, etag.alias("etag"), month.alias("month"))


def _find_schema_errors(schema: StructType) -> list[str]:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    errors = []
    for name, expected_type in TRIP_COLUMNS.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif (
            _TYPE_WIDENING.get(actual_types[name], actual_types[name]) != expected_type
        ):
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
    return errors


def _find_part_file_errors(df: DataFrame) -> list[str]:
    """Return the schema errors of the first part file that lacks a column present in the other parts.

    A missing column reads as all null, so only part files with an all-null column need their schema checked.
    """
    min_non_null_count = least(*map(count, TRIP_COLUMNS)).alias("fewest_values")
    candidates = (
        df.groupBy(col("_metadata.file_path"))
        .agg(min_non_null_count)
        .filter("fewest_values = 0")
    )
    for candidate in candidates.toLocalIterator():
        part_df = _strict_reader(df.sparkSession).parquet(unquote(candidate.file_path))
        if errors := _find_schema_errors(part_df.schema):
            return errors
    return []


def validate_trip_file(spark: SparkSession, path: str) -> str | None:
    """Return an error message if the file at ``path`` cannot be read as trips, otherwise None."""
    try:
        df = _strict_reader(spark).option("mergeSchema", True).parquet(path)
        errors = _find_schema_errors(df.schema)
        if not errors and len(df.inputFiles()) > 1:
            errors = _find_part_file_errors(df)
    except SPARK_EXCEPTIONS as exc:
        return describe_failure(exc)
    return "; ".join(errors) or None


def validate_trip_files(
    spark: SparkSession, folder: str, filenames: Sequence[str]
) -> dict[str, str]:
    """Validate the given files and return an error message for each unreadable one, keyed by filename."""
    errors = run_concurrently(
        spark,
        lambda filename: validate_trip_file(spark, f"{folder}/{filename}"),
        filenames,
    )
    return {filename: error for filename, error in zip(filenames, errors) if error}


def read_trip_files(
    spark: SparkSession, folder: str, filenames: Sequence[str]
) -> DataFrame:
    """Read previously validated trip files, adding ``filename`` and ``month`` columns."""
    reader = _strict_reader(spark).schema(TRIP_FILE_SCHEMA)
    # Use a literal filename, since deriving it from the file path would be evaluated for every row.
    dfs = [
        reader.parquet(f"{folder}/{name}").withColumn("filename", lit(name))
        for name in filenames
    ]
    return with_month(
        reduce(
            DataFrame.union,
            dfs,
            empty_dataframe(spark, f"{TRIP_FILE_SCHEMA}, filename string"),
        )
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all trip files in the folder. Raises ``UnreadableTripFileError`` if any is unreadable or misnamed."""
    month_by_file = dict(
        list_trip_files(spark, folder).select("filename", "month").collect()
    )
    filenames = sorted(filename for filename, month in month_by_file.items() if month)
    filename_errors = {
        filename: INVALID_FILENAME_REASON
        for filename, month in month_by_file.items()
        if not month
    }
    if errors := validate_trip_files(spark, folder, filenames) | filename_errors:
        raise UnreadableTripFileError(
            "\n".join(f"{filename}: {error}" for filename, error in errors.items())
        )
    return read_trip_files(spark, folder, filenames)


def profile_completeness(trips: DataFrame) -> DataFrame:
    """Return the row count and null count for each file and trip column."""
    null_counts = [count_if(col(name).isNull()).alias(name) for name in TRIP_COLUMNS]
    counts_by_file = with_month(
        trips.groupBy("filename").agg(count("*").alias("row_count"), *null_counts)
    )
    return counts_by_file.unpivot(
        ["filename", "month", "row_count"],
        list(TRIP_COLUMNS),
        "column_name",
        "null_count",
    ).select("filename", "column_name", "month", "row_count", "null_count")
