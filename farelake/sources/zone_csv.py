"""Parse and validate the hand-edited zone lookup CSV.

Spark's CSV reader repairs stray quotes and pads short lines, which would turn a typo into a wrong
zone. Lines are matched against a strict grammar instead, and those that do not match are rejected.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from farelake import schemas
from farelake.session import checkpoint_dataframe
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

ZONE_TABLE = Table("zones", f"line_no bigint, {schemas.ZONES_SCHEMA}", monthly=False)
ZONE_QUARANTINE = Table(
    "zone_quarantine",
    f"{schemas.ZONE_CSV_LINES_SCHEMA}, status string, {schemas.ZONES_SCHEMA}",
    monthly=False,
)

_TEXT_COLUMNS = ("borough", "zone_name", "service_zone")
_ZONE_COLUMNS = ("locationid", *_TEXT_COLUMNS)

_ID_FIELD_PATTERN = r'([0-9]{1,18}|"[0-9]{1,18}")'
_TEXT_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_ZONE_LINE_PATTERN = rf"\A{_ID_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN}\z"


class EmptyZoneLookupError(ValueError):
    """Raised when the lookup has no valid zones, since ingesting with it would drop every trip."""


def _extract_field(position: int) -> Column:
    """Extract and unquote the field at a 1-based position; null if it is empty or the line is malformed."""
    raw_field = regexp_extract("raw_line", _ZONE_LINE_PATTERN, position)
    value = replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(value, lit(""))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup file into ``line_no`` and ``raw_line`` columns."""
    text = regexp_replace("value", r"\r?\n\z", "")
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split(text, r"\r?\n"))
    )
    return lines.select(
        (col("pos") + 1).cast("bigint").alias("line_no"), col("col").alias("raw_line")
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into typed columns and a ``status``.

    The first well-formed line for an id is ``ok`` and later duplicates are ``repeated``. A line that is not
    four fields starting with a numeric id is ``malformed``, and its zone columns are null.
    """
    parsed = (
        lines.filter(col("line_no") > lines.select(F.min("line_no")).scalar())
        .withColumn("locationid", _extract_field(1).cast("bigint"))
        .withColumns(
            {
                name: _extract_field(position)
                for position, name in enumerate(_TEXT_COLUMNS, start=2)
            }
        )
    )
    first_lines = parsed.groupBy("locationid").agg(F.min("line_no").alias("line_no"))
    status = (
        when(col("locationid").isNull(), "malformed")
        .when(col("is_first"), "ok")
        .otherwise("repeated")
    )
    return parsed.join(
        first_lines.select("line_no", lit(True).alias("is_first")), "line_no", "left"
    ).select("line_no", "raw_line", status.alias("status"), *_ZONE_COLUMNS)


def _select_valid_zones(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == "ok").select(*_ZONE_COLUMNS)


def parse_valid_zones(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the valid zones, one row per id."""
    return _select_valid_zones(parse_zone_lines(lines))


def load_validated_zones(lines: DataFrame) -> DataFrame:
    """Like ``parse_valid_zones``, but checkpoint the parsed lines, warn about rejected ones and raise if none is valid."""
    parsed = checkpoint_dataframe(parse_zone_lines(lines))
    status_counts = dict(parsed.groupBy("status").count().collect())
    if not status_counts.pop("ok", 0):
        raise EmptyZoneLookupError("the zone lookup has no well-formed line")
    if status_counts:
        logger.warning("Some lines of the zone lookup are left out: %s", status_counts)
    return _select_valid_zones(parsed)


def write_zone_tables(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write valid lines to the zone table and rejected lines, with their raw text, to the quarantine table."""
    parsed = checkpoint_dataframe(parse_zone_lines(lines))
    is_valid = col("status") == "ok"
    with warehouse.update() as txn:
        txn.replace_table(ZONE_TABLE, parsed.filter(is_valid))
        txn.replace_table(ZONE_QUARANTINE, parsed.filter(~is_valid))


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hand-edited zone CSV and return each line's validation status so that errors can be fixed."""
    warehouse = Warehouse.in_scratch(spark, "zones")
    write_zone_tables(warehouse, InputTables(spark, data_dir).zone_csv_lines)
    valid_zones = warehouse.read(ZONE_TABLE).withColumn("status", lit("ok"))
    return warehouse.read(ZONE_QUARANTINE).drop("raw_line").unionByName(valid_zones)
