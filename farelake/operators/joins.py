"""Helpers for size-checked broadcasts and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from farelake.session import MAX_BROADCAST_BYTES, get_size_limit

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
_BYTES_PER_FIELD = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size as eight bytes per field plus the string length of variable-width fields."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    text = concat_ws("", *(col(name).cast("string") for name in variable_width_cols))
    return (
        df.select(
            F.sum(_BYTES_PER_FIELD * len(df.columns) + octet_length(text))
        ).first()[0]
        or 0
    )


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size_bytes`` is within the broadcast limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew. If ``size_bytes``
    is omitted, ``df`` is measured eagerly, so pass a stored table or a ``checkpoint_dataframe`` result.
    """
    size_bytes = estimate_size_bytes(df) if size_bytes is None else size_bytes
    return (
        broadcast(df)
        if size_bytes <= get_size_limit(df.sparkSession, MAX_BROADCAST_BYTES)
        else df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
