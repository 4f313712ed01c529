"""Row fingerprints: pairs of 64-bit hashes that are much cheaper to shuffle and compare than the source columns."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Collection[str]) -> dict[str, Column]:
    """Return a null-safe 128-bit hash of ``columns`` as the two ``FINGERPRINT`` columns.

    The probability of any collision among ten trillion distinct rows is about one in a trillion.
    """
    # Spark's hash skips nulls, so also hash a bitmask of the null positions.
    null_mask = expr(
        " + ".join(
            f"IF(`{name}` IS NULL, {2**i}L, 0L)" for i, name in enumerate(columns)
        )
    )
    return {
        hash_col: xxhash64(lit(seed), null_mask, *columns)
        for seed, hash_col in enumerate(FINGERPRINT)
    }
