"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    regexp_count,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
)

from farelake.operators.joins import broadcast_if_small
from farelake.operators.sequences import running_totals
from farelake.session import new_scratch_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCKS_PER_PARTITION = 4
_PARTITIONS_PER_SUMMARY_FILE = 8


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes. The JVM and Python both hold copies of each batch."""
    previous_size = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_size)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage so that it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_summary(summary: DataFrame, label: str) -> DataFrame:
    """Materialise a narrow aggregate, coalescing to avoid small files as shuffle partitions are sized for text."""
    spark = summary.sparkSession
    n_files = max(
        get_shuffle_partitions(spark) // _PARTITIONS_PER_SUMMARY_FILE,
        spark.sparkContext.defaultParallelism,
    )
    return store(summary.coalesce(n_files), label)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary aggregated by ``key``, allowing for skewed join keys.

    The summary is materialised first. Otherwise the join would inherit its partitioning, and adaptive query
    execution could not split the partition of a hot key.
    """
    return df.join(store_summary(summary, f"by-{key}"), key, how)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key.

    The row with the greatest ``content`` is kept, with nulls ranked lowest and the other columns breaking ties.
    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(store(duplicate_keys, "repeated-ids"))
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .select(key, struct("*").alias("row"))
        .groupBy(key)
        .agg(max_by("row", struct(col("row")[content], to_json("row"))).alias("row"))
    )
    return df.join(duplicate_keys, key, "left_anti").union(deduplicated.select("row.*"))


def with_random_order_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    seed: int,
    first: Sequence[Column] = (),
) -> DataFrame:
    """Add per-group running totals of ``sums``, including the current row, ordered by a seeded hash of ``doc_id``.

    Columns in ``first`` take precedence over the hash in the sort order. Each group is summed in parallel
    blocks, so groups can be arbitrarily large. The order does not depend on how the input is partitioned.
    """
    sort_hash = xxhash64(lit(seed), "doc_id")
    block_bits = (
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    value_cols = {name: f"_{name}_amount" for name in sums}
    keyed_df = df.withColumns(
        {
            "_order": struct(*first, sort_hash, "doc_id"),
            **{value_cols[name]: expr for name, expr in sums.items()},
        }
    )
    block_key = struct(*first, shiftright(sort_hash, 64 - block_bits))
    return running_totals(keyed_df, keys, "_order", block_key, value_cols).drop(
        "_order", *value_cols.values()
    )
