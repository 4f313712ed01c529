"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.plain_sql import get_reference_sql
from farelake.session import MAX_BROADCAST_BYTES
from tests.comparing import assert_same_rows

# Force large-scale query plans on small inputs by disabling broadcasts and shuffle partition coalescing.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é\u00a0É\u2003É",
    "\0\0 😀😀 e\u0301",
    "12 34 !!",
    "a\n\na\r\na\n",
]

_CLASHING_NAMES = (
    "count size shard slot doc row spans start bytes host line kept block position epoch rank score cell "
    "original removed_lines rule verdict pool piece_key ids part _block _order a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a seeded random word sequence that other seeds are very unlikely to reproduce."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those the operators use internally."""
    return df.withColumns(
        {name: lit("extra") for name in _CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents table with extra columns from ``(doc_id, text[, source[, lang]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(
            padded, "doc_id long, text string, source string, lang string"
        )
    )


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sample_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in sample_rows(data_dir)}


def assert_matches_reference_sql(
    result: DataFrame, job: Callable, data_dir: str
) -> None:
    """Assert that a job's result has the same column names, types and rows as its reference SQL's output."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        actual = result.toArrow()
        expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
