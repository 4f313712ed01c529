"""Tests for the DataFrame utilities shared by the operators."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, nullif, repeat, sort_array

from farelake.llm.components import connected_components
from farelake.llm.frames import (
    arrow_batches_of,
    deduplicate_by_key,
    with_random_order_running_totals,
)
from tests.builders import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import LARGE_SCALE_CONF, documents


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "b", "x"),
            (1, None),
            (2, None),
            (2, None),
            (None, "c"),
            (3, "d"),
        ],
    )
    deduplicated = deduplicate_by_key(
        docs.select(
            "source", *(col(f"`{name}`") for name in docs.columns if name != "source")
        )
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"),
        [(1, "b", "x"), (2, None, None), (3, "d", None)],
    )
    assert set(deduplicated.columns) == set(docs.columns)


def test_random_order_running_totals_are_contiguous_and_independent_of_partitioning(
    spark,
):
    df = spark.range(500).select(
        col("id").alias("doc_id"), nullif(col("id") % 3, lit(0)).alias("key")
    )
    numbered = with_random_order_running_totals(df, ["key"], {"number": lit(1)}, seed=1)
    for group in (
        numbered.groupBy("key")
        .agg(sort_array(collect_list("number")).alias("numbers"))
        .collect()
    ):
        assert group.numbers == list(range(1, len(group.numbers) + 1))
    assert_same_rows(
        with_random_order_running_totals(
            df.repartition(5), ["key"], {"number": lit(1)}, seed=1
        ),
        numbered,
    )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(-20, 100), 120)
    star = [(500, leaf) for leaf in range(200, 230)]
    edges = [*zip(path, path[1:]), *star, *star, (900, 900), (None, 901)]
    with settings(spark, LARGE_SCALE_CONF):
        actual = connected_components(
            spark.createDataFrame(edges, "src long, dst long")
        )
    expected = [
        *((node, -20) for node in range(-19, 100)),
        *((node, 200) for node in [*range(201, 230), 500]),
    ]
    assert_same_rows(actual, expected)


def test_arrow_batch_size_limit_applies_only_inside_context(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    def get_max_batch_rows():
        texts = spark.range(0, 1000, numPartitions=1).select(repeat(lit("x"), 1000))
        return (
            texts.mapInArrow(count_rows, "rows long").select(F.max("rows")).first()[0]
        )

    with arrow_batches_of(spark, 100_000):
        assert 90 <= get_max_batch_rows() <= 100
    assert get_max_batch_rows() == 1000
