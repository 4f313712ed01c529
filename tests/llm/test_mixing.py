"""Tests for source mixing: targets against a reference, mixtures against targets, and sampling distributions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from farelake.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from farelake.llm.jobs import source_mix
from farelake.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    sample_mixture,
    join_mixture_documents,
    compute_source_targets,
    split_quotas,
)
from tests.builders import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_texts,
)


def reference_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [
            name for name, share in shares.items() if share > 3 * source_sizes[name]
        ]
        if not sources_over_cap:
            return shares | capped_targets
        for name in sources_over_cap:
            capped_targets[name] = 3.0 * source_sizes[name]
            del weights[name]


def assert_meets_targets(rows: list, texts: dict[int, str | None]) -> None:
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        sample_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert (
            sample_counts <= {0, 1, 2, 3}
            and max(sample_counts) - min(sample_counts) <= 1
        )


def test_mixture_meets_targets_on_sample_corpus(spark, sample_dir):
    assert_meets_targets(
        source_mix(spark, sample_dir).collect(), sample_texts(sample_dir)
    )


def test_mixture_meets_targets_with_skew_capped_sources_and_edge_cases(spark, tmp_path):
    counts = {"hot": 400, "B": 2, "a": 60, "": 9, "\uffff": 25, "😀": 30, None: 40}
    corpus = [
        (random_text(seed, 5 + seed % 40), source)
        for source, count in counts.items()
        for seed in range(count)
    ]
    corpus += [
        *((text, "odd") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (random_text(0, 50_000), "long"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(corpus)]
    documents(spark, [*rows, rows[0], (None, "x", "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_meets_targets(
            source_mix(spark, str(tmp_path)).collect(), {row[0]: row[1] for row in rows}
        )


def test_mixture_positions_are_contiguous_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 10), "abcc"[doc_id % 4])
            for doc_id in range(400)
        ],
    )
    sizes = compute_document_sizes(docs)
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", None)],
        "source string, weight double",
    )
    targets = compute_source_targets(sizes, weights)
    mixture = sample_mixture(sizes, targets, block_documents=2, shard_blocks=10)
    assert dict(mixture.groupBy("source").count().collect()) == {"a": 300, "b": 100}
    assert_same_rows(
        mixture.select("shard", "position"),
        [(shard, pos) for shard in range(20) for pos in range(20)],
    )
    assert_same_rows(
        sample_mixture(
            sizes.repartition(3), targets, block_documents=2, shard_blocks=10
        ),
        mixture,
    )
    assert_same_rows(
        join_mixture_documents(docs, mixture),
        mixture.select("doc_id").join(docs, "doc_id"),
    )


def test_split_quotas_assigns_each_index_once_with_full_shuffle_variance(spark):
    quotas = {"a": 30_000, "b": 60_000, None: 10_007}
    num_shards = 1000
    allocations = split_quotas(
        spark.createDataFrame(list(quotas.items()), "source string, quota long"),
        num_shards,
        3,
    ).collect()
    for source, quota in quotas.items():
        assigned_ranges = [
            range(row.first, row.first + row["count"])
            for row in allocations
            if row.source == source
        ]
        assert sorted(
            index for indices in assigned_ranges for index in indices
        ) == list(range(quota))
    shard_sizes = Counter(row.shard for row in allocations for _ in range(row["count"]))
    assert sorted(shard_sizes) == list(range(num_shards)) and set(
        shard_sizes.values()
    ) == {100, 101}
    assert np.var(
        [row["count"] for row in allocations if row.source == "a"]
    ) == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_multivariate_hypergeometric_matches_exact_distribution(spark):
    counts, trials = [3, 0, 5, 2], 20_000
    draw = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(4), col("id")
    )
    for outcome, frequency in spark.range(trials).groupBy(draw).count().collect():
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            sum(counts), 4
        )
        assert sum(outcome) == 4 and abs(
            frequency - trials * probability
        ) < 4 * math.sqrt(trials * probability)


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    population, successes, sample_size = (
        lit(value).cast("long") for value in (4 * 10**12, 10**12, 10**6)
    )
    draw = hypergeometric(population, successes, sample_size, col("id"))
    mean, stddev = (
        spark.range(200)
        .select(draw.alias("draw"))
        .select(avg("draw"), F.stddev("draw"))
        .first()
    )
    assert mean == pytest.approx(250_000, abs=120) and stddev == pytest.approx(
        433, rel=0.2
    )


def test_empty_input_returns_empty_mixture(spark):
    sizes = compute_document_sizes(documents(spark, []))
    assert sample_mixture(
        sizes, compute_source_targets(sizes, assign_cyclic_weights(sizes))
    ).isEmpty()
