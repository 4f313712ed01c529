"""Tests that shards are balanced, slots are contiguous and few edges cross shards."""

import random
import zlib
from collections import defaultdict

import pytest

from farelake.llm.jobs import document_shards
from farelake.llm.sharding import assign_balanced_shards
from tests.builders import settings
from tests.llm.corpora import LARGE_SCALE_CONF, sample_texts, with_clashing_columns


def validate_shard_assignments(rows: list, num_shards: int) -> dict[int, int]:
    """Validate slot numbering and shard balance, and return a mapping from document ID to shard."""
    target_size = sum(row.size for row in rows) / num_shards
    max_doc_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(num_shards))
    assert len({row.doc_id for row in rows}) == len(rows)
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_doc_size
    return {row.doc_id: row.shard for row in rows}


def assign_shards(spark, sizes, edges, num_shards: int, **options) -> list:
    nodes = with_clashing_columns(
        spark.createDataFrame(list(sizes), "doc_id long, size long")
    )
    edges = with_clashing_columns(
        spark.createDataFrame(list(edges), "src long, dst long")
    )
    return assign_balanced_shards(nodes, edges, num_shards, **options).collect()


def test_colocates_duplicate_texts_in_sample_corpus(spark, sample_dir):
    texts = sample_texts(sample_dir)
    rows = document_shards(spark, sample_dir).collect()
    shard_by_doc = validate_shard_assignments(rows, 8)
    shards_by_text = defaultdict(set)
    for doc_id, text in texts.items():
        shards_by_text[text].add(shard_by_doc[doc_id])
    assert max(map(len, shards_by_text.values())) == 1
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
            None,
        )


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(3)
    ]
    shard_by_doc = validate_shard_assignments(
        assign_shards(
            spark,
            [(node, rng.randint(1, 9)) for node in range(600)],
            edges,
            4,
            passes=5,
        ),
        4,
    )
    random_edge_cut = 0.75 * sum(src != dst for src, dst in edges)
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        < random_edge_cut / 3
    )


def test_oversized_component_fills_one_shard_and_is_split(spark):
    with settings(spark, LARGE_SCALE_CONF):
        rows = assign_shards(
            spark,
            [(node, 10) for node in range(400)],
            [(node, 0) for node in range(1, 200)],
            8,
        )
    shard_by_doc = validate_shard_assignments(rows, 8)
    # The hub's shard fits 50 documents, and each of the other 7 shards' quotas can fall short by a fraction of one.
    assert (
        50 - 7 < sum(shard_by_doc[node] == shard_by_doc[0] for node in range(200)) <= 50
    )


def test_handles_invalid_and_duplicate_sizes_and_edges(spark):
    sizes = [(1, None), (2, -5), (3, 4), (3, 7), (None, 9), (4, 10**12)]
    rows = assign_shards(
        spark, sizes, [(1, 1), (1, 2), (2, 1), (None, 3), (3, 99), (4, 3)], 3
    )
    validate_shard_assignments(rows, 3)
    assert {row.doc_id: row.size for row in rows} == {1: 1, 2: 1, 3: 7, 4: 10**12}


@pytest.mark.parametrize("sizes", [[], [(5, 3)]])
def test_fewer_documents_than_shards(spark, sizes):
    assert [
        (row.doc_id, row.size) for row in assign_shards(spark, sizes, [], 8)
    ] == sizes
