"""Near-duplicate detection using MinHash LSH, with candidates verified against their full shingle sets.

Documents with identical shingle sets are deduplicated first. Within each bucket, the most central member (the hub)
is compared with the others (the spokes) to avoid an all-pairs comparison. The verified pairs are then merged into
connected components.

This misses a similar pair when the hub matches at most one of its documents. Buckets that still span multiple
components therefore get an exact check using prefix filtering: two documents can only be similar if they share
one of their rarest shingles. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    row_number,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from farelake.llm.arrays import slice_text_batches
from farelake.llm.components import connected_components
from farelake.llm.frames import join_summary, deduplicate_by_key, store, store_summary
from farelake.llm.minhash import OnePermutationHasher, shingle_hashes, shingles
from farelake.operators.joins import broadcast_if_small

_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. With the defaults, LSH misses about two in a million pairs at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows_per_band: int = 5


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, hasher: OnePermutationHasher
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = [
            shingle_hashes(text, width) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "buckets": [hasher.buckets(hashes) for hashes in shingle_sets],
            }
        )


def _compute_shingle_hashes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = [
            shingle_hashes(text, width).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _confirm(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=4)(partial(shingles, width=rule.shingle_words))

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= rule.percent * (len(left) + len(right) - overlap)

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pairs = zip(batch["text"], batch["other_text"])
        is_match = [
            is_similar(get_shingles(text.as_py()), get_shingles(other_text.as_py()))
            for text, other_text in pairs
        ]
        yield batch.select(["src", "dst"]).filter(pa.array(is_match))


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` with a duplicate shingle set to its ``original``, the lowest id with the same set."""
    originals = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        join_summary(sketches, originals, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket ``size`` for buckets with more than one document."""
    members = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return join_summary(members, bucket_sizes.filter("size > 1"), "bucket")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the id pairs whose exact Jaccard similarity meets the threshold, as ``src`` and ``dst``."""
    with_texts = (
        pairs.toDF("src", "dst")
        .distinct()
        .join(texts.toDF("src", "text"), "src")
        .join(texts.toDF("dst", "other_text"), "dst")
    )
    return store(
        with_texts.mapInArrow(partial(_confirm, rule=rule), "src long, dst long"),
        "links",
    )


def _find_unresolved_documents(spokes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for spokes that share a bucket with a spoke from another component."""
    labelled = spokes.join(broadcast_if_small(components), "doc_id", "left").select(
        "bucket", "doc_id", coalesce("component_id", "doc_id").alias("component_id")
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component_id") != F.max("component_id")).alias("mixed")
    )
    return (
        join_summary(labelled, bucket_flags.filter("mixed"), "bucket", "left_semi")
        .drop("bucket")
        .distinct()
    )


def _select_prefix_shingles(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Select each document's prefix: shingles that could be the rarest it shares with a match in another component.

    Given the rarest shared shingle, the overlap is limited to that shingle plus the document's more frequent
    shingles that occur in multiple components. This bound determines ``reach``, the size of the largest shingle
    set that could match through that shingle.
    """
    id_cols = ["doc_id", "component_id"]
    shingle_sets = docs.select(*id_cols, "text").mapInArrow(
        partial(_compute_shingle_hashes, width=rule.shingle_words),
        "doc_id long, component_id long, shingles array<long>",
    )
    doc_shingles = shingle_sets.select(
        *id_cols, size("shingles").alias("size"), "shingles"
    )
    doc_shingles = doc_shingles.select(
        *id_cols, "size", explode("shingles").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component_id") != F.max("component_id")).alias("spread"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    return (
        join_summary(doc_shingles, shingle_stats.filter("spread"), "shingle")
        .withColumn("common", row_number().over(frequency_window).cast("long"))
        .selectExpr(
            "shingle",
            *id_cols,
            "size",
            f"({100 + rule.percent} * common) div {rule.percent} - size AS reach",
        )
        .filter(f"100 * reach >= {rule.percent}L * size")
    )


def _find_cross_component_candidates(prefix_shingles: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and whose sizes are within each other's ``reach``.

    For each shingle, the component with the most documents is excluded from the probe side of the join, which
    avoids generating pairs within that component.
    """
    bounds = (
        prefix_shingles.groupBy("shingle", "component_id")
        .agg(
            count("*").alias("holders"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max(struct("holders", "component_id"))["component_id"].alias("leader"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
    )
    probes = (
        join_summary(prefix_shingles, bounds, "shingle")
        .filter("component_id != leader AND reach >= smallest AND size <= farthest")
        .select("shingle", struct(*prefix_shingles.columns).alias("seeker"))
    )
    return (
        prefix_shingles.join(store(probes, "seekers"), "shingle")
        .filter(
            "component_id != seeker.component_id AND size <= seeker.reach AND seeker.size <= reach"
        )
        .select("doc_id", "seeker.doc_id")
    )


def _cluster_bucket_members(
    members: DataFrame, docs: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Cluster documents so that any two similar documents sharing a bucket belong to the same component."""
    centralities = members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    centralities = broadcast_if_small(store_summary(centralities, "centralities"))
    texts = store(docs.join(centralities, "doc_id", "left_semi"), "texts")
    hub = F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub")
    hubs = members.join(centralities, "doc_id").groupBy("bucket").agg(hub)
    spokes = store(
        join_summary(members, hubs, "bucket").filter("doc_id != hub"), "spokes"
    )
    components = connected_components(
        _verify_candidate_pairs(spokes.select("doc_id", "hub"), texts, rule)
    )
    unresolved = store_summary(
        _find_unresolved_documents(spokes, components), "in-doubt"
    )
    if unresolved.isEmpty():
        return components
    prefix_shingles = store(
        _select_prefix_shingles(
            texts.join(broadcast_if_small(unresolved), "doc_id"), rule
        ),
        "rarest",
    )
    missed_edges = _verify_candidate_pairs(
        _find_cross_component_candidates(prefix_shingles), texts, rule
    )
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(missed_edges.union(components))
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents by ``text`` similarity, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each component is identified by its lowest ``doc_id``, and that document is kept. Null, empty or blank texts
    have no shingles and never match. The input is deduplicated on ``doc_id`` with ``deduplicate_by_key``.
    Other columns are ignored, and texts are never truncated.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    sketch_fn = partial(
        _compute_sketches,
        width=rule.shingle_words,
        hasher=OnePermutationHasher(rule.bands, rule.rows_per_band),
    )
    sketches = docs.mapInArrow(
        sketch_fn, "doc_id long, n_shingles long, digest binary, buckets array<long>"
    )
    sketches = store(sketches, "sketches")
    duplicates = broadcast_if_small(
        store(_find_identical_shingle_sets(sketches), "copies")
    )
    members = store(
        _find_bucket_collisions(sketches.join(duplicates, "doc_id", "left_anti")),
        "members",
    )
    components = _cluster_bucket_members(members, docs, rule)
    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("original", coalesce("original", "doc_id"))
        .join(components.withColumnRenamed("doc_id", "original"), "original", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "original").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents marked ``kept`` by ``find_near_duplicate_groups``, preserving all columns."""
    duplicate_ids = store(
        find_near_duplicate_groups(docs, rule).filter("NOT kept").select("doc_id"),
        "duplicates",
    )
    return deduplicate_by_key(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
