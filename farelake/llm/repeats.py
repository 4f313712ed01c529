"""Exact substring deduplication using a suffix array built by prefix doubling with Spark sorts.

Positions are first ranked by their leading bytes. Each iteration pairs a position's rank with the rank at an
offset, sorts and reranks the pairs, and doubles the offset. Positions are discarded once their rank is unique,
and iteration stops at the minimum repeat length. See Manber and Myers, "Suffix Arrays" (1993), and, for the
discarding step, Dementiev et al., "Better External Memory Suffix Array Construction" (2008).

The suffix array is partitioned by anchor (see ``farelake.llm.segments``) and each partition is built
independently. This shuffles the text once instead of shuffling one row per byte on every iteration.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lag,
    lit,
    octet_length,
    rank,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from farelake.llm.frames import (
    let,
    deduplicate_by_key,
    get_shuffle_partitions,
    store,
    store_summary,
    text_or_empty,
)
from farelake.llm.segments import find_shared_segments
from farelake.operators.joins import broadcast_if_small
from farelake.operators.sequences import merge_intervals
from farelake.session import MAX_GROUP_ROWS, get_size_limit

_POSITIONS_PER_TASK = 1_000_000
_POSITION_COLUMNS = ("anchor", "doc_id", "start", "offset")


def _rerank(positions: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Rank positions by ``sort_keys`` within each anchor and drop those with a unique ``rank``."""
    window = Window.partitionBy("anchor").orderBy(*sort_keys)
    ranked = positions.select(
        *_POSITION_COLUMNS,
        rank().over(window).alias("rank"),
        count("*").over(window).alias("through"),
    )
    return ranked.filter("through > rank").drop("through")


def _find_repeats_by_prefix_doubling(
    segments: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Return ``doc_id, start, end`` for the span of each segment covered by windows that also occur earlier."""
    total_bytes = segments.select(F.sum(F.length("bytes"))).first()[0] or 0
    num_partitions = max(
        total_bytes // _POSITIONS_PER_TASK + 1,
        get_shuffle_partitions(segments.sparkSession),
    )
    prefix_length, sort_keys = min(seed_bytes, length), ["prefix"]
    positions = (
        segments.repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .withColumn(
            "offset", explode(sequence(lit(0), F.length("bytes") - prefix_length))
        )
        .select(
            *_POSITION_COLUMNS,
            substring("bytes", col("offset") + 1, prefix_length).alias("prefix"),
        )
    )
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        lookahead_window = (
            Window.partitionBy("anchor", "doc_id", "start")
            .orderBy("offset")
            .rangeBetween(step, step)
        )
        positions = (
            _rerank(positions, sort_keys)
            .withColumn("ahead", F.max("rank").over(lookahead_window))
            .filter("ahead IS NOT NULL")
        )
        prefix_length, sort_keys = prefix_length + step, ["rank", "ahead"]
    suffix_window = Window.partitionBy("anchor").orderBy(
        *sort_keys, "doc_id", "start", "offset"
    )
    matches_previous = reduce(
        and_, [lag(key).over(suffix_window) == col(key) for key in sort_keys]
    )
    return (
        positions.withColumn("repeated", matches_previous)
        .filter("repeated")
        .groupBy("anchor", "doc_id", "start")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .selectExpr(
            "doc_id", "start + first AS start", f"start + last + {length} AS end"
        )
    )


def _with_segment_bytes(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its source chunk, returning ``doc_id, anchor, start, bytes``."""
    segments_by_chunk = segments.groupBy("doc_id", "origin").agg(
        collect_list(struct("anchor", "start", "size")).alias("cuts")
    )

    def extract(data: Column, segment: Column) -> Column:
        return struct(
            segment.anchor,
            segment.start,
            substring(data, segment.start - col("origin") + 1, segment.size),
        )

    return (
        chunks.select("doc_id", col("start").alias("origin"), "bytes")
        .join(
            broadcast_if_small(store_summary(segments_by_chunk, "cuts")),
            ["doc_id", "origin"],
        )
        .select(
            "doc_id",
            inline(
                let(
                    col("bytes"),
                    lambda data: transform(
                        "cuts", lambda segment: extract(data, segment)
                    ),
                )
            ),
        )
        .toDF("doc_id", "anchor", "start", "bytes")
    )


def _find_skewed_anchors(segments: DataFrame) -> DataFrame:
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("positions"))
    return anchor_sizes.filter(
        col("positions") > get_size_limit(segments.sparkSession, MAX_GROUP_ROWS)
    ).select("anchor")


def find_repeated_spans(
    docs: DataFrame, length: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Return the maximal byte spans (``doc_id, start, end``) covered by ``length``-byte substrings seen earlier.

    Texts are encoded as UTF-8, with null treated as empty. An occurrence is earlier if it has a lower ``doc_id`` or
    a lower offset in the same text. Occurrences may overlap but never cross documents. The initial sort uses
    ``seed_bytes`` bytes. The input is deduplicated on ``doc_id`` with ``deduplicate_by_key``, and other columns are
    ignored. Skewed anchors, which have too many positions for one task to sort, are split by re-segmenting with
    the full window as the anchor.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    span_dfs = []

    def prepare_segments(
        chunks: DataFrame, anchor_bytes: int
    ) -> tuple[DataFrame, DataFrame]:
        shared_segments = store(
            find_shared_segments(chunks, length, anchor_bytes), "segments"
        )
        span_dfs.append(
            shared_segments.filter("anchor IS NULL").selectExpr(
                "doc_id", "start", "start + size AS end"
            )
        )
        candidates = shared_segments.filter("anchor IS NOT NULL")
        return store(
            _with_segment_bytes(candidates, chunks), "contested"
        ), _find_skewed_anchors(candidates)

    texts = docs.select(
        "doc_id", lit(0).alias("start"), text_or_empty().cast("binary").alias("bytes")
    )
    segments, skewed_anchors = prepare_segments(texts, (length + 1) // 2)
    skewed_anchors = broadcast_if_small(store_summary(skewed_anchors, "crowded"))
    if not skewed_anchors.isEmpty():
        split_segments, _ = prepare_segments(
            segments.join(skewed_anchors, "anchor", "left_semi"), length
        )
        segments = segments.join(skewed_anchors, "anchor", "left_anti").unionByName(
            split_segments
        )
    span_dfs.append(_find_repeats_by_prefix_doubling(segments, length, seed_bytes))
    return merge_intervals(
        reduce(lambda acc, df: acc.union(df), span_dfs),
        ["doc_id"],
        "start",
        "end",
        lit(0),
        [],
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``data`` and concatenate the remaining bytes into a string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps)


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Shrink spans to UTF-8 character boundaries, dropping any that become empty."""

    def align_offset(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(pos: Column, _: Column) -> Column:
            return when(
                substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos + direction
            ).otherwise(pos)

        return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)

    aligned_spans = transform(
        spans,
        lambda span: struct(
            align_offset(span["start"], 1).alias("start"),
            align_offset(span["end"], -1).alias("end"),
        ),
    )
    return F.filter(aligned_spans, lambda span: span["start"] < span["end"])


def strip_repeated_spans(
    docs: DataFrame, length: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Return each document as a ``doc`` struct, with its ``spans`` from ``find_repeated_spans`` and remaining content.

    ``kept_bytes`` has the exact byte spans removed. ``kept_text`` retains partially covered characters, so it is
    always valid UTF-8. It is null when the input text is null.
    """
    spans = find_repeated_spans(docs, length, seed_bytes).groupBy("doc_id")
    spans = store_summary(
        spans.agg(sort_array(collect_list(struct("start", "end"))).alias("spans")),
        "spans",
    )
    text_bytes = col("doc.text").cast("binary")
    kept_bytes = let(text_bytes, lambda data: _remove_spans(data, col("spans"))).cast(
        "binary"
    )
    kept_text = let(
        text_bytes,
        lambda data: _remove_spans(data, _align_to_utf8_boundaries(data, col("spans"))),
    )
    return (
        deduplicate_by_key(docs)
        .select("doc_id", struct("*").alias("doc"))
        .join(broadcast_if_small(spans), "doc_id", "left")
        .select("doc", coalesce("spans", array()).alias("spans"))
        .withColumns(
            {
                "kept_bytes": kept_bytes,
                "kept_text": when(text_bytes.isNotNull(), kept_text),
            }
        )
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents made up entirely of repeats, preserving all columns."""
    stripped = strip_repeated_spans(docs, length)
    first_span = get("spans", 0)
    is_fully_repeated = (first_span["end"] - first_span["start"]).eqNullSafe(
        octet_length("doc.text")
    ) & first_span.isNotNull()
    return stripped.filter(~is_fully_repeated).select(
        inline(array(col("doc").withField("text", col("kept_text"))))
    )
