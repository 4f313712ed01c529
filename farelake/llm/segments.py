"""Segment texts to group equal substrings together, and prune positions that the suffix sort does not need.

A window is a fixed-length substring starting at any byte. Its anchor (minimizer) is the minimum hash of the
shorter substrings inside it, so equal windows have equal anchors. A segment is a run of windows with the same
anchor. Every window belongs to exactly one segment, and only segments with the same anchor can share a
window, so each anchor's suffixes can be sorted independently.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_text_bytes,
    concat_ranges,
    mix64,
)

_WINDOWS_PER_STEP = 2**17
_LOCATION_SCHEMA = "doc_id long, origin int, start int, size int"
_HASH_SCHEMA = "anchor long, fingerprint long, checksum long"
_CHECKSUM_MULTIPLIER = 0xD1342543DE82EF95


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_runs(
    hashes: np.ndarray, anchors: np.ndarray, forced_splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal anchors, also splitting at ``forced_splits``.

    A run that extends past the substring that produced its anchor is periodic and may contain duplicate windows. It
    is split there so that its anchor is not pruned as unique, and the remainder is split into bounded-length parts.
    """
    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[
        forced_splits[(forced_splits >= 0) & (forced_splits < len(anchors))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    periodic_splits = (
        np.flatnonzero((hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:])
        + 1
    )
    if len(periodic_splits):
        starts = np.union1d(
            starts,
            periodic_splits[
                np.diff(np.searchsorted(starts, periodic_splits), prepend=0) > 0
            ],
        )
        max_run_length = len(hashes) - len(anchors) + 1
        part_counts = -(-np.diff(starts, append=len(anchors)) // max_run_length)
        starts = np.repeat(starts, part_counts) + max_run_length * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
    return starts, np.diff(starts, append=len(anchors))


def _rolling_hash_powers(multiplier: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's prefix-sum weight, and the inverse power that shifts a hash from there to position 0."""
    powers = np.cumprod(np.full(count, multiplier, np.uint64))
    return (
        powers,
        np.cumprod(np.full(count, pow(multiplier, -1, 2**64), np.uint64)) * multiplier,
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's anchor, fingerprint, checksum and location, using polynomial hashes from prefix sums.

    The fingerprint of a single-window segment may be identical to its anchor. The checksum is independent of both
    because it uses its own multiplier and a scrambled code for each byte.
    """
    powers, inverses = _rolling_hash_powers(HASH_MULTIPLIER, _WINDOWS_PER_STEP + length)
    checksum_powers, checksum_inverses = _rolling_hash_powers(
        _CHECKSUM_MULTIPLIER, len(powers)
    )
    byte_codes = mix64(np.arange(1, 257, dtype=np.uint64))
    for batch in batches:
        data, offsets = flatten_text_bytes(batch["bytes"])
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["start"].to_numpy()
        text_boundaries = np.append(offsets, offsets - length + 1)
        for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1]
            hash_prefix = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(powers[: len(chunk)] * chunk, out=hash_prefix[1:])
            checksum_prefix = np.zeros_like(hash_prefix)
            np.cumsum(
                checksum_powers[: len(chunk)] * byte_codes.take(chunk),
                out=checksum_prefix[1:],
            )
            hashes = (
                hash_prefix[anchor_bytes:] - hash_prefix[:-anchor_bytes]
            ) * inverses[: len(hash_prefix) - anchor_bytes]
            anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
            starts, window_counts = _find_anchor_runs(
                hashes, anchors, text_boundaries - chunk_start
            )
            rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            within_text = chunk_start + starts + length <= offsets[rows + 1]
            starts = starts[within_text]
            sizes = window_counts[within_text] + length - 1
            rows = rows[within_text]
            yield pa.record_batch(
                {
                    "anchor": anchors[starts].view(np.int64),
                    "fingerprint": (
                        (hash_prefix[starts + sizes] - hash_prefix[starts])
                        * inverses[starts]
                    ).view(np.int64),
                    "checksum": (
                        (checksum_prefix[starts + sizes] - checksum_prefix[starts])
                        * checksum_inverses[starts]
                    ).view(np.int64),
                    "doc_id": doc_ids[rows],
                    "origin": origins[rows],
                    "start": (
                        origins[rows] + chunk_start + starts - offsets[rows]
                    ).astype(np.int32),
                    "size": sizes.astype(np.int32),
                }
            )


def _filter_shared_anchors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted segments to those that share an anchor. Duplicates of an earlier segment get a null anchor."""
    for batch in filter(len, batches):
        anchors, *dedup_keys = (
            batch[name].to_numpy()
            for name in ("anchor", "fingerprint", "checksum", "size")
        )
        same_anchor = anchors[1:] == anchors[:-1]
        is_duplicate = np.append(
            False,
            same_anchor & np.all([key[1:] == key[:-1] for key in dedup_keys], axis=0),
        )
        group_ids = np.append(0, np.cumsum(~same_anchor))
        is_shared = np.bincount(group_ids[~is_duplicate]) > 1
        # The first and last anchor groups may continue in an adjacent batch.
        is_shared[[0, -1]] = True
        locations = batch.drop_columns(["fingerprint", "checksum"])
        masked = locations.set_column(0, "anchor", pa.array(anchors, mask=is_duplicate))
        yield masked.filter(pa.array(is_duplicate | is_shared[group_ids]))


def find_shared_segments(
    chunks: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments of ``chunks`` that may contain a duplicated window of ``length`` bytes.

    A chunk holds the ``bytes`` of a ``doc_id`` from offset ``start``. A segment has an ``anchor``, ``doc_id``,
    ``start`` and ``size``, plus its chunk's start as ``origin``. Segments with a unique anchor are dropped.
    When segments match on anchor, size and two independent 64-bit hashes, only the earliest needs sorting; the
    others are duplicates and get a null anchor. Range partitioning avoids skew even for the most frequent anchor.
    """
    sort_keys = ["anchor", "fingerprint", "checksum", "doc_id", "start"]
    return (
        chunks.select("doc_id", "start", "bytes")
        .mapInArrow(
            partial(_split_into_segments, length=length, anchor_bytes=anchor_bytes),
            f"{_HASH_SCHEMA}, {_LOCATION_SCHEMA}",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_filter_shared_anchors, f"anchor long, {_LOCATION_SCHEMA}")
    )
