"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset-based subset-sum search over the available lengths
then selects the pieces that best fill the remaining capacity, and those pieces are removed from the pool.
See Gupta and Ho (1999), and Fleszar and Hindi, "New Heuristics for One-Dimensional Bin-Packing" (2002).

Pieces are hash-partitioned into pools of bounded size, which are packed in parallel. Packing uses only the piece
lengths; the token ids are stored in a table and joined back afterwards.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.arrays import to_list_array, concat_ranges, slice_text_batches
from farelake.llm.frames import arrow_batches_of, store
from farelake.llm.tokens import SLICE_BYTES, TextEncoder, ids_checksum
from farelake.operators.joins import broadcast_if_small

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_PLACEMENT_SCHEMA = "piece_key long, sequence_id long, offset long"
_PLACEMENT_ROW_BYTES = 24
_TOLERANCES = (1, 2, 3, 5, 8, 13, 21)
_SEQUENCES_PER_POOL = 2**32


def find_best_bin_fill(
    length_counts: Mapping[int, int],
    lengths: Sequence[int],
    free_space: int,
    tolerance: int = 0,
) -> list[int]:
    """Return the combination of lengths with the largest sum that does not exceed ``free_space``.

    ``length_counts`` limits how often each length can be used, and ``lengths`` lists the available lengths in
    ascending order. Longer pieces are tried first to save shorter ones for later bins. The search stops at the
    first fit with at most ``tolerance`` slack.
    """
    reachable_sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(min(length_counts[length], free_space // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums.bit_length() > free_space - tolerance:
            break
    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(steps):
        if not (previous_sums >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def _fill_bins(
    sizes: Iterable[int], capacity: int, tolerance: int
) -> Iterator[list[int]]:
    """Yield bins until all ``sizes`` are packed, reusing each packing pattern while enough pieces remain."""
    length_counts = Counter(sizes)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *find_best_bin_fill(length_counts, lengths, capacity - longest, tolerance),
        ]
        length_counts[longest] += 1
        pattern_counts = Counter(pattern)
        num_bins = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= count * num_bins
            if not length_counts[length]:
                lengths.remove(length)
        yield from [pattern] * num_bins


def pack_minimum_slack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``sizes``, each between 1 and ``capacity``, into as few bins as the heuristic can find.

    Filling early bins completely can exhaust the short pieces that later bins need. If the bin count exceeds the
    lower bound implied by the total size, retry with increasing slack and return the result with the fewest bins.
    """
    best_bins = list(_fill_bins(sizes, capacity, 0))
    for tolerance in _TOLERANCES:
        if len(best_bins) > math.ceil(sum(sizes) / capacity):
            best_bins = min(
                best_bins, list(_fill_bins(sizes, capacity, tolerance)), key=len
            )
    return best_bins


def _encode_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        boundaries = np.append(
            0, offsets[row_idx + 1] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": boundaries[:-1] - offsets[row_idx],
                "length": np.diff(boundaries),
                "ids_crc32": [
                    ids_checksum(piece) for piece in np.split(ids, boundaries[1:-1])
                ],
                "ids": to_list_array(boundaries, ids.view(np.int32)),
            }
        )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(
        [(name, "descending") for name in ("doc_id", "piece", "piece_key")]
    )
    lengths = pool["length"].to_pylist()
    keys_by_length = defaultdict(list)
    for key, length in zip(pool["piece_key"].to_pylist(), lengths):
        keys_by_length[length].append(key)
    placements = {"piece_key": [], "sequence_id": [], "offset": []}
    first_sequence_id = pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
    for sequence_id, piece_lengths in enumerate(
        pack_minimum_slack_bins(lengths, capacity), start=first_sequence_id
    ):
        placements["piece_key"] += [
            keys_by_length[length].pop() for length in piece_lengths
        ]
        placements["sequence_id"] += [sequence_id] * len(piece_lengths)
        placements["offset"] += accumulate(piece_lengths[:-1], initial=0)
    return pa.table(placements)


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int, pool_pieces: int = 50_000
) -> DataFrame:
    """Encode each ``text``, split it into pieces, and assign each piece a ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` tokens are split: the first piece holds the remainder and the rest are
    full. Each piece has a ``doc_id``, an index (``piece``), its ``start`` in the document, ``length``, ``ids_crc32``
    and ``ids``. A null or empty text encodes to just the end token. All rows are packed, including duplicates and
    rows with a null id, because data mixes repeat documents intentionally. Other columns are ignored, and empty
    input produces empty output.
    """
    split_fn = partial(_encode_and_split, encoder=encoder, capacity=capacity)
    pieces = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_fn, _PIECE_SCHEMA
    )
    with arrow_batches_of(docs.sparkSession, SLICE_BYTES):
        # Materialise the non-deterministic key so that a task retry cannot assign it to a different piece.
        pieces = store(
            pieces.withColumn("piece_key", monotonically_increasing_id()), "pieces"
        )
    num_pieces = pieces.count()
    pool_id = pmod(xxhash64("piece_key"), lit(math.ceil(num_pieces / pool_pieces) or 1))
    pools = pieces.select(
        pool_id.alias("pool"), "piece_key", "doc_id", "piece", "length"
    ).groupBy("pool")
    placements = store(
        pools.applyInArrow(
            lambda table: _pack_pool(table, capacity), _PLACEMENT_SCHEMA
        ),
        "places",
    )
    packed = pieces.join(
        broadcast_if_small(placements, num_pieces * _PLACEMENT_ROW_BYTES), "piece_key"
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "held"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(held.ids) AS ids",
            "held.doc_id AS doc_ids",
            "held.offset AS offsets",
        )
    )
