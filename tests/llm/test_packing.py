"""Tests that sequence packing preserves every token ID, leaves no gaps and wastes little capacity."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.jobs import packed_sequences, build_training_encoder
from farelake.llm.packing import (
    assemble_sequences,
    find_best_bin_fill,
    pack_minimum_slack_bins,
    pack_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, sample_texts
from tests.llm.test_tokens import checksum, reference_token_ids

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids("byte_bpe_50k.json", [text for _, text in rows], 2)
    ):
        boundaries = [0, *sorted(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece_index, start, end - start, checksum(ids[start:end]))
            )
    return pieces


def count_excess_sequences(pieces: list, capacity: int) -> int:
    """Validate each sequence's layout and return the number of sequences above the theoretical minimum."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences) - math.ceil(sum(piece.length for piece in pieces) / capacity)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 90))
def test_best_bin_fill_matches_brute_force_subset_sum(sizes, free_space):
    selected = find_best_bin_fill(Counter(sizes), sorted(set(sizes)), free_space)
    subset_sums = (
        sum(subset)
        for count in range(len(sizes) + 1)
        for subset in combinations(sizes, count)
    )
    assert Counter(selected) <= Counter(sizes)
    assert sum(selected) == max(total for total in subset_sums if total <= free_space)


def test_bin_packing_preserves_items_and_beats_first_fit_decreasing():
    assert list(pack_minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)) == [
        [5, 2, 3],
        [4, 3, 3],
    ]
    sizes = random.Random(1).choices(range(1, 101), k=5000)
    assert sorted(
        size for bin_items in pack_minimum_slack_bins(sizes, 100) for size in bin_items
    ) == sorted(sizes)


def test_packing_matches_reference_on_sample_corpus(spark, sample_dir):
    pieces_df = packed_sequences(spark, sample_dir)
    assert_same_rows(
        pieces_df.select(PIECE_COLUMNS),
        reference_pieces(list(sample_texts(sample_dir).items()), 1024),
    )
    assert count_excess_sequences(pieces_df.collect(), 1024) <= 3


def test_packs_edge_case_and_duplicate_rows_across_pools(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 20_000), " a" * 63, " a" * 64, " a" * 127]
    texts += [random_text(seed, seed % 30) for seed in range(200)]
    rows = [
        *enumerate(texts),
        *[(3, texts[3])] * 50,
        (3, "other text"),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        documents(spark, rows), build_training_encoder(spark), 64, pool_pieces=400
    )
    assert_same_rows(packed_df.select(PIECE_COLUMNS), reference_pieces(rows, 64))
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_excess_sequences(pieces, 64) < 0.03 * len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            checksum(sequence.ids[piece.offset : piece.offset + piece.length])
            == piece.ids_crc32
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), build_training_encoder(spark), 64
    ).isEmpty()
