"""An adaptive context-mixing range coder for blocks of token ids.

The model mixes three predictions of the next id. Order 0 tracks the frequency of each id so far. Orders 1 and 2
each predict a single id, the one that usually follows the previous one or two ids, with a confidence counter.
Mixing weights are learned during coding, separately for each confidence state. The model is reset for every
block, so blocks can be encoded and decoded independently and losing one does not affect the others.

A block is split into lanes that share the model but each have their own range coder. The lanes advance in
lockstep, so each step takes only a few vectorised operations.

Block layout (all integers are 32-bit little-endian):

    "CMR1" | id count | max id + 1 | CRC-32 of the ids | encoded words ... | CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from farelake.llm.arrays import lengths_to_offsets
from farelake.llm.tokens import ids_checksum

MAX_ID = 2**20 - 1

_MAGIC = b"CMR1"
_HEADER_FORMAT = "<4sIII"
_IDS_PER_LANE = 512
_MAX_LANES = 4096

# Probabilities use 30 bits: an 8-bit weight multiplied by a 22-bit prediction from one order.
_WEIGHT_BITS, _PREDICTION_BITS = 8, 22
_PROBABILITY_BITS = _WEIGHT_BITS + _PREDICTION_BITS
_SHORTCUT_BITS = 6
_ORDER2_SLOTS = 2**18
_MAX_CONFIDENCE = 7
_NUM_STATES = 2 * (_MAX_CONFIDENCE + 1) ** 2
_STEPS_PER_REFRESH = 64


class CorruptBlockError(ValueError):
    """Raised when the input is not a valid block or fails checksum validation."""


class _ContextPredictor:
    """Tracks a predicted id and a confidence counter (``trust``) for each context.

    The counter increases on a hit and decreases on a miss, and the id is replaced when the counter is 0.
    Orders 1 and 2 share one table and correspond to the two rows of each per-lane array.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._table = np.zeros(_ORDER2_SLOTS + alphabet_size, np.int32)
        self._contexts = np.repeat([[_ORDER2_SLOTS], [0]], num_lanes, axis=1)

    def predict(self) -> None:
        self._entries = self._table.take(self._contexts)
        self.ids, self.trust = self._entries >> 3, self._entries & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        # Each entry packs an id with its confidence counter in the lowest three bits.
        entries = (
            self._entries
            - self.trust
            + np.minimum(self.trust + 2 * hits - 1, _MAX_CONFIDENCE)
        )
        entries += ((ids << 3 | 1) - entries) * (self.trust == 0)
        self._table[self._contexts.ravel()] = entries.ravel()
        self._contexts[1] = (self._contexts[0] * 40503 + ids) & (_ORDER2_SLOTS - 1)
        self._contexts[0] = ids + _ORDER2_SLOTS


class _ContextMixer:
    """Models each lane's next id as a mixture distribution, using integer arithmetic for cross-platform determinism."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._favourites = _ContextPredictor(alphabet_size, num_lanes)
        # Per-state counts of three outcomes: both predictions missed, only order 1 hit, order 2 hit.
        self._credits = np.tile([8, 1, 1], (_NUM_STATES, 1))
        self._steps = 0
        self._new_ids = []
        self._new_credits = []
        self._refresh()

    def _refresh(self) -> None:
        """Recompute the order-0 distribution and mixing weights, giving every id a non-zero probability."""
        smoothed = 32 * self._counts + 1
        self._widths = (
            1 + smoothed * (2**_PREDICTION_BITS - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts, self._shortcuts = (
            lengths_to_offsets(self._widths).astype(np.int32),
            None,
        )
        weights = (
            self._credits.T * (2**_WEIGHT_BITS - 1) // self._credits.sum(axis=1)
        ).astype(np.int32)
        self._weights = np.vstack(
            [2**_WEIGHT_BITS - weights[1] - weights[2], weights[1:] << _PREDICTION_BITS]
        )

    def predict(self) -> None:
        """Compute the next step's distributions: weighted order-0 probabilities plus a bonus for each predicted id."""
        predictor = self._favourites
        predictor.predict()
        self._states = (
            predictor.trust[0] << 4
            | predictor.trust[1] << 1
            | (predictor.ids[0] == predictor.ids[1])
        )
        weights = self._weights.take(self._states, axis=1)
        self._weight, self._bonuses = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets`` by subtracting the bonuses and searching the order-0 CDF."""
        predicted_ids = self._favourites.ids
        bonus_starts = self._weight * self._starts.take(predicted_ids)
        bonus_starts[0] += self._bonuses[1] * (predicted_ids[1] < predicted_ids[0])
        bonus_starts[1] += self._bonuses[0] * (predicted_ids[0] <= predicted_ids[1])
        bonus_offsets = np.minimum(
            np.maximum(targets, bonus_starts) - bonus_starts, self._bonuses
        )
        targets = (
            (targets - bonus_offsets[0] - bonus_offsets[1]) / self._weight
        ).astype(np.int32)
        if self._shortcuts is None:
            self._shortcuts = np.repeat(
                np.arange(len(self._widths)),
                np.diff(-(-self._starts >> _SHORTCUT_BITS)),
            )
        ids = self._shortcuts.take(targets >> _SHORTCUT_BITS)
        (lookup_misses,) = (self._starts[1:].take(ids) <= targets).nonzero()
        ids[lookup_misses] = (
            self._starts.searchsorted(targets.take(lookup_misses), "right") - 1
        )
        return ids

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return their interval starts and widths from before the update."""
        hits = (self._favourites.ids == ids).astype(np.int32)
        bonus_offsets = self._bonuses * (self._favourites.ids < ids)
        hit_bonuses = self._bonuses * hits
        starts = (
            self._weight * self._starts.take(ids) + bonus_offsets[0] + bonus_offsets[1]
        )
        widths = self._weight * self._widths.take(ids) + hit_bonuses[0] + hit_bonuses[1]
        self._favourites.learn(ids, hits)
        self._new_ids.append(ids)
        self._new_credits.append(3 * self._states + (hits[0] | hits[1]) + hits[1])
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._credits += np.bincount(
                np.concatenate(self._new_credits), minlength=3 * _NUM_STATES
            ).reshape(-1, 3)
            self._new_ids, self._new_credits = [], []
            self._refresh()
        return starts.astype(np.uint64), widths.astype(np.uint64)


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``num_ids`` token ids."""
    num_lanes = min(num_ids // _IDS_PER_LANE + 1, _MAX_LANES)
    return num_lanes, -(-num_ids // num_lanes)


def _interleave(words: list[np.ndarray], lane_indices: list[np.ndarray]) -> np.ndarray:
    """Propagate carries within each lane and interleave the words in the order the decoder reads them.

    The decoder reads for the same lanes at the same steps as the encoder writes, but is two words ahead.
    """
    words_by_lane = np.concatenate(words)[
        np.concatenate(lane_indices).astype(np.uint16).argsort(kind="stable")
    ]
    while len(carry_indices := np.flatnonzero(words_by_lane >> 32)):
        words_by_lane[carry_indices] -= 2**32
        words_by_lane[carry_indices - 1] += 1
    stream = np.empty(len(words_by_lane), "<u4")
    stream[
        np.concatenate(lane_indices[-2:] + lane_indices[:-2])
        .astype(np.uint16)
        .argsort(kind="stable")
    ] = words_by_lane
    return stream


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids between 0 and ``MAX_ID`` into a self-contained block."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or alphabet_size - 1 > MAX_ID:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}")
    num_lanes, num_steps = _block_shape(len(ids))
    grid = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )
    mixer = _ContextMixer(alphabet_size, num_lanes)
    words = []
    lane_indices = []
    low, span, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, 2**64 - 1, np.uint64),
        np.zeros(num_lanes, bool),
    )

    def shift_out(lanes: np.ndarray) -> None:
        words.append(low[lanes] >> 32 | carry[lanes].astype(np.uint64) << 32)
        lane_indices.append(lanes)
        low[lanes] <<= 32
        span[lanes] <<= 32
        carry[lanes] = False

    for row in grid:
        mixer.predict()
        starts, widths = mixer.advance(row)
        span >>= _PROBABILITY_BITS
        starts *= span
        low += starts
        carry |= low < starts
        span *= widths
        shift_out(np.flatnonzero(span < 2**32))
    for _ in range(2):
        shift_out(np.arange(num_lanes))
    block = (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), alphabet_size, ids_checksum(ids))
        + _interleave(words, lane_indices).tobytes()
    )
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the bytes or decoded ids fail their checksum."""
    body = block[:-4]
    if not body.startswith(_MAGIC) or block[-4:] != struct.pack("<I", zlib.crc32(body)):
        raise CorruptBlockError("A block of token ids does not match its checksum")
    _, num_ids, alphabet_size, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    stream = np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER_FORMAT)).astype(
        np.uint64
    )
    num_lanes, num_steps = _block_shape(num_ids)
    mixer = _ContextMixer(alphabet_size, num_lanes)
    grid = np.empty((num_steps, num_lanes), np.int32)
    read_pos = 2 * num_lanes
    code = stream[:num_lanes] << 32 | stream[num_lanes:read_pos]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    for row in grid:
        mixer.predict()
        span >>= _PROBABILITY_BITS
        row[:] = mixer.find((code // span).astype(np.int32))
        starts, widths = mixer.advance(row)
        code -= starts * span
        span *= widths
        refill_lanes = np.flatnonzero(span < 2**32)
        code[refill_lanes] = (
            code[refill_lanes] << 32 | stream[read_pos : read_pos + len(refill_lanes)]
        )
        span[refill_lanes] <<= 32
        read_pos += len(refill_lanes)
    ids = grid.T.ravel()[:num_ids].view(np.uint32)
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError(
            "A block of token ids decodes to other ids than were written"
        )
    return ids
