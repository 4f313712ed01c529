"""Word shingling and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing" (2017).
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from farelake.llm.arrays import HASH_MULTIPLIER, mix64


def _split_lowercase_words(text: str | None) -> list[bytes]:
    """Lowercase the text and split on whitespace. Both steps run on bytes, so they only affect ASCII."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. A shorter text gives one shingle, or none if it has no words."""
    words = _split_lowercase_words(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Return a 64-bit hash of each distinct shingle, in ascending order."""
    words = _split_lowercase_words(text)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(mix64(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class OnePermutationHasher:
    """Computes a MinHash signature of ``bands * rows`` values and one LSH bucket per band from a set of hashes."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        num_bins = bands * rows
        self._bin_floors = np.arange(num_bins, dtype=np.uint64) * (
            (2**64 - 1) // num_bins
        )
        # For densification, each bin probes the other bins in its own fixed pseudorandom order.
        random_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ).reshape(num_bins, num_bins)
        self._asking_turn = (
            random_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)
        )
        self._bin_salts = random_keys[0].copy()

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-bin minimum of sorted ``hashes``. An empty bin copies the first non-empty bin it probes."""
        min_indices = np.searchsorted(hashes, self._bin_floors)
        is_filled = min_indices < np.append(min_indices[1:], len(hashes))
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        min_indices[empty] = min_indices[
            filled[self._asking_turn[empty][:, filled].argmin(axis=1)]
        ]
        return hashes[min_indices]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, shared by sets that match on the whole band. An empty set has none."""
        if not len(hashes):
            return np.empty(0, np.int64)
        salted = mix64(self.signature(hashes) ^ self._bin_salts)
        return salted.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
