"""Split texts into single-script words, and words into hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Main Unicode blocks of each script, as inclusive code point ranges. All other letters share one extra script id.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
NGRAM_ORDERS = 4
NGRAM_BITS = 18


class WordBatch(NamedTuple):
    """The words in a batch of texts. ``firsts`` holds each text's word offset; ``kinds`` indexes into ``distinct``."""

    firsts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    kinds: np.ndarray
    distinct: pa.Array


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for anything but letters and combining marks."""
    table = np.full(sys.maxunicode + 1, SCRIPT_COUNT - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(table))
        ]
    )


def split_words(texts: Sequence[str | None], script_table: np.ndarray) -> WordBatch:
    """Split each text into single-script runs with code point offsets. A text without letters yields no words."""
    texts = [text if text and any(map(str.isalpha, text)) else "" for text in texts]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    # The dotted capital I is the only letter that gets longer when lowercased, which would shift all later offsets.
    code_points = np.frombuffer(
        f"{' '.join(texts)} ".replace("İ", "i").lower().encode("utf-32-le"), np.uint32
    )
    scripts = script_table[code_points]
    boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(0)))
    is_word = scripts[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * code_points.itemsize),
        pa.py_buffer(code_points[scripts > 0]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(word_offsets))
    return WordBatch(
        word_offsets,
        relative_starts,
        lengths,
        scripts[starts],
        words.indices.to_numpy(),
        words.dictionary,
    )


def hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the word indices and hashes of all n-grams of the space-padded words."""
    data, offsets = flatten_text_bytes(words)
    code_points = data.view(np.uint32)
    lengths = np.diff(offsets) // code_points.itemsize
    word_indices = np.repeat(np.arange(len(lengths)), lengths + 2)
    padded = np.full(len(word_indices), ord(" "), np.uint64)
    padded[concat_ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
        code_points
    )
    hashes = np.zeros(len(padded) + 1, np.uint64)
    for shift in range(NGRAM_ORDERS):
        hashes = (hashes[:-1] + padded[shift:]) * HASH_MULTIPLIER
        within_word = word_indices[: len(hashes)] == word_indices[shift:]
        yield word_indices[shift:][within_word], (
            hashes[within_word] >> (64 - NGRAM_BITS)
        ).view(np.int64)
