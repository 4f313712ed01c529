"""Tokenize texts inside Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

import os
import string
import zlib
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farelake.llm.arrays import flatten_text_bytes, to_list_array, lengths_to_offsets

SLICE_BYTES = 4 * 2**20

_MAX_CACHED_WORDS = 450_000
_MAX_CACHED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256

# Appended to each word to mark where its token ids end when many words are encoded in one call.
_WORD_SEPARATOR = " 0"
_BATCHABLE_WORD_PATTERN = "^ [A-Za-z][^0]*$"


def _build_byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_LETTER_MASK = _build_byte_mask(string.ascii_letters)
_PUNCTUATION_MASK = _build_byte_mask(".,;:!?")
_WORD_TERMINATOR_MASK = _build_byte_mask(" \n.,;:!?#$%&*")


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def ids_checksum(token_ids: np.ndarray) -> int:
    """Return the CRC-32 of the token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(token_ids, "<u4"))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a word starts or ends. A leading space counts as part of the word."""
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data.take(candidates - 1)
    byte = data.take(candidates)
    next_byte = data.take(candidates + 1)
    next_is_letter = _LETTER_MASK.take(next_byte)
    boundaries = candidates[
        (_LETTER_MASK.take(prev_byte) & _WORD_TERMINATOR_MASK.take(byte))
        | ((byte == ord(" ")) & next_is_letter)
    ]
    return np.append(
        boundaries,
        candidates[
            _PUNCTUATION_MASK.take(prev_byte) & (byte == ord("\n")) & next_is_letter
        ]
        + 1,
    )


class _CachingTokenizer:
    """Per-worker tokenizer that caches the token ids of the first text parts it sees, up to a size limit."""

    def __init__(self, definition: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts, self._ids = pa.array([], pa.large_string()), self._encode_each([])

    def ids_of(self, parts: pa.Array) -> pa.ListArray:
        """Return the token ids of each part. Only cache misses are passed to the tokenizer."""
        indexed = pa.concat_arrays([self._parts, parts]).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._ids, self._encode(indexed.dictionary[len(self._parts) :])]
        )
        result = token_ids.take(indexed.indices[len(self._parts) :])
        cache_bytes = token_ids.nbytes + indexed.dictionary.nbytes
        if (
            self._by_word
            and len(token_ids) <= _MAX_CACHED_WORDS
            and cache_bytes <= _MAX_CACHED_BYTES
        ):
            self._parts, self._ids = indexed.dictionary, token_ids
        return result

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encodings)],
            pa.list_(pa.uint32()),
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode like ``_encode_each`` at half the cost, provided the separator is a token that no word contains."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        separator_ids = self._encode_each([_WORD_SEPARATOR]).values.to_numpy()
        joined = [
            _WORD_SEPARATOR.join(words[start : start + _WORDS_PER_CALL])
            + _WORD_SEPARATOR
            for start in starts
        ]
        token_ids = self._encode_each(joined).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(token_ids, separator_ids))
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(token_ids, word_ends),
        )

    def _encode(self, parts: pa.Array) -> pa.ListArray:
        is_batchable = (
            np.asarray(pc.match_substring_regex(parts, _BATCHABLE_WORD_PATTERN))
            & self._by_word
        )
        texts = parts.to_numpy(zero_copy_only=False)
        token_ids = [
            self._encode_each(texts[~is_batchable].tolist()),
            self._encode_together(texts[is_batchable].tolist()),
        ]
        return pa.concat_arrays(token_ids).take(
            is_batchable.argsort(kind="stable").argsort()
        )


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. The vocabulary is broadcast to executors.

    Set ``by_word`` if the tokenizer pre-tokenizes around every run of letters before merging, as byte-level
    and word-level BPE do. Each worker then encodes a distinct word once, which gives the same ids much faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_path: str | Path,
        end_id: int,
        by_word: bool = False,
    ):
        self.end_id, self.by_word = end_id, by_word
        # Each worker deserializes a broadcast only once, so state added to its copy is reused by its later tasks.
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": Path(vocabulary_path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        state = self._per_worker.value
        if "lexicon" not in state:
            state["lexicon"] = _CachingTokenizer(state["definition"], self.by_word)
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        encoded = state["lexicon"].ids_of(parts)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], self.end_id
        ), lengths_to_offsets(np.diff(offsets) + 1)
