"""Tests that token IDs match the reference tokenizer and round-trip through the range coder and token files."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from farelake.llm.jobs import build_archive_encoder, token_archive
from farelake.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, sample_texts


def reference_token_ids(vocabulary: str, texts, eos_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def expected_archive_rows(texts: dict[int, str | None]) -> list[tuple]:
    doc_ids = sorted(texts)
    encoded = reference_token_ids("word_bpe_49k.json", map(texts.get, doc_ids), 1)
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), checksum(ids), ids)
        for doc_id, offset, ids in zip(doc_ids, offsets, encoded)
    ]


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary, by_word):
    rng = random.Random(1)
    fragments = [*"   \n\n\t\u00a0\u0301'a70éΣ😀!.#", "'s", "Zoo", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)),
    ]
    encoder = TextEncoder(spark, resolve_vocabulary_path(vocabulary), 2, by_word)
    for batch in (texts, texts[:2], texts[100:200]):
        ids, offsets = encoder.encode(
            pa.array(["skipped", *batch], pa.string()).slice(1)
        )
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(vocabulary, batch, 2)


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=60),
    st.integers(1, 40),
)
def test_arbitrary_token_ids_round_trip(pattern, repetitions):
    ids = np.array(pattern * repetitions, np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_large_random_block_round_trips():
    ids = (
        np.random.default_rng(1).integers(MAX_ID + 1, size=1_200_001).astype(np.uint32)
    )
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compression_approaches_entropy_for_each_context_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(64, size=(64,) * order)
    ids = [0, 0]
    for noise_id, is_noise in zip(
        rng.integers(64, size=200_000).tolist(), (rng.random(200_000) < 0.1).tolist()
    ):
        ids.append(
            noise_id if is_noise else int(transitions[tuple(ids[len(ids) - order :])])
        )
    entropy = -0.9 * np.log2(0.9) - 0.1 * np.log2(0.1 / 64)
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < entropy + 0.5


def test_decode_detects_bit_flips_and_truncation():
    block = encode_block(np.arange(40))
    for offset in range(len(block)):
        # Deliberately corrupt the block in two ways: flip one bit, or truncate it.
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("token", [-1, MAX_ID + 1])
def test_encode_rejects_out_of_range_token_ids(token):
    with pytest.raises(ValueError, match="between"):
        encode_block(np.array([token]))


def test_token_archive_round_trips_sample_corpus(spark, sample_dir):
    assert_same_rows(
        token_archive(spark, sample_dir),
        [row[:4] for row in expected_archive_rows(sample_texts(sample_dir))],
    )


def test_multi_block_files_round_trip_edge_cases_and_detect_corruption(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 40_000),
        *(random_text(seed, seed) for seed in range(30)),
    ]
    texts = {(index * 7919) % 101 - 50: text for index, text in enumerate(texts)}
    docs_df = documents(spark, [*texts.items(), (-50, None), (None, "no id")])
    write_token_files(
        docs_df, build_archive_encoder(spark), f"{tmp_path}/ids", block_tokens=150
    )
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/ids"), expected_archive_rows(texts)
    )
    # Deliberately corrupt every block by dropping its first byte.
    corrupted_df = spark.read.parquet(f"{tmp_path}/ids").withColumn(
        "block", expr("substr(block, 2)")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), build_archive_encoder(spark), f"{tmp_path}/ids"
    )
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()
