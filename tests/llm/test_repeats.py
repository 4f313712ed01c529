"""Tests for repeated span detection against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import pytest

from farelake.llm.jobs import repeated_passages
from farelake.llm.repeats import (
    strip_repeated_spans,
    remove_repeats,
    find_repeated_spans,
)
from farelake.session import MAX_GROUP_ROWS
from tests.builders import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_texts,
)


def reference_removal_masks(
    texts: dict[int, str | None], length: int = 100
) -> dict[int, bytearray]:
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                masks[doc_id][start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
    return masks


def mask_to_spans(mask: bytearray) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def brute_force_spans(texts: dict[int, str | None], length: int = 100) -> list[tuple]:
    return [
        (doc_id, *span)
        for doc_id, mask in reference_removal_masks(texts, length).items()
        for span in mask_to_spans(mask)
    ]


def test_repeated_passages_match_reference_on_sample_corpus(spark, sample_dir):
    texts, expected = sample_texts(sample_dir), []
    for doc_id, mask in reference_removal_masks(texts).items():
        kept_bytes = bytes(
            byte
            for byte, removed in zip((texts[doc_id] or "").encode(), mask)
            if not removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_handles_boundary_lengths_overlaps_skew_and_edge_case_texts(spark):
    passage = random_text(1, 200)
    long_text = random_text(2, 60_000)
    boundary_texts = [
        f"<{passage[:99]}>",
        f"[{passage[200:300]}]",
        f"({passage[400:501]})",
    ]
    boundary_texts += [passage[600:650], passage[650:700]]
    periodic_texts = ["a" * 100, "b" * 101, "ab" * 400, "é😀" * 90, "\0" * 300]
    skewed_texts = [
        f"{random_text(seed, 9)} {passage[700:830]} {random_text(-seed - 1000, 9)}"
        for seed in range(10, 70)
    ]
    periodic_texts += [
        (f"{period}:{random_text(period, 40)}"[:period] * 60)[: 100 + period]
        for period in range(3, 110)
    ]
    excerpt_text = f"{long_text[130_000:132_000]}!{long_text[-150:]}"
    texts = [
        passage,
        *boundary_texts,
        *periodic_texts,
        *skewed_texts,
        long_text,
        excerpt_text,
        passage,
        *EDGE_CASE_TEXTS,
    ]
    texts = {3 * index - 40: text for index, text in enumerate(texts)}
    docs_df = documents(
        spark, [*reversed(texts.items()), (-40, passage), (None, long_text)]
    )
    with settings(spark, {**LARGE_SCALE_CONF, MAX_GROUP_ROWS: 2000}):
        assert_same_rows(find_repeated_spans(docs_df), brute_force_spans(texts))


@pytest.mark.parametrize(("length", "seed_bytes"), [(1, 1), (13, 1), (16, 4)])
def test_handles_frequent_prefix_collisions_in_binary_alphabet(
    spark, length, seed_bytes
):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 150)))
        for doc_id in range(40)
    }
    result_df = find_repeated_spans(documents(spark, texts.items()), length, seed_bytes)
    assert_same_rows(result_df, brute_force_spans(texts, length))


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    # These two strings were constructed to have the same polynomial fingerprint.
    colliding_prefixes = ["mmmmmmmmmmmmmmmmmm", "kigrspmkompmnlmkhk"]
    unpadded = [
        prefix + random_text(seed, 40)[:82]
        for seed in range(6)
        for prefix in colliding_prefixes
    ]
    padded = [
        f"{prefix[0]}{prefix}{random_text(seed, 40)[:82]}{prefix[0]}"
        for seed in range(6, 12)
        for prefix in colliding_prefixes
    ]
    texts = dict(enumerate([*unpadded, *padded, unpadded[0]]))
    with settings(spark, {MAX_GROUP_ROWS: 150}):
        assert_same_rows(
            find_repeated_spans(documents(spark, texts.items())),
            brute_force_spans(texts),
        )


def test_byte_removal_is_exact_and_text_removal_respects_utf8_boundaries(spark):
    shared = random_text(1, 30)
    docs_df = documents(
        spark,
        [(1, f"©{shared}é"), (2, f"<é{shared}è>"), (3, shared), (4, None), (5, "")],
    )
    kept_bytes = (
        strip_repeated_spans(docs_df).filter("doc.doc_id = 2").first().kept_bytes
    )
    assert kept_bytes == b"<\xc3\xa8>"
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, f"©{shared}é"), (2, "<éè>"), (4, None), (5, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
