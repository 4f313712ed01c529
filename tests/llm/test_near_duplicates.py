"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from farelake.llm import near_duplicates
from farelake.llm.jobs import near_duplicates as near_duplicates_job
from farelake.llm.minhash import OnePermutationHasher, shingle_hashes
from farelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    random_text,
    sample_texts,
)


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if labels[left] != labels[right] and 100 * len(
            shingles[left] & shingles[right]
        ) >= 75 * len(shingles[left] | shingles[right]):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_groups_match_brute_force_and_reference_sql_on_sample_corpus(spark, sample_dir):
    actual = near_duplicates_job(spark, sample_dir)
    assert_same_rows(actual, brute_force_duplicate_groups(sample_texts(sample_dir)))
    assert_matches_reference_sql(actual, near_duplicates_job, sample_dir)


def test_groups_match_brute_force_on_chains_borderline_pairs_and_edge_cases(spark):
    words = random_text(1, 300).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 196, 14)]
    borderline = [
        apply_random_edits(random_text(2, 200), 2 + seed % 6, seed)
        for seed in range(40)
    ]
    at_threshold = [
        random_text(3, 79),
        random_text(3, 104),
        random_text(4, 78),
        random_text(4, 104),
    ]
    short_texts = [
        "Two Words",
        "two\twords",
        "two words more",
        "ÉTÉ",
        "été",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    long_texts = [
        random_text(5, 60_000),
        apply_random_edits(random_text(5, 60_000), 500, 1),
        random_text(5, 30_000),
    ]
    texts = [
        *chain,
        *borderline,
        *at_threshold,
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(random.Random(6).sample(range(-500, 500), len(texts)), texts))
    with settings(spark, LARGE_SCALE_CONF):
        actual = find_near_duplicate_groups(
            documents(
                spark, [*texts.items(), *list(texts.items())[:3], (None, chain[0])]
            )
        )
        assert_same_rows(actual, brute_force_duplicate_groups(texts))


def test_bucket_clustering_finds_all_duplicates_when_hub_matches_no_member(spark):
    rng = random.Random(1)
    words = random_text(1, 70).split()
    variants = [
        [word if rng.random() > 0.03 else "the" for word in words[rng.randrange(15) :]]
        for _ in range(150)
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, variants),
                random_text(2, 79),
                random_text(2, 104),
                random_text(3, 20),
            ]
        )
    )
    docs = documents(spark, texts.items()).select("doc_id", "text")
    actual = near_duplicates._cluster_bucket_members(
        docs.selectExpr("0L AS bucket", "doc_id", "1L AS size"),
        docs,
        SimilarityConfig(),
    )
    assert_same_rows(
        actual,
        [
            (doc_id, group_id)
            for doc_id, _, group_id, is_canonical in brute_force_duplicate_groups(texts)
            if not is_canonical
        ],
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = {
        doc_id: f"{random_text(0, 100)} {random_text(doc_id, 5 + doc_id % 60)}"
        for doc_id in range(1, 501)
    }
    comparison_count = spark.sparkContext.accumulator(0)
    original_confirm = near_duplicates._confirm

    def count_and_confirm(batches, rule):
        for batch in batches:
            comparison_count.add(batch.num_rows)
            yield from original_confirm([batch], rule)

    monkeypatch.setattr(near_duplicates, "_confirm", count_and_confirm)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts.items())),
        brute_force_duplicate_groups(texts),
    )
    assert comparison_count.value < 10 * len(texts)


@pytest.mark.parametrize("words", [12, 100, 3000])
def test_minhash_estimates_jaccard_similarity_even_with_sparse_bins(words):
    hasher = OnePermutationHasher(48, 5)
    estimated_jaccard = []
    exact_jaccard = []
    for seed in range(60):
        subset = shingle_hashes(random_text(seed, words), 5)
        superset = shingle_hashes(random_text(seed, words * 3 // 2), 5)
        estimated_jaccard.append(
            np.mean(hasher.signature(subset) == hasher.signature(superset))
        )
        exact_jaccard.append(len(subset) / len(superset))
    assert np.mean(estimated_jaccard) == pytest.approx(np.mean(exact_jaccard), abs=0.02)


def test_drop_near_duplicates_keeps_smallest_id_per_group_and_all_columns(spark):
    docs = documents(
        spark,
        [
            (2, random_text(1, 50)),
            (1, random_text(1, 52)),
            (3, None),
            (4, None),
            (4, None),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id != 2").distinct())


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
