"""Tests for language identification: held-out accuracy, spans, scripts, and Viterbi against brute force."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from farelake.llm.jobs import document_languages
from farelake.llm.language import (
    find_best_spans,
    identify_languages,
    train_language_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, sample_rows

# Syllables of the synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "na", "mu"],
    "st": ["str", "en", "ü", "ch", "na"],
    "cy": ["да", "но", "ст", "ри"],
    "ha": ["山", "水", "人"],
}


def make_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, make_language_text(lang, 200, seed), None, lang)
        for lang in SYLLABLES
        for seed in range(1, 4)
    ]
    invalid_examples = [
        (7, None, None, "ka"),
        (8, "unlabelled", None, None),
        (9, "12 !", None, "digits"),
    ]
    return train_language_model(documents(spark, [*examples, *invalid_examples]))


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    langs = {row["doc_id"]: row["lang"] for row in sample_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, make_language_text("ka", 20, doc_id)) for doc_id in range(40)]
    )
    lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "secret").otherwise("ka")
    docs.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"ka"}


def test_spans_split_on_foreign_passage_but_not_isolated_word(spark, model):
    parts = [
        f"İ {make_language_text('ka', 30)} stren {make_language_text('ka', 30, 9)}",
        make_language_text("st", 25).upper(),
        make_language_text("cy", 1),
    ]
    text = "😀, ".join(parts)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == list(
        zip(parts, ["ka", "st", "cy"])
    )
    assert row.lang_pred == "ka" and 0.6 < row.score < 0.8


def test_long_text_is_not_truncated(spark, model):
    text = f"{make_language_text('st', 20_000)} {make_language_text('ka', 30_000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "ka"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀 \u0301"),
        (4, "火"),
        (4, "火"),
        (None, "ж"),
    ]
    actual = identify_languages(documents(spark, rows), model).select(
        "doc_id", "lang_pred", "score"
    )
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "ha", 1.0),
        (4, "ha", 1.0),
        (None, "cy", 1.0),
    ]
    assert_same_rows(actual, expected)
    assert model.languages == sorted(SYLLABLES)
    assert (
        identify_languages(documents(spark, [(1, "γειά")]), model).first().lang_pred
        in SYLLABLES
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "words")]), untrained)
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 4.0])
def test_viterbi_matches_brute_force_optimum(penalty):
    rng = np.random.default_rng(5)
    offsets = np.append(0, np.cumsum(rng.integers(7, size=30)))
    scores = -rng.integers(6, size=(offsets[-1], 3)).astype(np.float32)
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf

    def score_path(offset: int, labels: tuple) -> float:
        return scores[
            offset + np.arange(len(labels)), list(labels)
        ].sum() - penalty * np.count_nonzero(np.diff(labels))

    for offset, end, spans in zip(
        offsets, offsets[1:], find_best_spans(scores, offsets, penalty)
    ):
        labels = tuple(
            label for start, stop, label in spans for _ in range(start, stop)
        )
        assert len(labels) == end - offset
        assert score_path(offset, labels) == max(
            score_path(offset, path) for path in product(range(3), repeat=len(labels))
        )
