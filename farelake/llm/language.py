"""Language identification with support for mixed-language texts.

A word's script restricts the candidates to languages observed in that script, which are scored by a character
n-gram naive Bayes model. Viterbi decoding then labels every word, with a penalty per language switch, so that
an isolated word inherits the language of its neighbours while a longer passage keeps its own.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.arrays import lengths_to_offsets, slice_text_batches
from farelake.llm.scripts import (
    NGRAM_BITS,
    NGRAM_ORDERS,
    SCRIPT_COUNT,
    WordBatch,
    hash_ngrams,
    build_script_table,
    split_words,
)

UNDETERMINED = "und"

_SLICE_BYTES = 2 * 2**20
_NUM_HASH_BUCKETS = 2**NGRAM_BITS
# Probability mass spread uniformly over the hash buckets, so that unseen n-grams have non-zero probability.
_SMOOTHING = 0.01
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class LanguageModel(NamedTuple):
    """Language labels, per-language log probabilities of hashed n-grams, and candidate languages per script."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray


def _count_features(
    batches: Iterable[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-gram hash buckets first, followed by letters per script."""
    counts = defaultdict(lambda: np.zeros(_NUM_HASH_BUCKETS + SCRIPT_COUNT))
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            words = split_words(texts, scripts)
            word_counts = np.bincount(words.kinds)
            for word_ids, hashes in hash_ngrams(words.distinct):
                counts[lang][:_NUM_HASH_BUCKETS] += np.bincount(
                    hashes, word_counts[word_ids], _NUM_HASH_BUCKETS
                )
            counts[lang][_NUM_HASH_BUCKETS:] += np.bincount(
                words.scripts, words.lengths, SCRIPT_COUNT
            )
    for lang, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        totals = feature_counts[feature_ids].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": totals,
            }
        )


def train_language_model(
    examples: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and a letter in ``text``. The model uses 1 MB per language.

    A language is a candidate for each script that makes up at least ``min_script_share`` of its letters.
    Scripts with no candidates fall back to all languages.
    """
    scripts = build_script_table()
    feature_counts = (
        examples.select("text", "lang")
        .dropna()
        .mapInArrow(
            partial(_count_features, scripts=scripts),
            "lang string, feature long, n long",
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, lang_ids = np.unique(
        feature_counts["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _NUM_HASH_BUCKETS + SCRIPT_COUNT))
    counts[lang_ids, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()
    ngram_shares, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NUM_HASH_BUCKETS])
    )
    candidates = script_shares.T >= min_script_share
    candidates[~candidates.any(axis=1)] = True
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_shares + _SMOOTHING / _NUM_HASH_BUCKETS
    ).astype(np.float32)
    return LanguageModel(languages.tolist(), log_probabilities, candidates, scripts)


def _score_words(words: WordBatch, model: LanguageModel) -> np.ndarray:
    """Return each word's log likelihood per language, averaged over n-gram orders. Non-candidates get -inf."""
    scores = np.zeros((len(model.languages), len(words.distinct)))
    for word_ids, hashes in hash_ngrams(words.distinct):
        for lang_scores, log_probabilities in zip(scores, model.log_probabilities):
            lang_scores += np.bincount(
                word_ids, log_probabilities[hashes], len(lang_scores)
            )
    scripts = np.zeros(len(words.distinct), np.uint8)
    scripts[words.kinds] = words.scripts
    return np.where(model.candidates[scripts], scores.T / NGRAM_ORDERS, -np.inf).astype(
        np.float32
    )[words.kinds]


def find_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's Viterbi path as spans, maximising the total score minus ``penalty`` per label switch.

    ``scores`` has a row per word and a column per label, and ``offsets`` holds the text boundaries. Spans are
    ``(start, end, label)`` row ranges with an exclusive end. Each step is vectorised across all texts.
    """
    lengths = np.diff(offsets)
    starts_by_length = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    step_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, count in enumerate(active_counts.tolist()):
        rows = starts_by_length[:count] + step
        step_scores = np.maximum(step_scores[:count], -penalty) + scores.take(
            rows, axis=0
        )
        step_scores -= step_scores.max(axis=1, keepdims=True)
        path_scores[rows] = step_scores
    switch_points = [
        np.append(-1, np.flatnonzero(column < -penalty)) for column in path_scores.T
    ]
    for text_start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        spans = []
        while end > text_start:
            label = int(path_scores[end - 1].argmax())
            start = max(
                text_start,
                int(switch_points[label][switch_points[label].searchsorted(end) - 1])
                + 1,
            )
            spans.append((start, end, label))
            end = start
        yield spans[::-1]


def _label_texts(
    texts: list[str | None], model: LanguageModel, penalty: float
) -> Iterator[tuple[str, float, list]]:
    words = split_words(
        texts if model.languages else [None] * len(texts), model.scripts
    )
    scores = _score_words(words, model)
    letter_offsets = lengths_to_offsets(words.lengths)
    for spans in find_best_spans(scores, words.firsts, penalty):
        if not spans:
            yield UNDETERMINED, 0.0, []
            continue
        lang_weights = np.zeros(len(model.languages))
        char_spans = []
        for start, end, label in spans:
            span_scores = scores[start:end].sum(axis=0, dtype=np.float64)
            odds = np.exp(span_scores - span_scores.max())
            lang_weights[label] += (
                (letter_offsets[end] - letter_offsets[start]) * odds[label] / odds.sum()
            )
            char_spans.append(
                (
                    words.starts[start],
                    words.starts[end - 1] + words.lengths[end - 1],
                    model.languages[label],
                )
            )
        total_letters = letter_offsets[spans[-1][1]] - letter_offsets[spans[0][0]]
        yield model.languages[lang_weights.argmax()], min(
            lang_weights.max() / total_letters, 1.0
        ), char_spans


def _label_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel, penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        columns = zip(*_label_texts(batch["text"].to_pylist(), model, penalty))
        yield pa.record_batch(
            [batch["doc_id"], *map(list, columns)], _PREDICTION_SCHEMA
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 30.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and language ``spans`` of ``text``.

    A span has ``start`` and ``end`` offsets in code points and a ``lang``. The score, from 0 to 1, is the
    fraction of letters in the primary language, weighted by span confidence; ties are broken by language name.
    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the model has no
    languages. Rows are labelled independently, so duplicate rows and null ids are preserved.
    Other columns are ignored.
    """
    predict = partial(_label_batches, model=model, penalty=switch_penalty)
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        predict, from_arrow_schema(_PREDICTION_SCHEMA)
    )
