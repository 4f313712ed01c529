"""Tests for quality signals, checked against a pure-Python reference, and boilerplate line removal."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from farelake.llm.jobs import document_quality
from farelake.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    assess_quality,
    compute_quality_signals,
)
from tests.builders import settings
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    random_text,
    sample_texts,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_signals(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_matches_reference_on_sample_corpus(spark, sample_dir):
    signals = [
        (doc_id, *reference_quality_signals(text))
        for doc_id, text in sample_texts(sample_dir).items()
    ]
    result_df = document_quality(spark, sample_dir)
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in signals]
    assert_same_rows(result_df.drop("kept", "n_removed_words"), expected)
    assert_matches_reference_sql(result_df, document_quality, sample_dir)
    outcome_counts = Counter((row.base_failed, row.kept) for row in result_df.collect())
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.02 * outcome_counts[False, True]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_signals_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é> "], k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a",
        "a a a a a a",
        "x\n" * 100_000,
        f"{random_text(1, 100_000)} {random_text(1, 7)}",
    ]
    result_df = compute_quality_signals(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df,
        [
            (doc_id, *reference_quality_signals(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_boilerplate_per_host_and_drops_depleted_documents(spark):
    banner = random_text(0, 40)
    variants = [
        f"{banner.upper()} {year}\r" if year % 2 else f"  {banner}  {year}"
        for year in range(2001, 2006)
    ]
    same_host_rows = [
        (doc_id, f"{line}\n{random_text(doc_id, 20)}\n\nend{'x' * doc_id}")
        for doc_id, line in enumerate(variants, 1)
    ]
    too_few_words = f"{variants[0]}\n{random_text(6, 9)}"
    low_content_ratio = f"{random_text(7, 12)}\n{variants[0]}"
    other_host_rows = [
        (doc_id, f"{variants[0]}\n{random_text(doc_id, 20)}", "")
        for doc_id in range(10, 14)
    ]
    mirror_rows = [(doc_id, random_text(20, 30), "mirror") for doc_id in range(20, 40)]
    rejected_rows = [
        (6, too_few_words),
        (7, low_content_ratio),
        (8, None),
        (None, random_text(9, 20)),
    ]
    docs_df = documents(
        spark,
        [
            *same_host_rows,
            same_host_rows[0],
            *rejected_rows,
            *other_host_rows,
            *mirror_rows,
        ],
    )
    with settings(spark, LARGE_SCALE_CONF):
        cleaned_df = apply_quality_rules(docs_df)
        assert cleaned_df.columns == docs_df.columns
        stripped_rows = [
            (doc_id, text.partition("\n")[2], None) for doc_id, text in same_host_rows
        ]
        assert_same_rows(
            cleaned_df.select("doc_id", "text", "source"),
            [*stripped_rows, *other_host_rows, *mirror_rows],
        )
    assert_same_rows(
        assess_quality(docs_df).where("depleted").select("doc_id", "removed_lines"),
        [(6, [0]), (7, [1])],
    )


def test_line_is_removed_only_above_max_line_share(spark):
    texts = [
        random_text(doc_id, 20) + "\nshared line" * (doc_id < 10)
        for doc_id in range(100)
    ]
    docs_df = documents(spark, enumerate(texts))
    for threshold, expected_count in [(0.09, 10), (0.1, 0)]:
        assessed_df = assess_quality(
            docs_df, limits=QualityThresholds(max_line_share=threshold)
        )
        assert assessed_df.where("n_removed_words > 0").count() == expected_count


def test_removes_licence_line_regardless_of_host_size(spark):
    # The licence and footer are synthetic test data.
    licence = f"Licensed under these terms: {random_text(-1, 36)}"
    footer = "All rights reserved."
    texts = [random_text(doc_id + 10, 30) for doc_id in range(4000)]
    texts[:24] = [
        f"{licence}\n{random_text(2, 5)}",
        *(f"{text}\n{licence}" for text in texts[1:24]),
    ]
    texts[30:35] = [f"{text}\n{footer}" for text in texts[30:35]]
    assessed_df = assess_quality(documents(spark, enumerate(texts))).where(
        "n_removed_words > 0"
    )
    expected = [(doc_id, 40, doc_id > 0) for doc_id in range(24)] + [
        (doc_id, 3, True) for doc_id in range(30, 35)
    ]
    assert_same_rows(assessed_df.select("doc_id", "n_removed_words", "kept"), expected)


def test_strips_footer_from_near_duplicates_without_dropping_original(spark, tmp_path):
    body = [random_text(seed, 40) for seed in range(3)]
    footer = random_text(3, 6)
    variants = [
        [
            f"{line} {random_text(n + 10, 2)}" if line == body[n % 3] else line
            for line in body
        ]
        for n in range(60)
    ]
    texts = [
        "\n".join([*lines, footer])
        for lines in [
            *variants,
            body,
            *([random_text(n, 120)] for n in range(100, 104)),
        ]
    ]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text", "source")
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    with settings(spark, LARGE_SCALE_CONF):
        result_df = document_quality(spark, str(tmp_path))
        assert_same_rows(
            result_df.select("doc_id", "n_removed_words", "kept"),
            [(n, 6, True) for n in range(len(texts))],
        )
        assert_matches_reference_sql(result_df, document_quality, str(tmp_path))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
