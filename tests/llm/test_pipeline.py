"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from farelake.llm.frames import store
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.test_packing import PIECE_COLUMNS, reference_pieces


def make_corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


def test_each_stage_removes_its_injected_defects_and_keeps_clean_documents(
    spark, tmp_path
):
    clean = {doc_id: random_text(doc_id, 100) for doc_id in range(30)}
    duplicates = {40: clean[1], 41: f"{clean[2]} postscript"}
    overlapping = {50: f"{random_text(50, 100)}<{clean[3][:300]}>"}
    rows = [
        (doc_id, f"{text}\nHome | About", "a" if doc_id < 24 else "b")
        for doc_id, text in clean.items()
    ]
    rows += [(doc_id, text, "a") for doc_id, text in (duplicates | overlapping).items()]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, "spam and eggs " * 40], start=60),
        rows[0],
        (None, random_text(99, 100)),
    ]
    docs_df = make_corpus(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, str(tmp_path)), name)
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df = result_df
        stage_outputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    filtered, deduplicated, stripped, mixed = stage_outputs
    assert filtered == sorted((clean | duplicates | overlapping).items())
    assert deduplicated == sorted((clean | overlapping).items())
    assert stripped == sorted((clean | {50: f"{random_text(50, 100)}<>"}).items())
    counts = Counter(doc_id for doc_id, _ in mixed)
    assert (
        set(mixed) <= set(stripped)
        and len(mixed) == len(stripped)
        and all(counts[doc_id] == 3 for doc_id in range(24, 30))
    )
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).select(
            PIECE_COLUMNS
        ),
        reference_pieces(mixed, 1024),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
