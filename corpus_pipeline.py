"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written to the shared directory before the next begins.
Every stage except the last preserves the schema of the documents table.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farelake.llm.frames import store
from farelake.llm.jobs import SEQUENCE_TOKENS, read_table, build_training_encoder
from farelake.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    sample_mixture,
    join_mixture_documents,
    compute_source_targets,
)
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.packing import assemble_sequences, pack_documents
from farelake.llm.quality import apply_quality_rules
from farelake.llm.repeats import remove_repeats
from farelake.session import build_session


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are too short, repetitive or lost too much text."""
    return _with_char_count(apply_quality_rules(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return _with_char_count(remove_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2, 3. Upsampling produces duplicate rows."""
    doc_sizes = compute_document_sizes(docs)
    return join_mixture_documents(
        docs,
        sample_mixture(
            doc_sizes,
            compute_source_targets(doc_sizes, assign_cyclic_weights(doc_sizes)),
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their ids and positions in the training sequences."""
    return pack_documents(docs, build_training_encoder(spark), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_duplicates),
    ("repeated_passages", cut_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
