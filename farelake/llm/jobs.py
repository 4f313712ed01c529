"""Jobs that run each operator with its production settings on a data directory and return row-level results.

Each job reads the tables it needs from ``NAME.parquet`` in that directory: ``documents`` (doc_id, text, lang,
source, n_chars), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``labels`` (doc_id, quality, toxic).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    struct,
    try_element_at,
    unhex,
)

from farelake.llm.frames import join_summary, deduplicate_by_key, store, text_or_empty
from farelake.llm.language import identify_languages, train_language_model
from farelake.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    sample_mixture,
    compute_source_targets,
)
from farelake.llm.multi_index import find_nearest_neighbours
from farelake.llm.near_duplicates import find_near_duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.quality import assess_quality
from farelake.llm.repeats import strip_repeated_spans
from farelake.llm.sharding import assign_balanced_shards, build_star_edges
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.tokens import TextEncoder, resolve_vocabulary_path
from farelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_site_list,
    apply_rules,
    mine_rules,
)
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.session import new_scratch_path

SEQUENCE_TOKENS = 1024

# Curated allowlist and blocklist entries: (host, path prefix, verdict).
SITE_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_archive_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Build the token archive encoder: word-level BPE with end-of-document token id 1."""
    return TextEncoder(
        spark,
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )


def build_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Build the training sequence encoder: byte-level BPE with end-of-document token id 2."""
    return TextEncoder(
        spark,
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
        by_word=True,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, at 75% similarity over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip previously seen spans of 100+ bytes and return per-document removal counts and a hash of the remainder."""
    n_bytes = coalesce(octet_length("doc.text"), lit(0)).cast("long")
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return strip_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site list, falling back to rules mined from labelled URLs.

    A URL's label comes from the site list, or otherwise from its document's labels: toxic or low-quality
    documents are blocked. The ``doc_id`` join key is the last number in the URL path.
    """
    entries = [struct(*map(lit, entry)) for entry in SITE_LIST]
    site_list = (
        spark.range(1).select(inline(array(*entries))).toDF("host", "path", "verdict")
    )
    pages = apply_site_list(read_table(spark, data_dir, "pages"), site_list)
    is_blocked = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_blocked)
    doc_id = try_element_at(
        regexp_extract_all("path", lit(r"\d+"), 0), lit(-1)
    ).try_cast("long")
    list_verdicts = pages.filter("listed IS NOT NULL").select(
        "url", (col("listed") == BLOCK).alias("blocked")
    )
    label_verdicts = join_summary(
        pages.filter("listed IS NULL").select("url", doc_id.alias("doc_id")),
        labels,
        "doc_id",
    )
    return apply_rules(
        pages, mine_rules(list_verdicts.union(label_verdicts.select("url", "blocked")))
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts where they fit."""
    docs = deduplicate_by_key(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = text_or_empty()
    derived_cols = {
        "size": octet_length(text) + 1,
        "text_crc32": crc32(text),
        "digest": unhex(sha2(text, 256)),
    }
    nodes = store(docs.withColumns(derived_cols).drop("text"), "documents")
    assignments = assign_balanced_shards(
        nodes, build_star_edges(nodes, "digest"), shards=8
    )
    return assignments.join(nodes.select("doc_id", "text_crc32"), "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_source_targets(sizes, assign_cyclic_weights(sizes))
    samples_by_doc = sample_mixture(sizes, targets).groupBy("doc_id")
    return (
        join_null_safe(sizes, broadcast_if_small(targets), ["source"])
        .join(
            samples_by_doc.agg(
                F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
            ),
            "doc_id",
            "left",
        )
        .fillna({"taken": 0})
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, keep flag and number of words removed as source boilerplate."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *signal_cols, "base_failed", "kept", "n_removed_words"
    )


def token_archive(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token files, read them back, and return each document's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        build_archive_encoder(spark, tokenizer_dir),
        output_dir,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of at most 1,024 tokens and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, build_training_encoder(spark, tokenizer_dir), SEQUENCE_TOKENS
    ).drop("ids")
