"""Read and write compressed token id files, sorted by document id.

Token ids are encoded in blocks of whole documents by ``farelake.llm.range_coder``. Each block is stored as one
Parquet record along with its document ids and lengths. Spark's own writer therefore handles the commit, on any
storage backend and despite executor loss, and a reader can find a document without decoding other blocks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from farelake.llm.arrays import to_list_array, lengths_to_offsets, slice_text_batches
from farelake.llm.frames import deduplicate_by_key, store
from farelake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from farelake.llm.tokens import SLICE_BYTES, TextEncoder, ids_checksum
from farelake.operators.joins import broadcast_if_small
from farelake.operators.sequences import running_totals

_BLOCK_RECORD_SCHEMA = "first_doc_id long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _build_block_record(
    doc_ids: list[int], documents: list[np.ndarray]
) -> pa.RecordBatch:
    token_ids = np.concatenate(documents)
    return pa.record_batch(
        {
            "first_doc_id": doc_ids[:1],
            "n_tokens": [len(token_ids)],
            "doc_ids": [doc_ids],
            "lengths": [[len(document) for document in documents]],
            "block": [encode_block(token_ids)],
        }
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, documents, buffered_tokens = [], [], 0
    for batch in slice_text_batches(batches, SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, document in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            documents.append(document)
            buffered_tokens += len(document)
            if buffered_tokens >= block_tokens:
                yield _build_block_record(doc_ids, documents)
                doc_ids, documents, buffered_tokens = [], [], 0
    if doc_ids:
        yield _build_block_record(doc_ids, documents)


def _decode_batches(
    batches: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record in batch.to_struct_array():
            token_ids, offsets = decode_block(
                record["block"].as_py()
            ), lengths_to_offsets(record["lengths"].values.to_numpy())
            if len(token_ids) != offsets[-1]:
                raise CorruptBlockError(
                    "A block of token ids does not match the lengths of its documents"
                )
            documents = {
                "doc_id": record["doc_ids"].values,
                "start": record["start"].as_py() + offsets[:-1],
                "n_tokens": record["lengths"].values,
                "ids_crc32": [
                    ids_checksum(document)
                    for document in np.split(token_ids, offsets[1:-1])
                ],
            }
            if with_ids:
                documents["ids"] = to_list_array(offsets, token_ids.view(np.int32))
            yield pa.record_batch(documents)


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, output_dir: str, block_tokens: int = 2**21
) -> None:
    """Tokenize each ``text`` and write the token ids, sorted by ``doc_id``, to a directory that must not exist yet.

    A block is flushed after the document that brings it to ``block_tokens`` tokens, so documents are never split,
    however long. A null or empty text is encoded as just the end id. Document ids are deduplicated with
    ``deduplicate_by_key``, other columns are ignored, and empty input produces files with no blocks.
    """
    (
        deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_encode, encoder=encoder, block_tokens=block_tokens),
            _BLOCK_RECORD_SCHEMA,
        )
        .withColumn("part", spark_partition_id())
        .write.parquet(output_dir, compression="none")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify every block, returning ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the total token count of all preceding documents. If ``with_ids`` is false, ``ids`` is omitted;
    the other columns are enough to audit the files. A corrupt block fails the job.
    """
    records = spark.read.schema(f"{_BLOCK_RECORD_SCHEMA}, part int").parquet(input_dir)
    block_sizes = records.select("first_doc_id", "n_tokens", "part")
    totals = running_totals(
        block_sizes, [], "first_doc_id", col("part"), {"through": "n_tokens"}
    )
    block_starts = store(
        totals.selectExpr("first_doc_id", "through - n_tokens AS start"), "block-starts"
    )
    output_schema = (
        f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    )
    records_with_starts = records.join(broadcast_if_small(block_starts), "first_doc_id")
    return records_with_starts.mapInArrow(
        partial(_decode_batches, with_ids=with_ids), output_schema
    )
