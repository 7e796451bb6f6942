"""Token ids of a corpus as Parquet files made for selective reading.

Documents are stored in ascending doc_id order, one list of ids each. Small row
groups and pages with their indexes let a reader fetch the token counts alone,
or the tokens of a range of documents, without touching the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.corpus import read_documents, text_slices
from stellate.llm.encoding import SpacedEncoder, text_encoder, tokenizer_definition
from stellate.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SCHEMA = "doc_id long, n_tokens long, ids array<int>, part int"
FILE_OPTIONS = {
    # Ids repeat, so dictionary pages are tried first; version 2 pages fall
    # back to delta encoding.
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_folder: str | None = None, end_id: int = END_ID) -> None:
    """Encodes every text (null: empty), appends ``end_id``, and writes the ids below ``path``.

    Files follow one another in doc_id order, null ids first; ``part`` numbers
    them. Repeated rows are kept. An empty table gives files without rows.
    """
    definition = tokenizer_definition(TOKENIZER_FILE, tokenizer_folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition, SpacedEncoder)
        end = np.array([end_id], dtype="<u4").tobytes()
        for part, texts in text_slices(batches):
            rows = [encoder.encode(text) + end for text in texts]
            counts = np.array([len(r) // 4 for r in rows], dtype=np.int64)
            offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))
            columns = [part.column("doc_id"), pa.array(counts), ids, part.column("part")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "part"])

    # Texts are sorted before they are encoded: the sampling that finds the
    # ranges then never runs the tokenizer.
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
    )
    ordered.mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_token_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read back from token files."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SCHEMA).parquet(path)
    read = files.select("doc_id", "part", "ids").mapInArrow(
        checksums, "doc_id long, part int, n_tokens long, ids_crc32 long"
    )
    # One row for each file; the counts alone are read for it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("_tokens"))
        .select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        read.withColumn("_start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(parts, "part")
        .select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_file_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole ``documents`` table as token files and returns each document's place in them."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, folder), path)
    return read_token_positions(spark, path)
