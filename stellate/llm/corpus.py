"""Shared helpers: reading tables, staging intermediate results, and running
Arrow batches of documents through Python a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import scratch_path

# Texts of one Arrow batch are handled in slices of about this many characters,
# so a worker's memory does not depend on how long the documents are.
SLICE_CHARS = 4_000_000
SLICE_ROWS = 10_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table below ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared work folder and read back.

    Cuts the lineage: later jobs reread the files instead of recomputing, also
    after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's decimal text falls into ``fold`` of ``folds``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their ``text`` column as strings (null: empty)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        begin, held = 0, 0
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= SLICE_CHARS or end - begin == SLICE_ROWS or end == len(sizes):
                part = batch.slice(begin, end - begin)
                yield part, [t or "" for t in column.slice(begin, end - begin).to_pylist()]
                begin, held = end, 0
