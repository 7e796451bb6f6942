"""Turns a raw document table into packed training sequences.

Toxic documents go first, then passages that repeat earlier text, then all but
one document of every group of near duplicates. What is left is stripped of
personal data and packed. Each stage works on everything the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.corpus import read_documents, staged
from stellate.llm.line_dedup import remove_repeated_lines
from stellate.llm.packing import pack_documents
from stellate.llm.personal_data import remove_personal_data
from stellate.llm.simhash import keep_first_of_each
from stellate.llm.toxicity import drop_toxic, held_out_fold, train_toxicity


def _with_text_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, brought in line with an edited text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out_fold())
    return drop_toxic(docs, train_toxicity(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without passages that an earlier text holds already."""
    # Columns of the documents that are named like a result step aside meanwhile.
    own = {name: f"_own_{name}" for name in ("removed_chars", "block") if name in docs.columns}
    cut = remove_repeated_lines(docs.withColumnsRenamed(own)).drop("removed_chars")
    return _with_text_length(cut.withColumnsRenamed({new: name for name, new in own.items()}).select(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with personal data and the terms that reveal it generalised."""
    return _with_text_length(remove_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences, one row for each piece, with its ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is stored before the next one starts."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
