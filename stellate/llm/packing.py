"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and one rest. The
rests are packed by cutting-stock column generation: a linear program over the
histogram of rest lengths chooses how often to use each pattern (a multiset of
lengths that fits one sequence), and a knapsack dynamic program proposes the
pattern with the best reduced cost until none improves the plan. The rounded
plan is a small table; every piece finds its sequence by its rank among the
pieces of its length class.

The plan's size depends on the sequence length alone, never on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.corpus import read_documents, staged, text_slices
from stellate.llm.encoding import BareEncoder, text_encoder, tokenizer_definition

SEQUENCE_TOKENS = 2048
# Lengths are rounded up to classes of this many tokens when patterns are
# planned, which costs about 1 % padding and keeps the program small.
CLASS_TOKENS = 16
END_ID = 1
PIECES_PER_BLOCK = 50_000
# No pattern worth more than 1 + this proves the plan within this share of the
# fewest sequences the linear program allows.
PLAN_GAP = 1e-3
TOKENIZER_FILE = "word_bpe_49k.json"


def cut_documents(
    docs: DataFrame, definition: str, end_id: int = END_ID, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: doc_id, start, length, doc_tokens, ids_crc32 and, if asked for, ids.

    A null text counts as empty; the end id makes every document at least one
    token long. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    from zlib import crc32

    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition, BareEncoder)
        for part, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * sequence_tokens):
                    piece = ids[at : at + 4 * sequence_tokens]
                    rows.append((doc_id, at // 4, len(piece) // 4, len(ids) // 4, crc32(piece), piece)[: 5 + with_ids])
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
            names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names[: 5 + with_ids])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, by dynamic programming (unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    reach = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if reach[room]:
            worth = best[room - sizes[: reach[room]]] + values[: reach[room]]
            top = int(worth.argmax())
            if worth[top] > best[room] + 1e-12:
                best[room], choice[room] = worth[top], top
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), pattern


def plan_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns over ``sizes`` (ascending, distinct) with how often to use each, covering ``counts`` exactly.

    Solves the linear program by column generation with a revised simplex
    basis, rounds the uses down, and fills the few pieces left over largest
    first.
    """
    sizes, counts = np.asarray(sizes, dtype=np.int64), np.asarray(counts, dtype=np.int64)
    if not len(sizes):
        return []
    patterns = [np.where(np.arange(len(sizes)) == i, capacity // s, 0) for i, s in enumerate(sizes)]
    inverse = np.diag(1.0 / (capacity // sizes))
    uses = inverse @ counts
    for _ in range(40 * len(sizes)):
        value, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + PLAN_GAP:
            break
        change = inverse @ column
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        uses = np.maximum(uses - step * change, 0)
        uses[leaving] = step
        inverse[leaving] /= change[leaving]
        others = change.copy()
        others[leaving] = 0
        inverse -= np.outer(others, inverse[leaving])
        patterns[leaving] = column
    plan, left = [], counts.copy()
    for pattern, use in zip(patterns, np.floor(uses + 1e-6).astype(np.int64)):
        held = pattern > 0
        use = min(int(use), int((left[held] // pattern[held]).min()))
        if use > 0:
            plan.append((pattern, use))
            left -= use * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in range(len(sizes) - 1, -1, -1):
            if left[i] and sizes[i] <= room:
                pattern[i] = min(left[i], room // sizes[i])
                room -= pattern[i] * sizes[i]
        held = pattern > 0
        use = int((left[held] // pattern[held]).min())
        plan.append((pattern, use))
        left -= use * pattern
    return plan


def assign_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, class_tokens: int = CLASS_TOKENS
) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    ``pieces`` needs doc_id, start, length (1 to ``sequence_tokens``) and
    ids_crc32 and should be stored, since it is read twice. Rows that agree in
    all four are interchangeable. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    capacity = sequence_tokens // class_tokens
    classed = pieces.withColumn("_class", F.ceil(F.col("length") / class_tokens).cast("int"))
    # At most one row for each length class.
    histogram = sorted((r["_class"], r["n"]) for r in classed.groupBy("_class").agg(F.count("*").alias("n")).collect())
    plan = plan_patterns([c for c, _ in histogram], [n for _, n in histogram], capacity)

    slots, filled, first = [], [0] * len(histogram), 0
    for pattern, use in plan:
        for i in np.flatnonzero(pattern).tolist():
            each = int(pattern[i])
            slots.append((histogram[i][0], filled[i], filled[i] + each * use, each, first))
            filled[i] += each * use
        first += use
    slots_table = spark.createDataFrame(slots, "_class int, _low long, _high long, _each long, _first long")

    # Ranks within a class are counted in blocks, so that a class with most of
    # the pieces is still spread over many tasks.
    blocks = sum(n for _, n in histogram) // PIECES_PER_BLOCK + 1
    order = [F.col("length").desc(), "doc_id", "start", "ids_crc32"]
    blocked = classed.withColumn("_block", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(blocks)))
    ranked = blocked.withColumn("_rank", F.row_number().over(Window.partitionBy("_class", "_block").orderBy(*order)) - 1)
    before = Window.partitionBy("_class").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy("_class", "_block")
        .agg(F.count("*").alias("_n"))
        .select("_class", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    placed = (
        ranked.join(offsets, ["_class", "_block"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(slots_table), "_class")
        .where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
        .withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_low")) / F.col("_each")))
    )
    earlier = Window.partitionBy("sequence_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's tokens, each in exactly one place of one training sequence.

    One row for each piece: doc_id, start (tokens of the document before it),
    length, doc_tokens, ids_crc32, ids if asked for, sequence_id, offset.
    Null texts are packed as an end token alone; repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    definition = tokenizer_definition(TOKENIZER_FILE, tokenizer_folder)
    return assign_sequences(staged(cut_documents(docs, definition, with_ids=with_ids), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder))
