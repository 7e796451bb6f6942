"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints that differ in at most three of 64 bits are linked. Two disjoint
31-bit parts of the fingerprint are each covered by the Hamming code of length
31: every value lies within one bit of exactly one code word, its anchor. Of
three differing bits at most one falls into one of the parts, so it is enough
to send a fingerprint, for each part, to all anchors within the covering radius
plus one bit, and to compare the fingerprints that meet at an anchor.

Both sides of every join grow with the corpus, so all are merge joins by hint;
none passes through the driver, as a broadcast would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.components import connected_components
from stellate.llm.corpus import read_documents, staged, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
PART_BITS = 31
PART_SHIFTS = (0, PART_BITS)
SEED = 42
# Above this many fingerprints at one anchor, they are compared in blocks that
# meet pairwise in tasks of their own.
ANCHOR_BLOCK = 20_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    Words are split at ASCII white space after lower-casing A to Z. A bit is
    set if it is set in more than half of the shingles' hashes.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([hashed(join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the text's fingerprint as a signed long (null text: zero)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fp long")


def nearby_anchors(values: np.ndarray) -> np.ndarray:
    """The 16 code words within two bits of each 31-bit value (repeated where there are fewer).

    Bit positions are numbered 1 to 31; the XOR of the positions of a value's
    set bits is its syndrome, zero for code words. Flipping the bit at the
    syndrome, or two bits whose positions XOR to it, gives a code word.
    """
    syndrome = np.zeros(len(values), dtype=np.int64)
    for position in range(1, PART_BITS + 1):
        syndrome ^= ((values >> (position - 1)) & 1) * position
    bit = np.concatenate([[0], 1 << np.arange(PART_BITS, dtype=np.int64)])
    # Position 0 stands for no bit, so the pair (0, syndrome) is the single flip.
    first = np.arange(PART_BITS + 1)
    second = first[None, :] ^ syndrome[:, None]
    anchors = values[:, None] ^ bit[first][None, :] ^ bit[second]
    # Each pair shows up twice; the half with the smaller first position stays.
    anchors = np.where(first[None, :] < second, anchors, np.int64(-1))
    return np.where(syndrome[:, None] == 0, values[:, None] * (first[None, :] == 0) - (first[None, :] > 0), anchors)


def anchored(prints: DataFrame) -> DataFrame:
    """Each distinct fingerprint ``fp`` with the anchors it is sent to."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            for part, shift in enumerate(PART_SHIFTS):
                anchors = nearby_anchors((fps >> shift) & ((1 << PART_BITS) - 1))
                rows, columns = np.nonzero(anchors >= 0)
                keys = anchors[rows, columns] * len(PART_SHIFTS) + part
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[rows])], ["anchor", "fp"])

    return prints.mapInArrow(send, "anchor long, fp long")


def linked_fingerprints(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect the same fingerprints as all close pairs do, as (neighbours, fingerprint).

    Walks from each fingerprint to those not reached yet, so a dense group
    costs about one comparison for each member instead of one for each pair.
    """
    waiting, reached = fps.view(np.uint64), []
    while len(waiting):
        current, waiting = (reached.pop(), waiting) if reached else (waiting[0], waiting[1:])
        near = np.bitwise_count(waiting ^ current) <= max_bits
        if near.any():
            found = waiting[near]
            yield found.view(np.int64), int(current.view(np.int64))
            reached.extend(found)
            waiting = waiting[~near]
    # Fingerprints still in ``reached`` have nobody left to reach.


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp``, with the same components as all pairs within ``max_bits``.

    ``max_bits`` may be at most 3, for which the anchors are laid out.
    """
    if max_bits > 3:
        raise ValueError("the anchors cover at most 3 differing bits")
    sent = anchored(prints)
    crowds = sent.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / ANCHOR_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (
        sent.join(crowds.select("anchor", blocks.alias("blocks")).hint("merge"), "anchor")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    keys = ["anchor", "low", "high"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
            held, whole = frame[last], frame[~last]
            yield compared(whole)
        if held is not None:
            yield compared(held)

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        fps = frame["fp"].to_numpy()
        new = np.ones(len(frame), dtype=bool)
        new[1:] = (frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(frame)))
        # Most anchors hold two fingerprints; those are compared all at once.
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count((fps[pairs] ^ fps[pairs + 1]).view(np.uint64)) <= max_bits]
        a, b = [fps[close]], [fps[close + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for found, current in linked_fingerprints(fps[start : start + size], max_bits):
                a.append(found)
                b.append(np.full(len(found), current))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Texts without words (null, empty, blank) share the fingerprint zero and are
    linked like any other. Repeated rows are kept. Rows without a doc_id get
    the component of their fingerprint, null if no member has a doc_id.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("component")
    )
    members = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = staged(grouped.join(members.hint("merge"), "component").select("fp", "component_id"), "components")
    return prints.join(named.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id stay, since a group is represented by a doc_id. Of
    rows that agree in doc_id and text one stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, folder))
