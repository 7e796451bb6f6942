"""Byte-level BPE from a file of ranks, with exact decoding.

A pre-token that is itself in the vocabulary is one id, found by a minimal
perfect hash over the vocabulary. Any other pre-token is merged byte by byte:
its bytes form a linked list, and a heap gives the neighbouring pair of lowest
rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.corpus import read_documents, text_slices
from stellate.llm.encoding import SpacedEncoder

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 4


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary in rank order, which is also the order of the ids."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def _hashes(keys: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def _slots(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    mixed = (hashes ^ (shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash: each of n distinct keys has a slot of its own in 0 to n - 1.

    Keys fall into small buckets. From the fullest bucket on, each gets the
    first shift that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        size = len(keys)
        self.buckets = max(1, size // KEYS_PER_BUCKET)
        hashes = _hashes(keys)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        self.shifts, self.index = np.zeros(self.buckets, dtype=np.int64), np.full(size, -1, dtype=np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=self.buckets))
        for b in np.argsort(-np.bincount(bucket, minlength=self.buckets), kind="stable"):
            members = order[(ends[b - 1] if b else 0) : ends[b]]
            if not len(members):
                break
            first, tried = 0, 16
            while True:
                shifts = np.arange(first, first + tried)
                slots = np.sort(_slots(hashes[members][None, :], shifts[:, None], size), axis=1)
                fits = (self.index[slots] < 0).all(axis=1) & (np.diff(slots, axis=1) != 0).all(axis=1)
                if fits.any():
                    self.shifts[b] = shifts[fits.argmax()]
                    break
                first, tried = first + tried, min(2 * tried, 1 << 15)
            self.index[_slots(hashes[members], np.full(len(members), self.shifts[b]), size)] = members
        self.keys = keys

    def find(self, keys: list[bytes]) -> list[int]:
        """Each key's position among the hashed keys, or -1."""
        hashes = _hashes(keys)
        shifts = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        found = self.index[_slots(hashes, shifts, len(self.keys))].tolist()
        return [i if self.keys[i] == key else -1 for i, key in zip(found, keys)]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token by merging its bytes, lowest rank first, then leftmost."""
    size = len(token)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[token[i : i + 2]], i, i + 2) for i in range(size - 1) if token[i : i + 2] in ranks]
    heapq.heapify(heap)
    gone = bytearray(size + 1)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        # Outdated pairs: one side was merged since.
        if gone[start] or middle >= size or after[middle] != end:
            continue
        gone[middle] = 1
        after[start] = end
        if end < size:
            before[end] = start
            if (rank := ranks.get(token[start : after[end]])) is not None:
                heapq.heappush(heap, (rank, start, after[end]))
        if (left := before[start]) >= 0 and (rank := ranks.get(token[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[token[at : after[at]]])
        at = after[at]
    return ids


class ByteEncoder:
    """Encodes and decodes texts with a ranked vocabulary."""

    def __init__(self, vocabulary: list[bytes], whole: PerfectHash):
        import regex

        self.vocabulary, self.whole = vocabulary, whole
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.texts = SpacedEncoder(self._encode_new)

    def _encode_new(self, words: list[str]) -> list[bytes]:
        split = [[t.encode("utf-8", "surrogatepass") for t in self.split(word)] for word in words]
        distinct = list({token for tokens in split for token in tokens})
        ids = {
            token: np.array([found] if found >= 0 else merge_bytes(token, self.ranks), dtype="<u4").tobytes()
            for token, found in zip(distinct, self.whole.find(distinct))
        }
        return [b"".join([ids[token] for token in tokens]) for tokens in split]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return self.texts.encode(text)

    def decode(self, ids: bytes) -> bytes:
        """The text's UTF-8 bytes."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_encoders: dict[str, ByteEncoder] = {}


def encode_and_decode(docs: DataFrame, folder: str | None = None, file_name: str = RANKS_FILE) -> DataFrame:
    """doc_id, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the UTF-8 bytes that the ids stand for.

    ``folder`` defaults to $TOKENIZER_DIR. Null texts count as empty, repeated
    rows are kept, other columns are dropped.
    """
    vocabulary = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))
    # As large as the vocabulary file, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, PerfectHash(vocabulary)))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if file_name not in _encoders:
            _encoders.clear()
            _encoders[file_name] = ByteEncoder(*shared.value)
        encoder = _encoders[file_name]
        for part, texts in text_slices(batches):
            ids = [encoder.encode(text) for text in texts]
            columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        convert, "doc_id long, ids binary, decoded binary"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of ids and decoded text for the whole ``documents`` table."""
    return encode_and_decode(read_documents(spark, folder)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
