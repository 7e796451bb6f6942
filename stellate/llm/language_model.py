"""Scoring texts with a word-pair language model kept in Elias-Fano tries.

The model counts words and pairs of neighbouring words. A word b after a is as
likely as (pairs(a, b) + PRIOR * p(b)) / (words(a) + PRIOR), with p(b) from the
add-one word counts, so a pair never seen falls back on its second word.

Texts don't travel. Each slice of documents sends its pairs to the shard of
their second word, where one task counts the training pairs, builds the shard's
trie, looks up every pair of every document and returns sums for each document.
The context's total, words(a) + PRIOR, needs no lookup of its own: with the end
token as the first context, a text's contexts are just its tokens again, so
every token pays the total of its own word.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.corpus import in_fold, read_documents, staged, text_slices

PRIOR = 1000.0
# Pairs that one task holds at a time, about 100 bytes each.
SHARD_PAIRS = 2_000_000
REMEMBERED_WORDS = 500_000
END = b"\n"
# Log probabilities are stored in steps of this size, from FLOOR up.
STEP, FLOOR = 1 / 2048, -16.0
NTH_ZERO = np.array([[*(i for i in range(8) if not octet >> i & 1), *[8] * 8][:8] for octet in range(256)])

PAIRS = "shard long, block long, words binary, repeats binary, before binary, docs binary, doc_ids array<long>, n_tokens array<long>"
SUMS = "block long, docs binary, known binary, base binary, score binary, doc_ids array<long>, n_tokens array<long>"


def text_tokens(text: str) -> list[bytes]:
    """The text's words, split at ASCII white space and with A to Z in lower case, then the end token."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped temporary file, which is gone once the array is."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


class EliasFano:
    """Ascending integers below ``universe``, searchable without unpacking them.

    The low bits of each value are stored as they are. The high parts are
    unary: a one for each value, a zero after the last value of each high part.
    """

    def __init__(self, values: np.ndarray, universe: int):
        self.size = len(values)
        self.width = max(0, (universe // max(1, self.size)).bit_length() - 1)
        values = values.astype("<u8")
        ones = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.size)
        flags = np.zeros(-(-(self.size + (universe >> self.width) + 1) // 64) * 64, dtype=np.uint8)
        flags[ones] = 1
        self.upper = mapped(np.packbits(flags, bitorder="little").reshape(-1, 8))
        zeros = 64 - np.bitwise_count(self.upper).sum(axis=1, dtype=np.int64)
        self.zeros = mapped(np.cumsum(zeros) - zeros)
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, : self.width]
        low = np.packbits(bits.ravel(), bitorder="little")
        self.lower = mapped(np.pad(low, (0, 16 + -len(low) % 8)).view("<u8"))

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(at * self.width, 64)
        shift = shift.astype(np.uint64)
        # Shifting by 64 is undefined, so the next word is shifted in two steps.
        value = self.lower[word] >> shift | self.lower[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return value & np.uint64((1 << self.width) - 1)

    def up_to(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part of at most ``high``: the place of that zero, less the zeros before it."""
        word = np.searchsorted(self.zeros, high, side="right") - 1
        left = high - self.zeros[word]
        octets = self.upper[word]
        zeros = np.cumsum(8 - np.bitwise_count(octets), axis=1, dtype=np.int64)
        octet = (zeros <= left[:, None]).sum(axis=1)
        rows = np.arange(len(high))
        left = left - np.where(octet > 0, zeros[rows, octet - 1], 0)
        return 64 * word + 8 * octet + NTH_ZERO[octets[rows, octet], left] - high

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper.ravel(), bitorder="little"))
        at = np.arange(self.size)
        return ((ones - at).astype(np.uint64) << np.uint64(self.width)) | self.low_bits(at)

    def find(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The position of each wanted value between the positions ``low`` and ``high``, or -1."""
        part = (wanted >> np.uint64(self.width)).astype(np.int64)
        low = np.maximum(low, np.where(part > 0, self.up_to(np.maximum(part - 1, 0)), 0))
        end = high = np.minimum(high, self.up_to(part))
        rest = wanted & np.uint64((1 << self.width) - 1)
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            below = self.low_bits(np.minimum(middle, self.size)) < rest
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return np.where((low < end) & (self.low_bits(np.minimum(low, self.size)) == rest), low, -1)


class PairTrie:
    """Smoothed pair probabilities in two levels: words, and below each word the words seen before it.

    ``pairs`` holds word << 32 | hash of the word before, ascending; ``values``
    are base-10 logarithms.
    """

    def __init__(self, pairs: np.ndarray, values: np.ndarray, n_words: int):
        starts = np.searchsorted(pairs, np.arange(n_words + 1, dtype=np.uint64) << np.uint64(32))
        self.pointers = EliasFano(starts, len(pairs) + 1)
        self.contexts = EliasFano(pairs, n_words << 32)
        self.codes = mapped(np.clip(np.rint((values - FLOOR) / STEP), 0, 65535).astype(np.uint16))

    def look_up(self, pairs: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """Each pair's value, or the one in ``missing``. A pair is searched among the successors of its word alone."""
        if not self.contexts.size:
            return missing
        starts = self.pointers.values().astype(np.int64)
        word = (pairs >> np.uint64(32)).astype(np.int64)
        at = self.contexts.find(pairs, starts[word], starts[word + 1])
        return np.where(at >= 0, self.codes[at] * STEP + FLOOR, missing)


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n_train, n_all)`` for the hash of every token of ``docs(text, train)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            train, held = (np.fromiter((c[w] for w in words), dtype=np.int64, count=len(words)) for c in (counts[1], counts[0]))
            columns = [pa.array(hashes.of(words).view(np.int64)), pa.array(train), pa.array(train + held)]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n_train", "n_all"])

        for part, texts in text_slices(batches):
            for text, train in zip(texts, part.column("train").to_pylist()):
                counts[train].update(text_tokens(text))
            if len(counts[0]) + len(counts[1]) > REMEMBERED_WORDS:
                yield counted()
        yield counted()

    counted = docs.select("text", "train").mapInArrow(count, "word long, n_train long, n_all long")
    return counted.groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def score_texts(docs: DataFrame, train: Column, shard_pairs: int = SHARD_PAIRS) -> DataFrame:
    """Scores every text after learning from the rows for which ``train`` holds.

    One row for each row of ``docs``: doc_id, n_tokens (with the end token),
    n_known (tokens seen in training), train_tokens, base_score by word counts
    alone, and score by the model, both base-10 log probabilities of the text.
    Null texts count as empty; without training rows every word is equally new
    and scores are 0. Words with more than a quarter of a shard's pairs are
    split by the word before them; their counts, a few for each shard, are
    broadcast.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    counts = staged(count_words(docs), "word-counts")
    totals = counts.agg(F.sum("n_train"), F.count_if(F.col("n_train") > 0), F.sum("n_all")).first()
    n_train, n_distinct, n_all = (int(x or 0) for x in totals)
    shards = n_all // shard_pairs + 1
    hot = counts.where(F.col("n_all") > shard_pairs // 4).collect()
    frequent = np.array([(r["word"], r["n_train"], 4 * r["n_all"] // shard_pairs + 1) for r in hot], dtype=np.int64).reshape(-1, 3)
    frequent = frequent[np.argsort(frequent[:, 0].view(np.uint64))]
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def known_counts(words: np.ndarray, column: int, default: np.ndarray) -> np.ndarray:
        table = shared.value
        if not len(table):
            return default
        names = np.ascontiguousarray(table[:, 0]).view(np.uint64)
        at = np.minimum(np.searchsorted(names, words), len(names) - 1)
        return np.where(names[at] == words, table[at, column], default)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(), TaskContext.get().partitionId() << 32
        end = hashes[END]
        for part, texts in text_slices(batches):
            tokens = [hashes.of(text_tokens(text)) for text in texts]
            sizes = np.array([len(t) for t in tokens])
            now = np.concatenate(tokens)
            before = np.concatenate([np.array([end], dtype=np.uint64), now[:-1]])
            # The lowest bit of a document's number says whether it is for training.
            numbers = 2 * np.arange(len(texts)) + np.array(part.column("train").to_pylist(), dtype=np.int64)
            docs = np.repeat(numbers, sizes).astype(np.uint16)
            splits = known_counts(now, 2, np.ones(len(now), dtype=np.int64)).astype(np.uint64)
            place = now + ((before >> np.uint64(32)) % splits) * np.uint64(0x9E3779B97F4A7C15)
            shard = ((place >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((now, shard))
            now, before, docs, shard = now[order], before[order].astype(np.uint32), docs[order], shard[order]
            edge = np.flatnonzero(np.diff(shard, prepend=-1))
            new = np.flatnonzero((np.diff(now, prepend=now[0]) != 0) | (np.diff(shard, prepend=-1) != 0))
            repeats = np.diff(new, append=len(now)).astype(np.uint32)
            by_word, by_pair = np.searchsorted(new, edge)[1:], edge[1:]
            none = [None] * (len(edge) - 1)
            columns = [
                pa.array(shard[edge]),
                pa.array(np.full(len(edge), block)),
                _binary(np.split(now[new], by_word)),
                _binary(np.split(repeats, by_word)),
                _binary(np.split(before, by_pair)),
                _binary(np.split(docs, by_pair)),
                pa.array([part.column("doc_id").to_pylist(), *none], pa.list_(pa.int64())),
                pa.array([sizes.tolist(), *none], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "words", "repeats", "before", "docs", "doc_ids", "n_tokens"])
            block += 1

    def score(table: pa.Table) -> pa.Table:
        words, which = np.unique(_joined(table, "words", "<u8"), return_inverse=True)
        word = np.repeat(which, _joined(table, "repeats", "<u4"))
        docs = _joined(table, "docs", "<u2")
        train = (docs & 1).astype(bool)
        pairs, place = np.unique(word.astype(np.uint64) << np.uint64(32) | _joined(table, "before", "<u4"), return_inverse=True)
        n_word = known_counts(words, 1, np.bincount(word[train], minlength=len(words)))
        n_pair = np.bincount(place[train], minlength=len(pairs))
        chance = (n_word + 1) / (n_train + n_distinct + 1)
        prior = PRIOR * chance[(pairs >> np.uint64(32)).astype(np.int64)]
        seen = n_pair > 0
        trie = PairTrie(pairs[seen], np.log10(n_pair[seen] + prior[seen]), len(words))
        found = trie.look_up(pairs, np.log10(prior))

        # One sum for each document of each row.
        sizes = np.array([len(d.as_py()) // 2 for d in table.column("docs")])
        owner = np.repeat(np.arange(len(sizes)), sizes) << 16 | docs >> 1
        owners, owner = np.unique(owner, return_inverse=True)
        total = lambda values: np.bincount(owner, weights=values, minlength=len(owners))
        sums = {
            "docs": (owners & 0xFFFF).astype("<u2"),
            "known": total((n_word > 0)[word]).astype("<u4"),
            "base": total(np.log10(chance)[word]),
            "score": total(found[place] - np.log10(n_word + PRIOR)[word]),
        }
        ends = np.searchsorted(owners >> 16, np.arange(1, len(sizes)))
        columns = {name: _binary(np.split(values, ends)) for name, values in sums.items()}
        return pa.table({"block": table.column("block"), **columns, "doc_ids": table.column("doc_ids"), "n_tokens": table.column("n_tokens")})

    def add_up(table: pa.Table) -> pa.Table:
        named = next(i for i, ids in enumerate(table.column("doc_ids")) if ids.is_valid)
        ids, n_tokens = table.column("doc_ids")[named].values, table.column("n_tokens")[named].values
        docs = _joined(table, "docs", "<u2")
        total = lambda name, kind: np.bincount(docs, weights=_joined(table, name, kind), minlength=len(ids))
        known = total("known", "<u4").astype(np.int64)
        return pa.table({"doc_id": ids, "n_tokens": n_tokens, "n_known": known, "base_score": total("base", "<f8"), "score": total("score", "<f8")})

    return (
        docs.mapInArrow(send, PAIRS)
        .groupBy("shard")
        .applyInArrow(score, SUMS)
        .groupBy("block")
        .applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        .select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole ``documents`` table; a seventh of it is held out from training."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(read_documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
