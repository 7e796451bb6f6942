"""Documents in blocks of bounded size, with their words hashed in bulk.

Operators that compare documents with one another deal them into blocks, learn
what each block has in common with others, and return to the blocks with it. A
text travels to its block once, however often the block is visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 12 << 20
PART_BYTES = 1 << 20
HASHED_BYTES = 1 << 20

_random = np.random.default_rng(13)
# Odd factors that tell the places of a word's bytes apart, over and over for very long words.
BYTE_FACTORS = _random.integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_VALUES[WHITE_SPACE] = 0


class Block:
    """The documents of one block in ascending doc_id order, with their words laid end to end.

    Words are split at ASCII white space. A null doc_id comes before all others.
    """

    def __init__(self, docs: pa.Table):
        ids = docs.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = docs.column("text").fill_null("").cast(pa.large_binary()).take(pa.array(self.order))
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        self.borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bytes = np.frombuffer(data, np.uint8)[: self.borders[-1]] if data else np.zeros(0, np.uint8)

    def parts(self, size: int = PART_BYTES) -> Iterator[Block]:
        """The documents in the same order, as blocks of about ``size`` bytes.

        Work on words needs many times the memory of their text, so it goes part by part.
        """
        first = 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.borders, self.borders[first] + size)))
            last = min(last, len(self.ids))
            part, begin, end = copy(self), self.borders[first], self.borders[last]
            part.order, part.ids = self.order[first:last], self.ids[first:last]
            part.borders, part.bytes = self.borders[first : last + 1] - begin, self.bytes[begin:end]
            yield part
            first = last

    def words(self) -> Iterator[list[bytes]]:
        """The words of each document."""
        for start, end in zip(self.borders[:-1].tolist(), self.borders[1:].tolist()):
            yield self.bytes[start:end].tobytes().split()

    def find_words(self) -> None:
        """Sets where words start and end, and how many each document has."""
        solid = ~WHITE_SPACE[self.bytes]
        inner = self.borders[(self.borders > 0) & (self.borders < len(solid))]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        first[inner] = solid[inner]
        last[:-1] &= ~solid[1:]
        last[inner - 1] = solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.lengths = np.diff(np.searchsorted(self.starts, self.borders))

    def hashed(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        self.find_words()
        hashes = np.zeros(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(self.starts):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + HASHED_BYTES)))
            begin, end = self.starts[at], self.ends[to - 1]
            starts = self.starts[at:to] - begin
            within = np.arange(end - begin) - np.repeat(starts, np.diff(np.append(starts, end - begin)))
            values = BYTE_VALUES[self.bytes[begin:end]] * BYTE_FACTORS[within & (len(BYTE_FACTORS) - 1)]
            hashes[at:to] = np.add.reduceat(values, starts)
            at = to
        return hashes ^ (hashes >> np.uint64(31))


def in_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``block``: the number of a block with about ``block_chars`` characters of text."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chars // block_chars + 1)).cast("int"))
