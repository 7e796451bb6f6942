"""Removing passages that repeat earlier text, by winnowing.

A text is cut into lines: at line feeds, and before every word whose hash is the
smallest of some window of neighbouring words. Such minima are chosen by the
words alone, and no window is without one. So a passage is cut alike wherever it
was pasted, but for less than a window of words at either end.

Runs of lines that just reach a length are fingerprints. Each one's first place
in the corpus is found, and all later ones are deleted; runs that overlap or
touch join, which extends a match both ways as far as the lines agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.llm.blocks import BLOCK_CHARS, Block, in_blocks
from stellate.llm.corpus import read_documents

# Runs shorter than this, about 20 words, are ordinary repetition and stay.
MIN_RUN_CHARS = 120
WINDOW_WORDS = 9
# An odd factor and its inverse modulo 2^64, for hashes of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _slid(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbouring values."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = better(values[:-step], values[step:])
        reached += step
    return values


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class LineRuns:
    """The fingerprints of a block's documents.

    ``keys`` are hashes of runs; each goes from word ``begins`` up to word
    ``ends`` of the block, in document ``docs``, and starts at character ``at``
    of its text and is ``chars`` long.
    """

    def __init__(self, block: Block, min_run_chars: int):
        hashes = block.hashed()
        count, self.block = len(hashes), block
        bounds = np.append(0, block.lengths.cumsum())
        # Characters before each word, and before the end of each text.
        inner = np.flatnonzero((block.bytes & 0xC0) == 0x80)
        before = lambda places: places - np.searchsorted(inner, places)
        self.text_chars = before(block.borders)

        border = np.zeros(count, dtype=bool)
        smallest = _slid(hashes, WINDOW_WORDS, np.minimum)
        if len(smallest):
            # A window over the end of a document chooses nothing.
            within = np.repeat(bounds[1:], block.lengths)[: len(smallest)]
            smallest = np.where(np.arange(len(smallest)) + WINDOW_WORDS <= within, smallest, 0)
            padded = np.pad(smallest, WINDOW_WORDS - 1)
            border = (_slid(padded, WINDOW_WORDS, np.maximum) == hashes) & (hashes > 0)
        after_feeds = np.searchsorted(block.starts, np.flatnonzero(block.bytes == 10))
        border[after_feeds[after_feeds < count]] = True
        border[bounds[:-1][block.lengths > 0]] = True

        # The lines of each document, and one more place for its end.
        words, held = np.flatnonzero(border), np.flatnonzero(block.lengths)
        counts = np.diff(np.searchsorted(words, bounds))[held]
        chars = np.insert(before(block.starts[words]), counts.cumsum(), self.text_chars[held + 1])
        words, docs = np.insert(words, counts.cumsum(), bounds[held + 1]), np.repeat(held, counts + 1)

        # Texts are set apart, so that no run reaches into the next one.
        place = chars + docs * np.int64(min_run_chars + 1)
        lines = np.arange(len(words))
        ends = np.searchsorted(place, place + min_run_chars)
        begins = np.searchsorted(place, place - min_run_chars, side="right") - 1
        # From each line as far as needed, and back from each line where no such run ends.
        onward = np.flatnonzero(np.append(docs, -1)[ends] == docs)
        back = np.flatnonzero((begins >= 0) & (docs[begins] == docs) & (ends[begins] != lines))
        begin, end = np.append(lines[onward], begins[back]), np.append(ends[onward], lines[back])

        sums = np.append(np.uint64(0), (hashes * _powers(FACTOR, count)).cumsum(dtype=np.uint64))
        self.begins, self.ends, self.docs = words[begin], words[end], docs[begin]
        keys = (sums[self.ends] - sums[self.begins]) * _powers(INVERSE, count + 1)[self.begins]
        self.keys = (keys ^ (keys >> np.uint64(29))).view(np.int64)
        self.at = chars[begin] - self.text_chars[self.docs]
        self.chars = chars[end] - chars[begin]


def _fingerprints(min_run_chars: int):
    def find(key: tuple, docs: pa.Table) -> pa.Table:
        """Each fingerprint of a block with its first place there, and whether it has others."""
        found = []
        for part in Block(docs).parts():
            runs = LineRuns(part, min_run_chars)
            rows = np.argsort(runs.begins, kind="stable")
            found.append((runs.keys[rows], runs.at[rows], part.ids[runs.docs[rows]]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        # In the order of places, with what neighbours share side by side, rows compress well.
        order = np.argsort(columns[0], kind="stable")
        keys = columns[0][order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        several = np.diff(np.append(starts, len(keys))) > 1
        rows = np.argsort(order[starts])
        first = order[starts][rows]
        block = np.full(len(first), key[0].as_py(), dtype=np.int32)
        columns = [*(c[first] for c in columns), block, several[rows]]
        return pa.table(dict(zip(["key", "at", "doc", "block", "several"], columns)))

    return find


def _without_runs(min_run_chars: int):
    def cut(key: tuple, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        """The documents of a block without runs that have an earlier place."""
        texts = docs.column("text")
        removed = np.zeros(len(docs), dtype=np.int64)
        if len(docs) and len(repeats):
            known = repeats.sort_by("key")
            keys, first_docs, first_at = (known.column(c).to_numpy() for c in ("key", "doc", "at"))
            texts = texts.to_pylist()
            for part in Block(docs).parts():
                runs = LineRuns(part, min_run_chars)
                found = np.minimum(np.searchsorted(keys, runs.keys), len(keys) - 1)
                doc_ids, first = part.ids[runs.docs], first_docs[found]
                # A run that overlaps its own first place is still part of it.
                later = (doc_ids > first) | ((doc_ids == first) & (runs.at >= first_at[found] + runs.chars))
                gone = np.flatnonzero((keys[found] == runs.keys) & later)
                change = np.zeros(len(part.starts) + 1, dtype=np.int64)
                np.add.at(change, runs.begins[gone], 1)
                np.add.at(change, runs.ends[gone], -1)
                covered = change.cumsum()[:-1] > 0
                bounds = np.append(0, part.lengths.cumsum())
                for doc in np.unique(runs.docs[gone]).tolist():
                    low, high = bounds[doc], bounds[doc + 1]
                    # Words change hands where a repeat begins or ends; what stands before a word goes with the word before it.
                    edges = low + np.flatnonzero(np.diff(covered[low:high])) + 1
                    places = [part.borders[doc], *part.starts[edges], part.borders[doc + 1]]
                    if covered[low]:
                        places.insert(1, part.starts[low])
                    kept = b"".join(part.bytes[a:b].tobytes() for a, b in zip(places[::2], places[1::2]))
                    row, text = int(part.order[doc]), kept.decode("utf-8", "surrogatepass")
                    removed[row] = len(texts[row]) - len(text)
                    texts[row] = text
            texts = pa.array(texts, pa.string())
        docs = docs.drop_columns(["block"]).set_column(docs.column_names.index("text"), "text", texts)
        return docs.append_column("removed_chars", pa.array(removed))

    return cut


def remove_repeated_lines(docs: DataFrame, min_run_chars: int = MIN_RUN_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with later repeats cut out of ``text``, and ``removed_chars``.

    Earlier means a smaller doc_id (null first), then an earlier place in the
    text. Every row stays, if need be with an empty text; null texts stay null.
    Rows with the same doc_id count as one document. All other columns pass
    through; ``removed_chars`` and ``block`` replace columns of these names.
    """
    others = [c for c in docs.columns if c not in ("text", "removed_chars", "block")]
    dealt = in_blocks(docs.select(*others, "text"), block_chars)
    blocks = dealt.groupBy("block")
    found = blocks.applyInArrow(_fingerprints(min_run_chars), "key long, at long, doc long, block int, several boolean")
    place = F.struct("doc", "at")
    repeats = (
        found.withColumn("first", F.min(place).over(Window.partitionBy("key")))
        .where((place > F.col("first")) | F.col("several"))
        .select("key", "block", "first.doc", "first.at")
    )
    schema = T.StructType([*[f for f in dealt.schema if f.name != "block"], T.StructField("removed_chars", T.LongType())])
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(_without_runs(min_run_chars), schema)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without passages that repeat earlier text: doc_id, text, removed_chars."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
