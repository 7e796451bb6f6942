"""Removing passages that documents share, located by Aho-Corasick automata.

A phrase is a run of 13 words. A document loses every phrase that a document
with a smaller doc_id holds too.

Documents are dealt into blocks of bounded size, and each block gets automata of
its own, built only from the phrases that it may have to give up:

1. Every phrase has an anchor, the smallest hash among its shorter runs of words.
   Anchors are far fewer than phrases. Those that occur in one document only are
   set aside, and with them most of the text.
2. The phrases of the remaining anchors are hashed and counted. A phrase that
   recurs is read from its first document, joined with its neighbours into a
   passage, and sent to the blocks where it recurs.
3. There the passages are compiled into automata, and all documents of the block
   run through them, which finds every occurrence. Only equal words count, so
   hashes never remove anything by themselves.

Each step's rows grow with the text. A phrase that many documents share travels
once for each block, not for each document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.blocks import BLOCK_CHARS, Block, in_blocks
from stellate.llm.corpus import read_documents

PHRASE_WORDS = 13
# A phrase's anchor is the smallest hash of its runs of this many words.
ANCHOR_WORDS = 6
# Every phrase holds at least one whole tile of its passage.
TILE_WORDS = (PHRASE_WORDS + 1) // 2
# A tile with more places than this in the passages stands for itself no longer;
# the phrases around it are searched for instead.
TILE_PLACES = 20
# Tiles and phrases in one automaton, which takes 1 to 2 KB for each.
AUTOMATON_PHRASES = 100_000
LETTERS = 256

# Odd factors that tell the places in a run of words apart.
FACTORS = np.random.default_rng(13).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_hashed(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * FACTORS[i]
    return total ^ (total >> np.uint64(32))


def phrase_places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start among all words, and the number of each one's document."""
    counts = np.maximum(lengths - PHRASE_WORDS + 1, 0)
    docs = np.repeat(np.arange(len(lengths)), counts)
    skipped = np.cumsum(lengths - counts) - (lengths - counts)
    return np.arange(len(docs)) + skipped[docs], docs


def anchors_of(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The anchor of the phrase at each place."""
    smallest = runs_hashed(hashes, ANCHOR_WORDS)
    width, wanted = 1, PHRASE_WORDS - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest[places]


def _spans(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with its first and last document; ``docs`` ascend.

    Keys come in the order of first documents, since such rows compress well.
    """
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    low, high = docs[starts], docs[np.append(starts, len(keys))[1:] - 1]
    rows = np.argsort(low, kind="stable")
    return keys[starts][rows], low[rows], high[rows]


def _block_number(key: tuple) -> int:
    return key[0].as_py()


def _anchors(key: tuple, docs: pa.Table) -> pa.Table:
    """The anchors of a block, and whether several of its documents hold them."""
    block = Block(docs)
    hashes = block.hashed()
    places, holders = phrase_places(block.lengths)
    anchors = anchors_of(hashes, places)
    # Neighbouring phrases mostly share their anchor.
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (holders[1:] != holders[:-1]))[: len(anchors)]
    keys, low, high = _spans(anchors[new], holders[new])
    number = np.full(len(keys), _block_number(key), dtype=np.int32)
    return pa.table({"key": keys.view(np.int64), "block": number, "several": low < high})


def _phrases(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
    """The phrases of a block whose anchors recur, with their smallest doc_id there, and whether others follow."""
    keys, low, high = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(shared) and len(docs):
        block = Block(docs)
        hashes = block.hashed()
        places, holders = phrase_places(block.lengths)
        anchors = anchors_of(hashes, places)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
        recurs = np.isin(anchors[starts], shared.column("key").to_numpy().view(np.uint64))
        recurs = np.repeat(recurs, np.diff(np.append(starts, len(anchors))))
        keys, low, high = _spans(runs_hashed(hashes, PHRASE_WORDS)[places[recurs]], block.ids[holders[recurs]])
    number = np.full(len(keys), _block_number(key), dtype=np.int32)
    return pa.table({"key": keys.view(np.int64), "low": low, "block": number, "several": low < high})


def _passages(key: tuple, docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """The text of phrases that recur in other places, joined into passages for each block they are sent to."""
    rows: dict[str, list] = {"block": [], "first": [], "passage": []}
    if len(repeats) and len(docs):
        block = Block(docs)
        hashes = block.hashed()
        places, holders = phrase_places(block.lengths)
        phrases = runs_hashed(hashes, PHRASE_WORDS)[places]
        order = np.argsort(phrases, kind="stable")
        wanted = repeats.column("key").to_numpy().view(np.uint64)
        # The first place of a phrase in its first document.
        at = order[np.searchsorted(phrases, wanted, sorter=order)]
        blocks = repeats.column("block").to_numpy()
        sorting = np.lexsort((at, blocks))
        at, blocks = at[sorting], blocks[sorting]
        starts = np.flatnonzero(np.append(True, (np.diff(places[at]) != 1) | (np.diff(blocks) != 0)))
        ends = np.append(starts[1:], len(at)) - 1
        text = block.bytes.tobytes()
        for start, end in zip(starts.tolist(), ends.tolist()):
            rows["block"].append(blocks[start])
            rows["first"].append(block.ids[holders[at[start]]])
            rows["passage"].append(text[block.starts[places[at[start]]] : block.ends[places[at[end]] + PHRASE_WORDS - 1]])
    kinds = {"block": pa.int32(), "first": pa.int64(), "passage": pa.binary()}
    return pa.table({name: pa.array(values, kinds[name]) for name, values in rows.items()})


def _longest(limit: int, agree: Callable[[int], bool]) -> int:
    """The largest length up to ``limit`` that agrees, if all shorter ones do."""
    low, high = 0, limit
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agree(middle) else (low, middle - 1)
    return low


class PassageAutomata:
    """Finds every phrase of the given passages in texts, with each passage's first doc_id.

    The automata look for tiles: a passage is cut every ``TILE_WORDS`` words, so
    each of its phrases holds a whole tile. From a tile that is found, text and
    passage are compared both ways. Tiles with many places would lead to many
    such comparisons; the phrases around them go into the automata themselves.

    Words are written in letters of two kinds, one for a word's first letter and
    one for the others, so that a match always starts at a word.
    """

    def __init__(self, passages: list[bytes], firsts: list[int]):
        split = [passage.split() for passage in passages]
        vocabulary = dict.fromkeys(word for words in split for word in words)
        self.letters = 1
        while LETTERS**self.letters < len(vocabulary):
            self.letters += 1
        self.codes = Codes({word: self._code(i) for i, word in enumerate(vocabulary)})
        self.codes.other = "\0" * self.letters
        self.firsts, self.passages = firsts, [self.codes.written(words) for words in split]

        tiles = defaultdict(list)
        size = TILE_WORDS * self.letters
        for number, text in enumerate(self.passages):
            for at in range(0, len(text) - size + 1, size):
                tiles[text[at : at + size]].append((number, at))
        # What is searched for, with its places in the passages.
        self.places = []
        self.automata: list[Automaton] = []
        for tile, places in tiles.items():
            if len(places) <= TILE_PLACES:
                self._add(tile, places)
                continue
            for number, at in places:
                text, phrase = self.passages[number], PHRASE_WORDS * self.letters
                for start in range(max(0, at + size - phrase), min(at, len(text) - phrase) + 1, self.letters):
                    self._add(text[start : start + phrase], [(number, start)])
        for automaton in self.automata:
            automaton.make_automaton()

    def _add(self, text: str, places: list[tuple[int, int]]) -> None:
        if len(self.places) % AUTOMATON_PHRASES == 0:
            self.automata.append(Automaton(STORE_INTS))
        self.automata[-1].add_word(text, len(self.places))
        self.places.append((len(text), places))

    def _code(self, number: int) -> str:
        letters = []
        for i in range(self.letters):
            number, rest = divmod(number, LETTERS)
            letters.append(chr(1 + rest + LETTERS * (i > 0)))
        return "".join(letters)

    def repeated(self, words: list[bytes], doc_id: int) -> np.ndarray | None:
        """For each word, whether a phrase covers it that a smaller doc_id holds; None if there is none."""
        text, runs = self.codes.written(words), []
        for automaton in self.automata:
            # How far the text has been compared, by passage and shift.
            reached: dict[tuple[int, int], int] = {}
            for end, found in automaton.iter(text):
                size, places = self.places[found]
                start = end + 1 - size
                for number, at in places:
                    shift = start - at
                    if self.firsts[number] < doc_id and reached.get((number, shift), 0) <= start:
                        run = self._extended(text, start, self.passages[number], at, size)
                        reached[number, shift] = run[1]
                        if run[1] - run[0] >= PHRASE_WORDS * self.letters:
                            runs.append(run)
        if not runs:
            return None
        change = np.zeros(len(words) + 1, dtype=np.int64)
        bounds = np.array(runs) // self.letters
        np.add.at(change, bounds[:, 0], 1)
        np.add.at(change, bounds[:, 1], -1)
        return change.cumsum()[:-1] > 0

    def _extended(self, text: str, start: int, passage: str, at: int, size: int) -> tuple[int, int]:
        """The longest run of whole words around ``start`` on which text and passage agree."""
        if start >= at and text.startswith(passage, start - at):
            return start - at, start - at + len(passage)
        letters, end, to = self.letters, start + size, at + size
        before = _longest(min(start, at) // letters, lambda n: text[start - n * letters : start] == passage[at - n * letters : at])
        after = _longest(
            min(len(text) - end, len(passage) - to) // letters,
            lambda n: text[end : end + n * letters] == passage[to : to + n * letters],
        )
        return start - before * letters, end + after * letters


class Codes(dict):
    """Words in letters; all words of no phrase are written alike."""

    other: str

    def __missing__(self, word: bytes) -> str:
        return self.other

    def written(self, words: list[bytes]) -> str:
        return "".join(map(self.__getitem__, words))


def _without_repeats(key: tuple, docs: pa.Table, passages: pa.Table) -> pa.Table:
    block = Block(docs)
    automata = PassageAutomata(passages.column("passage").to_pylist(), passages.column("first").to_pylist())
    texts, counts, removed = [], [], []
    for doc_id, words in zip(block.ids.tolist(), block.words()):
        gone = automata.repeated(words, doc_id) if len(words) >= PHRASE_WORDS else None
        counts.append(len(words))
        removed.append(0 if gone is None else int(gone.sum()))
        kept = words if gone is None else [word for word, drop in zip(words, gone.tolist()) if not drop]
        texts.append(b" ".join(kept))
    ids = docs.column("doc_id").take(pa.array(block.order))
    texts = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.table({"doc_id": ids, "text": texts, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_phrases(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, text without repeated phrases, n_words and n_removed, for every row.

    What is left of a text are its words joined by single spaces; a null text
    has none. A null doc_id counts as the smallest. Rows with the same doc_id
    don't take phrases from each other. Other columns are ignored, and an empty
    table gives no rows.
    """
    dealt = in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), block_chars)
    blocks, same = dealt.groupBy("block"), Window.partitionBy("key")

    anchors = blocks.applyInArrow(_anchors, "key long, block int, several boolean")
    shared = anchors.withColumn("blocks", F.count("*").over(same)).where("blocks > 1 or several").select("key", "block")
    phrases = blocks.cogroup(shared.groupBy("block")).applyInArrow(_phrases, "key long, low long, block int, several boolean")
    first = F.min(F.struct("low", "block")).over(same)
    repeats = phrases.withColumn("first", first).where("low > first.low or several").select("key", "block", F.col("first.block").alias("source"))
    passages = blocks.cogroup(repeats.groupBy("source")).applyInArrow(_passages, "block int, first long, passage binary")
    return blocks.cogroup(passages.groupBy("block")).applyInArrow(
        _without_repeats, "doc_id long, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table: how many words repeat a smaller doc_id's phrases, and a hash of the rest."""
    kept = remove_repeated_phrases(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
