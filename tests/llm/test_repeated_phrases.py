"""Repeated phrases against a plain comparison of all phrases. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from stellate.llm import repeated_phrases as rp
from stellate.llm.blocks import Block
from tests.llm.samples import ODD_TEXTS, clashing, prose, table


def plain(texts: dict[int, str]) -> dict[int, tuple]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    phrases = {i: [tuple(w[k : k + 13]) for k in range(len(w) - 12)] for i, w in words.items()}
    first: dict[tuple, int] = {}
    for i in sorted(phrases):
        for phrase in phrases[i]:
            first.setdefault(phrase, i)
    result = {}
    for i, w in words.items():
        gone = {k + j for k, phrase in enumerate(phrases[i]) if first[phrase] < i for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        result[i] = kept, len(w), len(gone)
    return result


def shared_texts() -> list:
    rng = random.Random(5)
    pieces = [prose(n, n) for n in (12, 13, 14, 40, 90)]
    mixed = [" ".join([prose(rng.randint(0, 40), 100 + i), rng.choice(pieces), prose(rng.randint(0, 9), 200 + i), rng.choice(pieces)]) for i in range(60)]
    return [*ODD_TEXTS, *mixed, mixed[0], mixed[0], "ba " * 80, "ba " * 30, "\x1c".join(["a b"] * 20), "\n".join(pieces[3].split()), prose(9000, 1) + pieces[2]]


@pytest.mark.parametrize("block_chars", [1 << 20, 2000])
def test_equals_a_comparison_of_all_phrases(spark, block_chars):
    texts = shared_texts()
    rows = rp.remove_repeated_phrases(table(spark, texts), block_chars).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in rows} == plain(dict(enumerate(texts)))


@pytest.mark.parametrize("places", [20, 0])
def test_automata_share_many_phrases_and_words(monkeypatch, places):
    monkeypatch.setattr(rp, "TILE_PLACES", places)
    monkeypatch.setattr(rp, "AUTOMATON_PHRASES", 3)
    monkeypatch.setattr(rp, "LETTERS", 7)
    passage = [f"w{i}".encode() for i in range(60)]
    automata = rp.PassageAutomata([b" ".join(passage)], [3])
    assert len(automata.automata) >= 3 and automata.letters == 3
    text = [b"x", *passage[7:25], b"y", *passage[40:52]]
    assert automata.repeated(text, 4).tolist() == [False] + [True] * 18 + [False] * 13
    assert automata.repeated(text, 3) is None
    for start in range(48):
        found = automata.repeated([*passage[start : start + 13], b"x"], 4)
        assert found.tolist() == [True] * 13 + [False]
        assert automata.repeated([*passage[start : start + 12], b"x"], 4) is None


def test_word_hashes_tell_words_apart():
    texts = ["ab ba  a\tb", "", None, "ab", "x" * 70_000 + " y", "ab"]
    block = Block(pa.table({"doc_id": pa.array([3, 1, 2, 5, 4, None], pa.int64()), "text": texts}))
    words = [word for text in block.words() for word in text]
    hashes = block.hashed().tolist()
    assert [w[:2] for w in words] == [b"ab", b"ab", b"ba", b"a", b"b", b"xx", b"y", b"ab"]
    assert len(set(hashes)) == len(set(words)) and block.lengths.tolist() == [1, 0, 0, 4, 2, 1]
    assert all((a == b) == (x == y) for a, x in zip(words, hashes) for b, y in zip(words, hashes))


def test_odd_rows_and_empty_tables(spark):
    text = prose(30, 3)
    odd = rp.remove_repeated_phrases(clashing(spark, [text, text, text, text])).collect()
    assert sorted((r["doc_id"] is not None, r["n_removed"]) for r in odd) == [(False, 0)] + [(True, 30)] * 4
    assert rp.remove_repeated_phrases(table(spark, [])).count() == 0
    assert rp.remove_repeated_phrases(table(spark, [None])).collect()[0]["text"] == ""
