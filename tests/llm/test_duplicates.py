"""Near-duplicate groups and repeated lines."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stellate.llm import line_dedup, simhash
from stellate.llm.blocks import Block
from stellate.llm.components import connected_components
from tests.llm.samples import ODD_TEXTS, clashing, prose, table


def brute_components(texts: list) -> list[int]:
    prints = np.array([simhash.fingerprint(t or "") for t in texts], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.MAX_BITS
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(texts))]
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    base = [prose(200, i) for i in range(12)]
    edited = [t.replace("ba", "bo", 1) for t in base] + [t + " end" for t in base]
    texts = [*ODD_TEXTS, *base, *edited, *base[:3]]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == brute_components(texts)
    assert rows[0]["fingerprint"] == "0" * 16


def test_every_close_pair_shares_an_anchor():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 62, 300)
    for bits in (1, 2, 3):
        for value in prints:
            other = value
            for b in rng.choice(64, bits, replace=False):
                other ^= np.int64(np.uint64(1) << np.uint64(b))
            part = lambda x, shift: set(simhash.nearby_anchors(np.array([(x >> shift) & ((1 << 31) - 1)]))[0]) - {-1}
            assert any(part(value, s) & part(other, s) for s in simhash.PART_SHIFTS)


def test_components_of_chains_loops_and_no_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (102, 101), (101, 102)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in range(61)} == {0}
    assert found[101] == found[102] == 101
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = prose(200, 1)
    docs = table(spark, [prose(200, 2), text, text, text + " end"])
    kept = simhash.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
    assert simhash.keep_first_of_each(table(spark, [])).count() == 0
    odd = clashing(spark, ODD_TEXTS)
    assert simhash.keep_first_of_each(odd).columns == odd.columns


def test_no_table_of_fingerprints_or_links_is_broadcast(spark):
    base = [prose(200, i) for i in range(8)]
    docs = table(spark, base + [t + " end" for t in base])
    runs = spark._jsparkSession.sharedState().statusStore()
    before = runs.executionsCount()
    assert simhash.near_duplicates(docs).count() == 16
    assert simhash.keep_first_of_each(docs).count() == 8
    new = runs.executionsList(before, 1000)
    plans = [new.apply(i).physicalPlanDescription() for i in range(new.size())]
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("BroadcastExchange" in p for p in plans)


def test_later_copies_of_a_passage_are_cut_and_the_rest_stays(spark):
    shared = prose(60, 9)
    texts = [f"{prose(30, i)} {shared} {prose(30, 50 + i)}" for i in range(4)] + [f"Alone.\n{shared}\nAt the end."]
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert found[0]["text"] == texts[0]
    for i in range(1, 5):
        assert shared[60:-60] not in found[i]["text"]
        assert found[i]["removed_chars"] == len(texts[i]) - len(found[i]["text"])
    assert found[2]["text"].startswith(prose(24, 2)) and "At the end." in found[4]["text"]


def test_passages_without_punctuation_are_cut_wherever_they_were_pasted(spark):
    plain = lambda words, seed: prose(words, seed).replace(".", "")
    shared, same = plain(60, 9), " ".join(["lu"] * 100)
    texts = [f"{plain(30 + i, i)} {shared} {plain(30, 50 + i)} {same} {plain(20, 80 + i)}" for i in range(3)]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert rows[0].startswith(texts[0][:-len(plain(20, 80)) - 200]) and rows[0].endswith(plain(20, 80))
    for i in (1, 2):
        assert shared[60:-60] not in rows[i] and "lu " * 20 not in rows[i]
        assert rows[i].startswith(plain(30 + i, i)) and rows[i].endswith(plain(20, 80 + i))


def test_long_runs_of_short_lines_are_cut_to_their_ends(spark):
    shared = "".join(f"{word}\n" for word in prose(80, 4).replace(".", "").split())
    rows = line_dedup.remove_repeated_lines(table(spark, [f"One.\n{shared}Two.", f"Three.\n{shared}Four."])).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: f"One.\n{shared}Two.", 1: "Three.\nFour."}


def test_line_dedup_keeps_odd_rows_and_short_repeats(spark):
    docs = table(spark, [*ODD_TEXTS, "Thanks.\nBye.", "Thanks.\nBye."])
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [rows[i] for i in range(len(rows))] == [*ODD_TEXTS, "Thanks.\nBye.", "Thanks.\nBye."]
    assert line_dedup.remove_repeated_lines(table(spark, [])).count() == 0
    assert line_dedup.remove_repeated_lines(clashing(spark, ODD_TEXTS)).count() == len(ODD_TEXTS) + 1


def plain_dedup(texts: list, length: int = 120) -> list:
    """The same rule word by word: lines begin at window minima and after line feeds."""
    first, runs = {}, []
    for doc, text in enumerate(texts):
        text = text or ""
        words = [(m.start(), m.group().encode()) for m in re.finditer(r"[^ \t-\r]+", text)]
        hashes = Block(pa.table({"doc_id": [0], "text": [text]})).hashed().tolist()
        windows = [range(i, i + 9) for i in range(len(words) - 8)]
        lines = {i for w in windows for i in w if hashes[i] == min(hashes[j] for j in w)} | {0}
        lines |= {i for i in range(1, len(words)) if "\n" in text[words[i - 1][0] : words[i][0]]}
        at = lambda i: words[i][0] if i < len(words) else len(text)
        lines = sorted(lines | {len(words)}) if words else []
        for a in lines:
            for b in lines:
                if at(b) - at(a) >= length:
                    inner = [c for c in lines if a < c < b]
                    if not any(at(c) - at(a) >= length for c in inner) or not any(at(b) - at(c) >= length for c in inner):
                        key = tuple(w for _, w in words[a:b])
                        first.setdefault(key, (doc, at(a), at(b) - at(a)))
                        runs.append((doc, at(a), at(b), key))
    gone = [set() for _ in texts]
    for doc, a, b, key in sorted(runs, key=lambda r: r[:3]):
        where, start, size = first[key]
        if doc > where or a >= start + b - a:
            gone[doc] |= set(range(a, b))
    return [text and "".join(c for i, c in enumerate(text) if i not in gone[doc]) for doc, text in enumerate(texts)]


@pytest.mark.parametrize("block_chars", [1 << 20, 1500])
def test_line_dedup_equals_a_plain_version(spark, block_chars):
    rng = random.Random(7)
    shared = [prose(40, 1), prose(25, 2).replace(".", ""), "naïve 東京 " * 30, "\n".join(prose(50, 3).split()), prose(300, 4)]
    texts = [*ODD_TEXTS]
    for i in range(40):
        texts.append(rng.choice([" ", "\n", "  "]).join([prose(rng.randint(1, 40), 90 + i), rng.choice(shared), prose(rng.randint(1, 9), 400 + i), rng.choice(shared)]))
    texts += [shared[4], shared[4] + "\n", f" {shared[4]}", "ba " * 200]
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(table(spark, texts), block_chars=block_chars).collect()}
    expected = plain_dedup(texts)
    assert [rows[i]["text"] for i in range(len(texts))] == expected
    assert [rows[i]["removed_chars"] for i in rows] == [len(texts[i] or "") - len(expected[i] or "") for i in rows]
    assert sum(r["removed_chars"] > 0 for r in rows.values()) > 30


def test_fingerprints_of_a_block_need_little_memory_beside_its_text():
    rng = np.random.default_rng(5)
    # Made-up words, about 8 million characters in 400 documents.
    words = np.array([f"{n:x}" for n in rng.integers(1 << 16, 1 << 24, 5000)])
    texts = [" ".join(words[rng.integers(0, len(words), 3000)]) for _ in range(400)]
    docs = pa.table({"doc_id": range(400), "text": texts})
    find = line_dedup._fingerprints(line_dedup.MIN_RUN_CHARS)
    tracemalloc.start()
    try:
        found = find((pa.scalar(0),), docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(found.column("doc").to_pylist()) == set(range(400))
    assert most < 8 * sum(map(len, texts)), most / sum(map(len, texts))
