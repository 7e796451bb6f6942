"""Conversation repair against all possible edits of short conversations. All turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from stellate.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(turns: str) -> tuple[int, str]:
    """Tries every edit of every turn, with up to two insertions at each place."""
    best = (10**9, "")
    inserted = ["", "u", "a", "ua", "au"]
    for before in product(inserted, repeat=len(turns) + 1):
        for edits in product("DKRr", repeat=len(turns)):
            roles, audit, price = "", "", 0
            for i, more in enumerate(before):
                roles, audit, price = roles + more, audit + "I" * len(more), price + 5 * len(more)
                if i < len(turns):
                    edit, turn = edits[i], turns[i]
                    if edit != "D" and turn == "-":
                        break
                    price += {"D": 2, "K": 0, "R": 1, "r": 1}[edit] + 5 * (edit != "D" and turn.isupper())
                    roles += {"D": "", "K": turn.lower(), "R": "u", "r": "a"}[edit]
                    audit += edit.upper()
            else:
                if SOUND.fullmatch(roles):
                    best = min(best, (price, audit))
    return best


def test_search_equals_all_edits():
    shapes = ["".join(s) for n in range(4) for s in product("suaxUA-", repeat=n)]
    for shape in random.Random(1).sample(shapes, 60) + ["", "s", "uaua"[:3], "aaa", "sss", "-", "UAU"]:
        assert c.cheapest_edits(shape) == brute_force(shape), shape


def test_blocks_chained_equal_one_search():
    rng = random.Random(2)
    for _ in range(60):
        turns = "".join(rng.choice("suaxUA-uauaua") for _ in range(rng.randint(4, 24)))
        cuts = sorted(rng.sample(range(1, len(turns)), 2))
        parts = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        tables = [{(s, e): c.cheapest_edits(p, s, (e,)) for s in c.STATES for e in c.STATES} for p in parts]
        tables = [{k: v for k, v in t.items() if v[0] < float("inf")} for t in tables]
        assert "".join(edits for _, edits in c.chained(tables)) == c.cheapest_edits(turns)[1]


def plain_report(turns: list[tuple]) -> tuple:
    """The same report for one conversation, from its (turn, role, text) in order."""
    shape, seen, faults, roles = "", set(), [], [r[:1] if r else "" for _, r, _ in turns]
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        letter = role[0] if role and role[0] in "sua" else "x"
        shape += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    price, audit = c.cheapest_edits(shape)
    lines, at, last = [], 0, ""
    for edit in audit:
        needed = "assistant" if last == "u" else "user"
        if edit in "KR":
            lines.append((turns[at][1] if edit == "K" else needed) + ":" + turns[at][2])
        elif edit == "I":
            lines.append(needed + ":")
        at += edit != "I"
        last = lines[-1][0] if lines else ""
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, price, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block", [512, 3])
def test_report_equals_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(c, "BLOCK_TURNS", block)
    rng = random.Random(3)
    talks = {None: [(0, "user", "No id.")]}
    for i in range(40):
        texts = ["Hi there.", "How?", "Cut off", "", " \n", "naïve 東京!", "Two\nlines. ", "\x1f"]
        roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
        rows = [(t if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 30))]
        talks[i] = sorted(rows + rows[:1], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    talks[50] = [(None, None, None), (None, "user", None), (3, None, "Who speaks?")]
    rows = [(i, *row, "clash", "clash") for i, turns in talks.items() for row in turns]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*talks, 99]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in c.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert found == {i: plain_report(turns) for i, turns in talks.items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert c.repair_report(empty, empty).count() == 0
