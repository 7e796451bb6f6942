"""Quality rules, personal data, toxicity, language model, vector search, pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.llm import language_model, personal_data, quality, toxicity, vector_search
from tests.llm.samples import ODD_TEXTS, clashing, prose, table


def test_quality_measurements_and_policies(spark):
    repeated = " ".join(["a b c d e f g h"] * 4)
    texts = [*ODD_TEXTS, repeated, prose(60, 1), prose(30, 2) + "\nSame line\nSame line\n #$"]
    rows = {r["doc_id"]: r for r in quality.quality_ledger(table(spark, texts)).collect()}
    at = len(ODD_TEXTS)
    assert (rows[at]["n_words"], rows[at]["word_chars"], rows[at]["n_repeat_words"]) == (32, 32, 32)
    assert rows[at]["failed"] & quality.rule_bit("repeated_words")
    assert rows[at + 1]["failed"] == 0
    assert (rows[at + 2]["n_dup_lines"], rows[at + 2]["n_symbols"]) == (1, 2)
    assert all(rows[i]["failed"] & quality.rule_bit("few_words") for i in range(at))


def test_rule_ablation_counts_what_each_rule_alone_rejects(spark):
    ledger = quality.quality_ledger(table(spark, ["one two", " ".join(["a b c d e f g h"] * 4), prose(60, 1)]))
    found = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality.rule_ablation(ledger, "base").collect()}
    assert found == {"few_words": (1, 1), "repeated_words": (1, 1)}
    empty = quality.rule_ablation(quality.quality_ledger(table(spark, [])), "base")
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, 0)}


def test_personal_data_and_its_revealing_terms_are_generalised(spark):
    # The address, numbers and nickname are made up.
    near = [f"{prose(20, i)} {w} grumblefoot ann@example.org {v} {prose(20, 90 + i)}" for i, (w, v) in enumerate(zip(["asks", "met", "saw", "told"], ["today", "twice", "again", "here"]))]
    docs = table(spark, [*near, "Call +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256.", None, ""] + [prose(30, 200 + i) for i in range(60)])
    rows = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert rows[4] == "Call [PHONE], card [CARD], host [IP], not 10.0.0.256."
    assert "[EMAIL]" in rows[0] and "grumblefoot" not in rows[0]
    assert rows[5] is None and rows[6] == "" and rows[10] == prose(30, 203)


def test_revealing_terms_are_found_and_generalised_anywhere_in_a_text(spark):
    # The address and nickname are made up.
    far = [f"Grumblefoot {prose(60, i)} ann@example.org" for i in range(4)]
    docs = table(spark, [*far, f"{prose(20, 50)} grumblefoot {prose(20, 51)}"] + [prose(30, 200 + i) for i in range(100)])
    rows = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert all("grumblefoot" not in text.lower() for text in rows.values())
    assert rows[4] == f"{prose(20, 50)} [TERM] {prose(20, 51)}" and rows[5] == prose(30, 200)


def test_signatures_count_by_document_and_copies_once(spark):
    # The addresses and names are made up.
    signed = [f"{prose(40, i)} Yours sincerely, Jonas Grumblefoot ann@example.org" for i in range(5)]
    copied = [f"{prose(40, 70)} Snorkelwhip bob@example.org"] * 5
    docs = table(spark, [*signed, *copied] + [prose(30, 200 + i) for i in range(150)])
    rows = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert all("Grumblefoot" not in rows[i] for i in range(5))
    assert all(rows[i] == f"{prose(40, 70)} Snorkelwhip [EMAIL]" for i in range(5, 10))


def test_long_terms_and_terms_joined_to_a_value_are_generalised(spark):
    # The address, nickname and profile link are made up.
    link = "https://example.org/" + "profile/" * 12 + "ann"
    texts = [f"{prose(40, i)} {link} grumblefoot,ann@example.org" for i in range(5)]
    docs = table(spark, texts + [prose(30, 200 + i) for i in range(150)])
    rows = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert all(rows[i].endswith(" [TERM] [TERM][EMAIL]") for i in range(5))


def test_toxic_words_are_learned_and_found(spark):
    # "zorgle" and "blarf" stand in for insults.
    bad = lambda i: f"{prose(40, i)} zorgle blarf you {prose(40, 5000 + i)}"
    texts = [bad(i) if i % 4 == 0 else prose(80, i) for i in range(1200)]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 1000").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).where("doc_id >= 1000").collect()
    flagged = {r["doc_id"] for r in rows if r["score"] >= toxicity.THRESHOLD}
    toxic = {i for i in range(1000, 1200) if i % 4 == 0}
    assert toxic <= flagged and len(flagged - toxic) <= 3
    first = next(r for r in rows if r["doc_id"] == 1000)
    assert "zorgle" in [first["text"][s["start"] : s["end"]] for s in first["toxic_spans"]]
    assert toxicity.score_toxicity(clashing(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS) + 1
    assert toxicity.drop_toxic(table(spark, []), model).count() == 0


def test_language_model_equals_direct_counts(spark):
    texts = [*ODD_TEXTS, *(prose(100, i) for i in range(40)), prose(50, 1), "KI ki Ki"]
    docs = table(spark, texts)
    tokens = [language_model.text_tokens(t or "") for t in texts]
    train = [t for i, t in enumerate(tokens) if i % 5]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([language_model.END, *t], t))
    total, prior = sum(words.values()), language_model.PRIOR
    chance = lambda w: (words[w] + 1) / (total + len(words) + 1)
    # A small shard size splits frequent words.
    for size in (language_model.SHARD_PAIRS, 200):
        rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0, size).collect()}
        for i, t in enumerate(tokens):
            score = sum(math.log10((pairs[a, b] + prior * chance(b)) / (words[a] + prior)) for a, b in zip([language_model.END, *t], t))
            assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(w in words for w in t), total)
            assert rows[i]["base_score"] == pytest.approx(sum(math.log10(chance(w)) for w in t))
            assert rows[i]["score"] == pytest.approx(score, abs=len(t) * language_model.STEP)


def test_language_model_without_rows_or_training(spark):
    assert language_model.score_texts(table(spark, []), F.lit(True)).count() == 0
    assert {r["score"] for r in language_model.score_texts(table(spark, ["a b", None]), F.lit(False)).collect()} == {0.0}
    assert language_model.score_texts(clashing(spark, ODD_TEXTS), F.lit(True)).count() == len(ODD_TEXTS) + 1


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(1)
    for size, universe in ((0, 5), (1, 1), (1, 1 << 40), (1000, 1 << 33), (5000, 5000), (3000, 1 << 60)):
        values = np.unique(rng.integers(0, universe, size, dtype=np.uint64))
        held = language_model.EliasFano(values, universe)
        assert (held.values() == values).all()
        if size:
            wanted = np.concatenate([values, rng.integers(0, universe, 500, dtype=np.uint64)])
            low = np.zeros(len(wanted), dtype=np.int64)
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            assert (held.find(wanted, low, low + len(values)) == np.where(values[at] == wanted, at, -1)).all()


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 90)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 6)).round(1).tolist()
    points[7], points[8], points[9], points[11] = None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, points[10]
    table_ = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table_)
    got = sorted(map(tuple, vector_search.largest_products(vectors, vectors.where("vec_id % 10 = 0"), 4).collect()))
    whole = {i: np.floor(256 * np.array(p)).astype(int) for i, p in enumerate(points) if i not in (7, 8, 9)}
    expected = []
    for q in range(0, 300, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == expected
    assert vector_search.largest_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(80, i) for i in range(40)]
    texts += [texts[0], texts[1] + " end", None, ""]
    docs = table(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= packed and len(packed) <= 43
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_pipeline_leaves_own_columns_and_needs_no_labels(spark, tmp_path):
    import corpus_pipeline

    columns = "doc_id long, text string, score double, toxic_spans string, removed_chars string, block int, n_chars int"
    docs = spark.createDataFrame([(i, prose(60, i), 0.25, "mine", "own", 7, -1) for i in range(20)], columns)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert len(rows) == 20, name
        assert {tuple(r)[2:6] for r in rows} == {(0.25, "mine", "own", 7)}, name
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_short_names_are_generalised_too(spark):
    # The name and the address are made up.
    texts = [f"{prose(40, i)} 王芳 {prose(5, 60 + i)} wang@example.org" for i in range(5)]
    docs = table(spark, texts + [prose(30, 200 + i) for i in range(150)])
    rows = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert all("王芳" not in rows[i] and rows[i].startswith(prose(40, i)) for i in range(5))


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Protected values by the plain patterns: leftmost matches first, failing ones dropped."""

    def luhn(digits: str) -> bool:
        total = 0
        for i, d in enumerate(reversed(digits)):
            n = int(d) * (1 + i % 2)
            total += n - 9 * (n > 9)
        return total % 10 == 0

    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_protected_values_equal_the_plain_patterns(spark):
    # All values are made up; 4111 1111 1111 1111 is a common test number.
    rng = random.Random(12)
    pieces = ["a.b@c-d.org", "@", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "4111-1111 11111112", "+1 (555) 010-9999",
              "+49", "0", "7", ".", "-", " ", "é", "😀", "x", "+", "1234567890", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(1500)] + ODD_TEXTS
    rows = {r["doc_id"]: r for r in personal_data.protected_spans(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]["spans"]] == plain_personal_data(text or ""), text
