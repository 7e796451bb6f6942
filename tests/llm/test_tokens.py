"""Encoders against their libraries, token files, packing."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stellate.llm import byte_bpe, encoding, packing, token_files
from tests.llm.samples import ODD_TEXTS, clashing, prose, table

TEXTS = [*ODD_TEXTS, prose(5000, 1), "x" * 3000, prose(40, 2), prose(40, 2), "don't\r\nSTOP  now\n", "<|endoftext|> in a text"]
TEXTS.append("the\x01mark \x01 in words \u0301of its own")
TEXTS.append("O'Neill's 'tis DON'T a_b__c x²½3 1,234.50 ÇÀ×ß÷Ž İstanbul ΣΑΣ ªº ёлка かがガ。漢字、“no”… e\u0301té")


def library_ids(file_name: str, end: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], dtype="<u4") for t in TEXTS]


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(spark):
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    ranks = {token: i for i, token in enumerate(vocabulary)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_bpe.encode_and_decode(table(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i]["ids"], dtype="<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    found = byte_bpe.PerfectHash(keys)
    assert found.find(keys) == list(range(5000))
    assert sorted(found.index.tolist()) == list(range(5000))
    assert found.find([b"missing", b""]) == [-1, -1]


def test_token_files_hold_all_ids_in_document_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, TEXTS).repartition(3), path)
    start = 0
    rows = sorted(token_files.read_token_positions(spark, path).collect())
    for i, (row, ids) in enumerate(zip(rows, library_ids(token_files.TOKENIZER_FILE, 0), strict=True)):
        assert tuple(row) == (i, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def check_packing(pieces: list, ids_by_doc: dict[int, np.ndarray], room: int) -> int:
    """Asserts that the pieces tile documents and sequences; returns the number of sequences."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(docs) == set(ids_by_doc)
    for doc_id, ids in ids_by_doc.items():
        at = 0
        for p in sorted(docs[doc_id], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= room
    return len(sequences)


def test_packing_places_every_token_once(spark):
    ids = library_ids(packing.TOKENIZER_FILE, 1)
    rows = packing.pack_documents(table(spark, TEXTS)).collect()
    n = check_packing(rows, dict(enumerate(ids)), packing.SEQUENCE_TOKENS)
    assert n <= -(-sum(map(len, ids)) // packing.SEQUENCE_TOKENS) + 1


def first_fit(sizes: list[int], room: int) -> int:
    """Sequences that first-fit decreasing needs."""
    left: list[int] = []
    for size in sorted(sizes, reverse=True):
        at = next((i for i, space in enumerate(left) if space >= size), None)
        if at is None:
            left.append(room - size)
        else:
            left[at] -= size
    return len(left)


def test_planned_patterns_cover_the_histogram_with_few_sequences():
    rng = np.random.default_rng(5)
    sizes, counts = np.arange(1, 129), rng.integers(0, 40, 128)
    plan = packing.plan_patterns(sizes, counts, 128)
    assert (sum(use * pattern for pattern, use in plan) == counts).all()
    assert all((pattern * sizes).sum() <= 128 for pattern, _ in plan)
    assert sum(use for _, use in plan) <= 1.01 * first_fit(np.repeat(sizes, counts).tolist(), 128)


@pytest.mark.parametrize("job", [packing.pack_documents, byte_bpe.encode_and_decode])
def test_odd_and_empty_tables(spark, job):
    assert job(table(spark, [])).count() == 0
    assert job(clashing(spark, ODD_TEXTS)).count() == len(ODD_TEXTS) + 1


def test_words_are_encoded_alike_after_the_memory_is_cleared(monkeypatch):
    definition = encoding.tokenizer_definition(packing.TOKENIZER_FILE)
    whole = encoding.text_encoder(definition, encoding.BareEncoder).encode(prose(500, 3))
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    small = encoding.BareEncoder(encoding.text_encoder(definition, encoding.BareEncoder).encode_new)
    assert b"".join(small.encode(line) for line in prose(500, 3).split(" ")) == whole
