"""Finding and removing personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Removing these
alone may not be enough: a nickname or a street that shows up with one
person's number again and again still points to that person. So the corpus
tells how much a term reveals about a protected value: the bits of information
that seeing the term gives about the value, from the documents that hold the
value, the term, or both. Terms above the threshold are generalised wherever
they stand, also in documents without the value.

A term counts only if it shares several documents with the value. Copies of one
text count as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stellate.llm.corpus import read_documents, staged, text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts where a run of digits starts, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

MIN_DOCUMENTS = 3
# A term gives a value away if at least half of the documents with the term
# hold the value, and if it narrows the value down by this many bits.
MIN_SHARE = 0.5
MIN_BITS = 4.0
FILTER_BITS = 1 << 23
REMEMBERED_WORDS = 500_000
HELD_SUMS = 500_000

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        low = max(taken, text.rfind("@", taken, at) + 1)
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        if start < at:
            yield start, match.end()
            taken = match.end()


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every protected value, by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        if text.count(".") > 2:
            spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def as_term(word: str) -> str:
    """A word as it is counted: lower case, without outer punctuation."""
    return word.strip(".,;:!?\"'()[]{}<>|").lower()


def _hash(*parts: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def without_values(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with blanks in place of protected values, so that words beside them stand alone."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            start = max(start, at)
            parts += [text[at:start], " " * (end - start)]
            at = end
    return "".join(parts) + text[at:]


class TermKeys(dict):
    """Hashes of words as terms, remembered; 0 for words that tell nothing."""

    def __missing__(self, word: str) -> int:
        term = as_term(word)
        self[word] = key = _hash(term) if term else 0
        return key

    def of(self, text: str) -> set[int]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return set(map(self.__getitem__, set(text.split()))) - {0}


def value_keys(text: str, spans: list[tuple[str, int, int]]) -> set[int]:
    """A hash for each different protected value, however it is written."""
    plain = lambda kind, value: value.lower() if kind == "email" else re.sub(r"[^0-9.]", "", value)
    return {_hash(kind, plain(kind, text[start:end])) for kind, start, end in spans}


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("text").alias("copy"), "text")


def find_values(docs: DataFrame) -> DataFrame:
    """``copy``, a hash of the whole text, and the protected ``values`` of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values = [list(value_keys(text, personal_spans(text))) for text in texts]
            yield pa.RecordBatch.from_arrays([part.column("copy"), pa.array(values, pa.list_(pa.int64()))], ["copy", "values"])

    return _hashed(docs).mapInArrow(find, "copy long, values array<long>")


def _sorted(column: DataFrame) -> np.ndarray:
    return np.sort(column.toArrow().column(0).to_numpy())


def _among(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``held``."""
    if not len(held):
        return np.zeros(len(values), dtype=bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


class Copies:
    """How often each text occurs that occurs more than once."""

    def __init__(self, found: DataFrame):
        table = found.groupBy("copy").agg(F.count("*").alias("times")).where("times > 1").toArrow()
        copies, times = (table.column(name).to_numpy() for name in ("copy", "times"))
        order = np.argsort(copies)
        self.copies, self.times = copies[order], times[order]

    def shares(self, copies: np.ndarray) -> np.ndarray:
        """What each document adds to a count, so that all copies of a text add up to one."""
        shares, again = np.ones(len(copies)), _among(copies, self.copies)
        shares[again] = 1 / self.times[np.searchsorted(self.copies, copies[again])]
        return shares


class Sums(dict):
    """Sums of shares for keys of one or two hashes."""

    def add(self, keys: Iterable, share: float) -> None:
        for key in keys:
            self[key] = self.get(key, 0.0) + share

    def taken(self, names: list[str]) -> pa.RecordBatch:
        """The sums as a batch; none are left behind."""
        keys = np.array(list(self), dtype=np.int64).reshape(len(self), len(names))
        columns = [*map(pa.array, np.ascontiguousarray(keys.T)), pa.array(self.values(), pa.float64())]
        self.clear()
        return pa.RecordBatch.from_arrays(columns, [*names, "n"])


def count_pairs(docs: DataFrame, copies: Copies, values: np.ndarray, holders: np.ndarray) -> DataFrame:
    """``(value, term, n_both)``: how many texts hold each of ``values`` and a term. ``holders`` are the hashes of texts with values."""
    shared = docs.sparkSession.sparkContext.broadcast((copies, values, holders))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (copies, values, holders), keys, sums = shared.value, TermKeys(), Sums()
        wanted = set(values.tolist())
        for part, texts in text_slices(batches):
            hashes = part.column("copy").to_numpy()
            shares = copies.shares(hashes).tolist()
            for i in np.flatnonzero(_among(hashes, holders)):
                spans = personal_spans(texts[i])
                terms = keys.of(without_values(texts[i], spans))
                for value in wanted & value_keys(texts[i], spans):
                    sums.add(zip(repeat(value), terms), shares[i])
                    if len(sums) > HELD_SUMS:
                        yield sums.taken(["value", "term"])
        yield sums.taken(["value", "term"])

    counted = _hashed(docs).mapInArrow(count, "value long, term long, n double")
    return counted.groupBy("value", "term").agg(F.round(F.sum("n")).alias("n_both")).where(F.col("n_both") >= MIN_DOCUMENTS)


def count_terms(docs: DataFrame, copies: Copies, terms: DataFrame) -> DataFrame:
    """``(term, n_docs)``: how many texts hold each of ``terms(term)``.

    A bit for each term, a fixed number of bits in all, keeps most other words
    from leaving their task; the join then settles the rest.
    """
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[_sorted(terms.select(F.pmod("term", F.lit(FILTER_BITS)).alias("bit")).distinct())] = True
    shared = docs.sparkSession.sparkContext.broadcast((copies, np.packbits(bits)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (copies, packed), keys, sums = shared.value, TermKeys(), Sums()
        bits = np.unpackbits(packed).tobytes()
        for part, texts in text_slices(batches):
            for text, share in zip(texts, copies.shares(part.column("copy").to_numpy()).tolist()):
                terms = keys.of(without_values(text, personal_spans(text)))
                sums.add([term for term in terms if bits[term % FILTER_BITS]], share)
                if len(sums) > HELD_SUMS:
                    yield sums.taken(["term"])
        yield sums.taken(["term"])

    counted = _hashed(docs).mapInArrow(count, "term long, n double")
    return counted.groupBy("term").agg(F.round(F.sum("n")).alias("n_docs")).join(terms, "term", "left_semi")


def revealing_terms(docs: DataFrame) -> np.ndarray:
    """The hashes of all terms that give a protected value away, ascending."""
    found = staged(find_values(docs), "personal-data")
    held = found.select("copy", F.explode("values").alias("value")).distinct()
    values = held.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= MIN_DOCUMENTS)
    values = staged(values, "repeated-values")
    holders = _sorted(held.join(values, "value", "left_semi").select("copy").distinct())
    if not len(holders):
        return holders
    copies = Copies(found)
    n_texts = found.count() - int((copies.times - 1).sum())
    pairs = staged(count_pairs(docs, copies, _sorted(values.select("value")), holders), "term-pairs")
    terms = count_terms(docs, copies, pairs.select("term").distinct())
    bits = F.log2(F.col("n_both") * F.lit(n_texts) / (F.col("n_docs") * F.col("n_value")))
    revealing = pairs.join(terms, "term").join(values, "value").where(
        (F.col("n_both") >= MIN_SHARE * F.col("n_docs")) & (bits >= MIN_BITS)
    )
    return _sorted(revealing.select("term").distinct())


class TermFinder:
    """Finds every place of the terms whose hashes are in the ascending array ``revealing``."""

    def __init__(self, revealing: np.ndarray):
        self.revealing, self.keys = set(revealing.tolist()), TermKeys()

    def spans(self, text: str, values: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        text = without_values(text, values)
        if self.revealing.isdisjoint(self.keys.of(text)):
            return []
        return [("term", *m.span()) for m in re.finditer(r"\S+", text) if self.keys[m[0]] in self.revealing]


def _as_rows(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def protected_spans(docs: DataFrame) -> DataFrame:
    """doc_id, ``spans`` of protected values and ``terms``, the spans of terms that give one away.

    One row for each row of ``docs``; null texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(revealing_terms(docs))
    schema = StructType.fromDDL(f"doc_id long, spans {SPANS}, terms {SPANS}")
    kind = to_arrow_type(schema["spans"].dataType)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(shared.value)
        for part, texts in text_slices(batches):
            spans = [personal_spans(text) for text in texts]
            terms = [finder.spans(text, values) for text, values in zip(texts, spans)]
            columns = [pa.array(map(_as_rows, column), kind) for column in (spans, terms)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], schema.names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def generalise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values and revealing terms generalised in ``text``; every row and column stays."""
    shared = docs.sparkSession.sparkContext.broadcast(revealing_terms(docs))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(shared.value)
        for part, texts in text_slices(batches):
            at = part.schema.get_field_index("text")
            new = part.column(at).to_pylist()
            for i, text in enumerate(texts):
                values = personal_spans(text)
                if spans := values + finder.spans(text, values):
                    new[i] = generalise(text, spans)
            yield part.set_column(at, "text", pa.array(new, pa.string()))

    return docs.mapInArrow(rewrite, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table."""
    spans = protected_spans(read_documents(spark, folder))
    listed = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", "terms")).alias("spans"),
    )
