"""Toxic spans by a linear-chain conditional random field.

Labels mark documents, the field tags words, so training goes in two steps.
Word starts and whole words that occur mostly in toxic documents form a lexicon
of evidence, and the words with strong evidence in toxic documents become the
labelled tokens. The field learns from these how evidence and the neighbouring
tags decide a word's tag. A document's score is a logistic function of its
words' forward-backward marginals; words tagged toxic are its spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stellate.llm.corpus import in_fold, read_documents, text_slices

# The model is fitted on at most this many labelled documents, chosen by a hash
# of their doc_id. It bounds the driver's work; scoring covers every document.
MAX_TRAINING_DOCS = 5000
THRESHOLD = 0.3
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
MIN_TOXIC_DOCS = 3
MIN_EVIDENCE = 1.0
SURE_EVIDENCE = 2.5
REMEMBERED_WORDS = 500_000
TRAINING_WORDS = 25
SEGMENT_WORDS = 256
CONTEXT_WORDS = 24
OUTER_MARKS = ".,;:!?\"'()[]{}<>|#*$%&-_"


def word_features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings."""
    word = word.strip(OUTER_MARKS).lower()
    return ["=" + word] + [word[:n] for n in PREFIX_LENGTHS if len(word) >= n] if word else []


def evidence_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Features that speak for toxicity, with their shrunken log odds by document counts."""
    features = lru_cache(1 << 18)(word_features)
    distinct = lambda text: {f for word in set(text.split()) for f in features(word)}
    bad, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, toxic) if label):
        bad.update(distinct(text))
    known = {f for f, n in bad.items() if n >= MIN_TOXIC_DOCS}
    for text in (t for t, label in zip(texts, toxic) if not label):
        clean.update(distinct(text) & known)
    n_bad = int(toxic.sum())
    n_clean = len(toxic) - n_bad
    odds = {f: np.log((bad[f] / (n_bad + 1)) / ((clean[f] + 0.5) / (n_clean + 1))) * bad[f] / (bad[f] + 1) for f in known}
    return {f: float(x) for f, x in odds.items() if x > MIN_EVIDENCE}


def word_evidence(word: str, lexicon: dict[str, float]) -> float:
    return max((lexicon.get(f, 0.0) for f in word_features(word)), default=0.0)


def messages(odds: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word weights and the forward and backward messages of many chains, laid end to end.

    All chains advance together, word by word. Weights and messages are ratios
    of the toxic to the clean tag; ``transitions[i, j]`` weighs tag j after i.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    weights = np.exp(np.clip(odds, -30, 30))
    (stay, enter), (leave, remain) = np.exp(transitions)
    forward, backward = weights.copy(), np.ones_like(weights)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    for step in range(1, longest):
        at = starts[: active[step]] + step
        before = forward[at - 1]
        forward[at] *= (enter + before * remain) / (stay + before * leave)
        at = starts[: active[step]] + lengths[: active[step]] - 1 - step
        after = weights[at + 1] * backward[at + 1]
        backward[at] = (leave + after * remain) / (stay + after * enter)
    return weights, forward, backward


@dataclass
class ToxicityModel:
    """The fitted lexicon, field and document weights; its size is bounded by the training sample."""

    lexicon: dict[str, float]
    field: np.ndarray  # evidence weight, bias, and weights of the tag pairs 0-1, 1-0, 1-1
    document: np.ndarray

    def tag(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's probability of the toxic tag, for texts laid end to end.

        Long texts are handled in segments. A tag's influence fades within a
        few words, so words around a segment stand in for the rest of the text.
        """
        ends = np.cumsum(lengths)
        counts = -(-lengths // SEGMENT_WORDS)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        first, last = np.repeat(ends - lengths, counts), np.repeat(ends, counts)
        low = first + nth * SEGMENT_WORDS
        high = np.minimum(low + SEGMENT_WORDS, last)
        begin, end = np.maximum(low - CONTEXT_WORDS, first), np.minimum(high + CONTEXT_WORDS, last)
        sizes = end - begin
        places = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        odds = self.field[0] * evidence[places] + self.field[1]
        _, forward, backward = messages(odds, sizes, pair_weights(self.field))
        ratio = forward * backward
        inside = (places >= np.repeat(low, sizes)) & (places < np.repeat(high, sizes))
        return (ratio / (1 + ratio))[inside]

    def scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-document_features(chances, lengths) @ self.document))


def document_features(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: one, the expected toxic words, their share, and the largest marginal, damped."""
    features = np.zeros((len(lengths), 4))
    features[:, 0] = 1
    held = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[held]
    if len(starts):
        total = np.add.reduceat(chances, starts)
        features[held, 1] = np.log1p(total)
        features[held, 2] = np.sqrt(total / lengths[held])
        features[held, 3] = np.maximum.reduceat(chances, starts)
    return features


def pair_weights(field: np.ndarray) -> np.ndarray:
    return np.array([[0.0, field[2]], [field[3], field[4]]])


def fit_field(evidence: np.ndarray, tags: np.ndarray, lengths: np.ndarray, steps: int = 80) -> np.ndarray:
    """The field's weights by gradient ascent on the likelihood of the tags."""
    follows = np.ones(len(tags), dtype=bool)
    follows[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(follows)
    a, b = tags[later - 1], tags[later]
    seen = np.array([(evidence * tags).sum(), tags.sum(), ((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()])
    field, speed = np.array([1.0, -3.0, 0.0, 0.0, 0.0]), np.zeros(5)
    for _ in range(steps):
        pairs = pair_weights(field)
        weights, forward, backward = messages(field[0] * evidence + field[1], lengths, pairs)
        chance = forward * backward / (1 + forward * backward)
        before, after = forward[later - 1], weights[later] * backward[later]
        (stay, enter), (leave, remain) = np.exp(pairs)
        joint = np.array([after * enter, before * leave, before * after * remain])
        joint = (joint / (stay + joint.sum(axis=0))).sum(axis=1)
        slope = (seen - np.array([(evidence * chance).sum(), chance.sum(), *joint])) / (tags.sum() + 1) - 0.01 * field
        speed = 0.8 * speed + slope
        field = field + 0.1 * speed
    return field


def fit_document_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-3] + [0.05] * (features.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (toxic - p) - penalty @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + penalty, slope)
    return weights


def text_evidence(texts: list[str], lexicon: dict[str, float], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The evidence of all words of the texts, end to end, and the texts' word counts."""
    parts = []
    for text in texts:
        words = text.split()
        new = set(filterfalse(known.__contains__, words))
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set(words)
        known.update((word, word_evidence(word, lexicon)) for word in new)
        parts.append(np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words)))
    return np.concatenate(parts) if parts else np.zeros(0), np.array([len(p) for p in parts], dtype=np.int64)


def _fit_tagger(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    lexicon = evidence_lexicon(texts, toxic)
    evidence, lengths = text_evidence(texts, lexicon, {})
    tags = ((evidence >= SURE_EVIDENCE) & np.repeat(toxic == 1, lengths)).astype(np.float64)
    # Short stretches with some evidence teach the field; the rest is uniform.
    whole = len(evidence) // TRAINING_WORDS * TRAINING_WORDS
    stretches = evidence[:whole].reshape(-1, TRAINING_WORDS)
    chosen = stretches.any(axis=1)
    if not chosen.any():
        return ToxicityModel(lexicon, np.array([1.0, -6.0, 0.0, 0.0, 0.0]), np.zeros(4))
    sizes = np.full(int(chosen.sum()), TRAINING_WORDS)
    field = fit_field(stretches[chosen].ravel(), tags[:whole].reshape(-1, TRAINING_WORDS)[chosen].ravel(), sizes)
    return ToxicityModel(lexicon, field, np.zeros(4))


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fits lexicon, field and document weights.

    The document weights are fitted on marginals from taggers that have not
    seen the document: each half of the texts is tagged by the other half's.
    Without both labels every text gets the same score, the share of toxic ones;
    without any labelled text that is zero.
    """
    toxic = np.asarray(toxic, dtype=np.float64)
    features = np.zeros((len(texts), 4))
    features[:, 0] = 1
    half = np.arange(len(texts)) % 2 == 0
    for part in (half, ~half):
        tagger = _fit_tagger([t for t, p in zip(texts, part) if not p], toxic[~part])
        evidence, lengths = text_evidence([t for t, p in zip(texts, part) if p], tagger.lexicon, {})
        features[part] = document_features(tagger.tag(evidence, lengths), lengths)
    model = _fit_tagger(texts, toxic)
    model.document = fit_document_weights(features, toxic)
    if not len(toxic):
        model.document[0] = -100.0
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fits the model on documents that ``labels(doc_id, toxic)`` marks 0 or 1, at most ``max_docs`` of them."""
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit_toxicity([r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``, the (start, end) code points of words tagged toxic.

    Only ``text`` is looked at; null counts as empty, and an empty text gets
    the score of a text without evidence. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "toxic_spans")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for part, texts in text_slices(batches):
            evidence, lengths = text_evidence(texts, model.lexicon, known)
            chances = model.tag(evidence, lengths)
            scores = model.scores(chances, lengths)
            spans = [[] for _ in texts]
            ends = np.cumsum(lengths)
            tagged = np.flatnonzero(chances >= 0.5)
            owners = np.searchsorted(ends, tagged, side="right")
            for owner in np.unique(owners).tolist():
                places = [m.span() for m in re.finditer(r"\S+", texts[owner])]
                nth = tagged[owners == owner] - (ends[owner] - lengths[owner])
                spans[owner] = [{"start": places[i][0], "end": places[i][1]} for i in nth.tolist()]
            columns = [*part.columns, pa.array(scores), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "score", "toxic_spans"])

    added = StructType.fromDDL("score double, toxic_spans array<struct<start:int,end:int>>")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added.fields]))


def held_out_fold() -> Column:
    """Whether a row's doc_id belongs to the quarter of documents that measures the model instead of training it."""
    return in_fold("doc_id", 4, 2)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their own columns."""
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    kept = score_toxicity(rows, model).where(F.col("score") < threshold)
    return kept.select(*[F.col(c if c == "text" else f"others.`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table: doc_id, held_out, score, predicted, toxic_spans."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out_fold())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )
