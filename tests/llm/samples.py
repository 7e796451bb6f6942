"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Column names that operators use for their own results.
CLASHING = "doc_id long, text string, length long, score double, failed long, removed_chars int, version int, train boolean, part int"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "tab\tand\x1cfile separator\x85next line", "naïve café 東京 😀 é", "it's  two  spaces ", "﻿mark"]


def table(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def clashing(spark: SparkSession, texts: list) -> DataFrame:
    """Odd rows: a null and a repeated doc_id, a repeated row, and columns named like results."""
    ids = [None, 1, 1, *range(3, len(texts))]
    rows = [(i, t, 7, 0.5, 9, 3, 2, True, 4) for i, t in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[-1]], CLASHING)


def prose(words: int, seed: int) -> str:
    """Pronounceable nonsense in sentences of eight words."""
    rng = random.Random(seed)
    said = ["".join(rng.choice(["ba", "do", "ki", "lu", "me", "no", "ra", "su", "ti", "vo"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 8 == 7 else w for i, w in enumerate(said))
