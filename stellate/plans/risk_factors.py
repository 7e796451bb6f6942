"""How conditions change the odds of a severe accident, by logistic regression.

The model's terms are zeros and ones, so all that a fit needs is how many rows,
and how many severe ones, each combination of terms has. Spark counts these over
the whole fact table; the combinations, whose number depends on the dimensions'
members alone, are fitted by Newton's method.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.star import Star

SEVERE = ("Severe", "Fatal")
FLAGS = ["is_night", "is_weekend"]
MEMBERS = ["weather", "road_type"]
STEPS, TOLERANCE = 100, 1e-12
RESULT = "term string, row_count bigint, odds_ratio double, odds_low double, odds_high double"


def combination_counts(rows: DataFrame, flags: list[str] = FLAGS, members: list[str] = MEMBERS) -> DataFrame:
    """Rows and severe rows for each combination of flags and members; rows with a null member are left out."""
    known = rows.dropna(subset=["severity", *members])
    severe = F.col("severity").isin(*SEVERE)
    return known.groupBy(*flags, *members).agg(F.count("*").alias("n"), F.count(F.when(severe, 1)).alias("severe"))


def logistic_fit(terms: np.ndarray, n: np.ndarray, severe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors, the intercept first, by maximum likelihood without regularisation.

    Each row of ``terms`` stands for ``n`` observations. NaN for all if the
    likelihood has no single maximum.
    """
    x = np.column_stack([np.ones(len(terms)), terms])
    unknown = np.full(x.shape[1], np.nan)
    if not n.sum() or np.linalg.matrix_rank(x) < x.shape[1]:
        return unknown, unknown
    likelihood = lambda b: float((severe * (x @ b) - n * np.logaddexp(0, x @ b)).sum())
    b = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-(x @ b)))
        information = (x * (n * p * (1 - p))[:, None]).T @ x
        # Odds that grow without end make the information vanish.
        if np.linalg.cond(information) > 1e14:
            return unknown, unknown
        step = np.linalg.solve(information, x.T @ (severe - n * p))
        # Halve a step that overshoots.
        while likelihood(b + step) < likelihood(b) - 1e-9 * abs(likelihood(b)) and np.abs(step).max() > TOLERANCE:
            step /= 2
        b = b + step
        if np.abs(step).max() < TOLERANCE * (1 + np.abs(b).max()):
            return b, np.sqrt(np.diag(np.linalg.inv(information)))
    return (b, np.sqrt(np.diag(np.linalg.inv(information)))) if np.abs(step).max() < 1e-8 else (unknown, unknown)


def risk_factors(rows: DataFrame, flags: list[str] = FLAGS, members: list[str] = MEMBERS) -> DataFrame:
    """One row per term: row_count, odds_ratio and its 95 % interval, the other terms held equal.

    Terms are the flags and, for each member column, every value but the most
    frequent one. A term whose rows all share one outcome has no finite odds:
    they are null, and its rows leave the fit.
    """
    counts = [r.asDict() for r in combination_counts(rows, flags, members).collect()]
    names = list(flags)
    for column in members:
        sizes = Counter()
        for c in counts:
            sizes[c[column]] += c["n"]
        # The most frequent value is what the others are compared with.
        usual = min(sizes, key=lambda value: (-sizes[value], value), default=None)
        names += [f"{column}={value}" for value in sorted(sizes) if value != usual]
    holds = lambda c, name: c[name] == 1 if name in flags else str(c[name.partition("=")[0]]) == name.partition("=")[2]
    terms = np.array([[holds(c, name) for name in names] for c in counts], dtype=float).reshape(len(counts), len(names))
    n, severe = (np.array([c[k] for c in counts], dtype=float) for k in ("n", "severe"))

    fitted, row_counts = np.ones(len(names), dtype=bool), terms.T @ n
    kept = n > 0
    while True:
        total, bad = terms[kept].T @ n[kept], terms[kept].T @ severe[kept]
        single = fitted & ((bad == 0) | (bad == total))
        if not single.any():
            break
        fitted &= ~single
        kept &= ~(terms[:, single] > 0).any(axis=1)
    b, errors = logistic_fit(terms[kept][:, fitted], n[kept], severe[kept])
    ratios = {i: (b[k], errors[k]) for k, i in enumerate(np.flatnonzero(fitted), 1) if np.isfinite(b[k])}
    result = []
    for i, name in enumerate(names):
        odds = [None] * 3
        if i in ratios:
            middle, error = ratios[i]
            odds = [float(np.exp(middle + z * error)) for z in (0, -1.96, 1.96)]
        result.append((name, int(row_counts[i]), *odds))
    return rows.sparkSession.createDataFrame(result, RESULT)


def severity_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of a severe or fatal accident by night, weekend, weather and road type, over the stored star."""
    return risk_factors(Star.read(spark, folder).flat())
