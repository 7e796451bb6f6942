"""Whitening embeddings with an exact covariance from bit planes.

Every number is turned into an integer. The integers of a batch of vectors are
shifted to start at zero and cut into bit planes: one machine word holds the
same bit of the same dimension for 64 vectors. The product of two dimensions,
summed over the vectors, is then a sum of popcounts of ANDed planes, each
weighted by the planes' powers of two. These sums are exact, so they add up to
the same covariance however the vectors are spread over tasks, and it is centred
in integers before any rounding.

What reaches the driver depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.corpus import staged

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Bytes of bit planes held at once.
PLANE_BYTES = 32 << 20
# Larger numbers would not leave room for exact sums of products.
LARGEST = 2.0**35
# Variance below this share of the largest is rounding, not a direction.
FLAT = 1e-12


def whole_numbers(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """vec_id and ``x``, the integers floor(scale * entry) + offset.

    Vectors that are null or empty, hold null or non-finite entries, or entries
    of 2^35 and more take no part. If sizes differ, only vectors of the most
    common size do (the larger one, if two are as common).
    """
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)) & ~F.isnan(v))
    whole = vectors.where("embedding is not null and size(embedding) > 0").where(usable)
    sizes = whole.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    size = sizes.agg(F.max_by("size", F.struct("n", "size"))).first()[0] or 0
    return whole.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(entry, lambda v: F.floor(v * scale) + offset).alias("x"),
    )


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-empty bit planes of non-negative columns, with each plane's column and weight.

    A plane is a row of 64-bit words; padding bits are zero.
    """
    planes, columns, weights = [], [], []
    for bit in range(int(x.max(initial=0)).bit_length()):
        packed = np.packbits(((x >> bit) & 1).astype(np.uint8), axis=0).T
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
        held = np.flatnonzero(packed.any(axis=1))
        planes.append(np.ascontiguousarray(packed[held]).view(np.uint64))
        columns.append(held)
        weights.append(np.full(len(held), bit))
    if not planes:
        return np.zeros((0, 1), np.uint64), np.zeros(0, int), np.zeros(0, int)
    return np.concatenate(planes), np.concatenate(columns), np.concatenate(weights)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, as Python integers."""
    dims = x.shape[1]
    low = x.min(axis=0)
    shifted = x - low
    planes, columns, weights = bit_planes(shifted)
    total = np.zeros((dims, dims), dtype=object)
    for i in range(len(planes)):
        common = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64)
        # At most 2^16 rows and a plane for each bit: float64 holds these sums
        # exactly up to 2^53; wider columns are summed as Python integers.
        if weights[-1] < 30:
            row = np.bincount(columns[i:], common * 2.0 ** weights[i:], minlength=dims).astype(np.int64).astype(object)
        else:
            row = np.zeros(dims, dtype=object)
            np.add.at(row, columns[i:], common.astype(object) * np.array([1 << int(w) for w in weights[i:]], dtype=object))
        # A pair of different planes counts for both orders.
        own = int(common[0]) << int(weights[i])
        total[columns[i]] += row * (1 << int(weights[i]))
        total[:, columns[i]] += row * (1 << int(weights[i]))
        total[columns[i], columns[i]] -= own << int(weights[i])
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(name))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with per-dimension sums ``sums``.

    ``directions`` holds a unit eigenvector in each column, by falling
    ``variances``; ``explained`` is each one's share of the whole variance.
    Directions without variance stay, but nothing can be scaled along them.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly, as Python integers where 64 bits could overflow."""
        widest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if widest >= 2**62:
            return x.astype(object) * self.n - np.array(self.sums, dtype=object)
        return x * self.n - np.array(self.sums, dtype=np.int64)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, a column for each direction; NaN along directions without variance."""
        scales = np.where(self.variances > 0, self.variances, np.nan) ** -0.5
        return (self.deviations(x) / self.n).astype(np.float64) @ self.directions * scales


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits the leading ``components`` directions to the vectors ``x`` of ``fit``, each row counting once."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            # So many rows that their planes, of about 16 bits, fill the memory meant for them.
            rows = max(64, min(1 << 16, 4 * PLANE_BYTES // (8 * x.shape[1]) // 64 * 64))
            for at in range(0, len(x), rows):
                part = x[at : at + rows]
                values = [len(part), *part.sum(axis=0).tolist(), *cross_products(part)[np.triu_indices(x.shape[1])]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(values)), pa.int32()), pa.array([str(v) for v in values])], ["place", "value"]
                )

    sums = fit.select("x").mapInArrow(add_up, "place int, value string")
    added = sums.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    # One row for each pair of dimensions.
    values = [int(r["value"]) for r in sorted(added.collect())]
    if not values:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    n = values[0]
    dims = int((np.sqrt(8 * len(values) + 1) - 3) / 2 + 0.5)
    total = np.array(values[1 : dims + 1], dtype=object)
    products = np.zeros((dims, dims), dtype=object)
    products[np.triu_indices(dims)] = values[dims + 1 :]
    products = np.triu(products) + np.triu(products, 1).T
    # n^2 times the covariance is an integer; it is rounded once.
    covariance = ((n * products - np.outer(total, total)) / n**2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    variances = np.where(variances > FLAT * max(variances[0], 0), variances, 0.0)
    trace = float(np.trace(covariance))
    explained = variances / trace if trace > 0 else np.full(dims, np.nan)
    return Whitening(n, total.tolist(), variances[:components], directions[:, :components], explained[:components])


def identity_error(fit: DataFrame, whitening: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened ``fit`` differs from the identity.

    Measured on the whitened vectors themselves; null without any variance.
    """
    held = np.flatnonzero(whitening.variances > 0)
    if not len(held):
        return None
    above = np.triu_indices(len(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held) + len(above[0]))
        for batch in batches:
            w = whitening.apply(_matrix(batch))[:, held]
            total += np.concatenate([w.sum(axis=0), (w.T @ w)[above]])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    sums = fit.select("x").mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in sorted(sums.collect())]) / whitening.n
    means = values[: len(held)]
    covariance = values[len(held) :] - np.outer(means, means)[above]
    return float(np.abs(covariance - np.eye(len(held))[above]).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector (see ``whole_numbers``), one row for each component.

    Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors, on which the fit rests), deviation (sum over dimensions of
    (n * x - sums)^2; null beyond 64 bits), whitened, explained and
    identity_error. Copies of a vector count once in the fit and are all
    returned, as are rows without a vec_id. Along components without variance
    ``whitened`` is null. Other columns are ignored; an empty table gives no
    rows.
    """
    numbers = staged(whole_numbers(vectors), "whole-numbers")
    fit = staged(numbers.select("x").distinct(), "distinct-vectors")
    whitening = fit_whitening(fit, components)
    error = identity_error(fit, whitening)
    count = len(whitening.variances)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            apart = whitening.deviations(x)
            if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
                apart = apart.astype(object)
            squares = [int(s) if s < 2**63 else None for s in (apart * apart).sum(axis=1)]
            rows = np.repeat(np.arange(len(x)), count)
            each = lambda values: pa.array(np.tile(values, len(x)), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    each(np.arange(1, count + 1, dtype=np.int32)),
                    pa.array(np.full(len(rows), whitening.n)),
                    pa.array(squares, pa.int64()).take(pa.array(rows)),
                    pa.array(whitening.apply(x).ravel(), from_pandas=True),
                    each(whitening.explained),
                    pa.array([error] * len(rows), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return numbers.select("vec_id", "x").mapInArrow(place, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table along its 16 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
