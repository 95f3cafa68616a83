"""Whitening of vectors from exact cross-products.

Components become whole numbers.  In each task their bits are sliced: one bit of
one dimension, across 64 rows, is one machine word.  The number of rows in which
two bits are both set is the popcount of an AND, and these counts, weighted by the
bits' places, add up to exact cross-products.  They are centred as whole numbers
before any floating-point arithmetic, so large means and many rows cost no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 8192
SAFE = 2 ** 62
LARGEST = 2.0 ** 42         # entries up to here leave room for exact sums over 10**12 rows


class Whitener(NamedTuple):
    """What the fit found: ``n`` rows, their ``sums`` by dimension and the components, the strongest first."""

    n: int
    sums: list[int]
    axes: np.ndarray            # dimensions x components, each scaled to unit deviation
    explained: np.ndarray       # share of the total variance by component
    identity_error: float       # largest entry of the whitened covariance minus the identity


def whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * c) + shift`` of each entry; null unless all entries are numbers of bounded size."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold one bit of one dimension across 64 rows each, and every bit's place.

    ``values`` (rows x dimensions) are not negative.  Returns planes x words and
    dimensions x planes weights; a bit that no row has set takes no plane.
    """
    rows, width = values.shape
    planes, owner, place = [], [], []
    for bit in range(int(values.max(initial=0)).bit_length()):
        plane = np.packbits((values >> bit & 1).astype(bool), axis=0)
        used = np.flatnonzero(plane.any(axis=0))
        planes.append(plane[:, used].T)
        owner.append(used)
        place.append(np.full(len(used), bit))
    if not planes:
        return np.zeros((0, 0), np.uint64), np.zeros((width, 0), np.int64)
    packed = np.concatenate(planes)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    weights = np.zeros((width, len(packed)), np.int64)
    weights[np.concatenate(owner), np.arange(len(packed))] = 1 << np.concatenate(place).astype(np.int64)
    return np.ascontiguousarray(packed).view(np.uint64), weights


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of two dimensions, as Python integers."""
    low = values.min(axis=0)
    shifted = values - low
    words, weights = bit_planes(shifted)
    both = np.zeros((len(words), len(words)), np.int64)
    for i, word in enumerate(words):
        both[i, i:] = np.bitwise_count(words[i:] & word).sum(axis=1, dtype=np.int64)
    both += np.triu(both, 1).T
    exact = object if int(shifted.max(initial=0)) ** 2 * len(values) >= SAFE else np.int64
    products = (weights.astype(exact) @ both.astype(exact) @ weights.T.astype(exact)).astype(object)
    sums, low = shifted.astype(exact).sum(axis=0).astype(object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(values) * np.outer(low, low)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit(vectors: DataFrame, width: int, components: int) -> Whitener | None:
    """Fit on all rows of ``x`` (arrays of ``width`` long numbers); none without rows.

    Each task sends its exact sums once; the driver gets their totals, one matrix of
    ``width`` x ``width``, and decomposes it.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            values = _matrix(batch.column("x"), width)
            for at in range(0, len(values), ROWS_AT_ONCE):
                part = values[at:at + ROWS_AT_ONCE]
                rows += len(part)
                sums = sums + part.astype(object).sum(axis=0)
                products = products + cross_products(part)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(width), pa.int32()), pa.array([rows] * width, pa.int64()),
                 pa.array(list(sums), pa.decimal128(38)),
                 pa.array([list(p) for p in products], pa.list_(pa.decimal128(38)))], ["dimension", "n", "s", "p"])

    parts = vectors.select("x").mapInArrow(scatter, "dimension int, n long, s decimal(38,0), p array<decimal(38,0)>")
    sums = sorted(parts.select("dimension", "n", "s", F.posexplode("p").alias("other", "p"))
                  .groupBy("dimension", "other").agg(F.sum("n"), F.sum("s"), F.sum("p")).collect())
    if not sums:
        return None
    n, totals = int(sums[0][2]), np.array([int(r[3]) for r in sums[::width]], object)
    products = np.array([int(r[4]) for r in sums], object).reshape(width, width)
    centred = n * products - np.outer(totals, totals)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()], np.float64)
    values, axes = np.linalg.eigh(covariance)
    strongest = np.argsort(-values, kind="stable")[:components]
    strongest = strongest[values[strongest] > max(values[-1], 0) * width * np.finfo(float).eps]
    axes = axes[:, strongest] / np.sqrt(values[strongest])
    whitened = axes.T @ covariance @ axes
    error = float(np.abs(whitened - np.eye(len(strongest))).max(initial=0))
    return Whitener(n, totals.tolist(), axes, values[strongest] / (np.trace(covariance) or 1), error)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Every row's coordinates on the strongest principal components, scaled to unit variance.

    Reads ``vec_id`` and ``embedding`` and returns for each row and component:
    ``vec_id``, ``component`` (from 1), ``n`` (rows fitted on, which is all that take
    part), ``deviation`` (exact: the sum over dimensions of ``(n * x - sum)`` squared),
    ``whitened``, ``explained`` and ``identity_error``.  A component's sign is arbitrary,
    but the same for all rows.

    Vectors that are null, empty or hold a null, non-finite or immense entry (``LARGEST``)
    take no part, nor do those of another length than most (the shorter one at a tie).  Repeated rows
    count and return each.  Directions in which all rows agree have no unit variance:
    they give no component, so fewer may return, and none for a single distinct vector.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale, shift).alias("x")).where("size(x) > 0")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 1
    rows = rows.where(F.size("x") == width)
    found = fit(rows, width, components)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fitted = vectors.sparkSession.sparkContext.broadcast(found)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, axes, explained, error = fitted.value
        count, sums = axes.shape[1], np.array(sums, object)
        for batch in batches:
            values = _matrix(batch.column("x"), width)
            reach = max(abs(int(v)) for v in (values.min(initial=0), values.max(initial=0))) * n + max(map(abs, sums))
            kind = np.int64 if reach ** 2 * width < SAFE else object
            centred = values.astype(kind) * n - sums.astype(kind)
            deviation = (centred * centred).sum(axis=1)
            whitened = (centred / n).astype(np.float64) @ axes
            row = np.repeat(np.arange(len(values)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                 pa.array(np.full(len(row), n)), pa.array([int(d) for d in deviation], pa.decimal128(38)).take(pa.array(row)),
                 pa.array(whitened.ravel()), pa.array(np.tile(explained, len(values))), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
