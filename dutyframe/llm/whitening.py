"""Whitening of embeddings by principal components, from exact sums and QDWH polar decompositions.

Entries become fixed-point integers, so their sums do not depend on how the rows lie.
The covariance of the centred vectors is a small matrix; spectral divide and conquer
splits it: the polar factor of the shifted matrix gives the projector onto the
eigenvectors above the shift, and both invariant subspaces are split again down to single
components.  The components are then broadcast (dimension squared numbers), and every row
is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Fixed-point entries stay below this size, so that differences from the mean are exact.
LARGEST = 1 << 40


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps in QR form."""
    n, low = len(a), EPS / 16
    x = a / np.linalg.norm(a)
    for _ in range(40):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2) if low < 1 else 0.0
        root = np.sqrt(1 + d)
        f = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(h) * x, np.eye(n)]))
        new = g / h * x + (f - g / h) / np.sqrt(h) * q[:n] @ q[n:].T
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (f + g * square) / (1 + h * square))
        if low > 1 - 1e-12 and moved < 1e-12 * n:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first k vectors span the eigenvectors above some shift."""
    n, diagonal = len(a), np.diag(a)
    mean, spread = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(n)) / np.sqrt(n)
    # the median divides evenly; the mean always lies between two eigenvalues; the others serve where an eigenvalue equals those
    for shift in (np.median(diagonal), mean, *(mean + spread * s / 64 for s in (1, -1, 3, -3, 7, -7))):
        u = polar_factor(a - shift * np.eye(n))
        u = (u + u.T) / 2
        k = round((n + np.trace(u)) / 2)
        if 0 < k < n and np.abs(u @ u - np.eye(n)).max() < 1e-9:
            projector = (u + np.eye(n)) / 2
            basis, _ = np.linalg.qr(projector @ np.random.default_rng(n).standard_normal((n, k)))
            return np.linalg.qr(projector @ basis, mode="complete")[0], k
    raise ArithmeticError("no shift separates the eigenvalues")


def symmetric_eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def split(part: np.ndarray) -> np.ndarray:
        n = len(part)
        if n < 2 or np.linalg.norm(part - np.diag(np.diag(part))) <= 4 * EPS * scale:
            return np.eye(n)
        basis, k = _halves(part)
        turned = basis.T @ part @ basis
        turned = (turned + turned.T) / 2
        return np.hstack([basis[:, :k] @ split(turned[:k, :k]), basis[:, k:] @ split(turned[k:, k:])])

    vectors = split((a + a.T) / 2)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _fixed_point(batch: pa.RecordBatch, vector: str, scale: int, offset: int, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of usable vectors and their integers, one pair for each vector length (or for ``width`` alone)."""
    column = batch.column(vector)
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    for size in [width] if width else np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(over="ignore"):
            scaled = np.floor(entries * scale)
        usable = (np.abs(scaled) < LARGEST).all(axis=1)  # false for NaN, too
        yield rows[usable], scaled[usable].astype(np.int64) + offset


def _sum_over_rows(df: DataFrame, vector: str, scale: int, offset: int, width: int, part) -> np.ndarray:
    """The sum of ``part(integers)`` over all rows, added up in a tree so that the driver gets a few matrices."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for b in batches for _, x in _fixed_point(b, vector, scale, offset, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"m": [total.tobytes()]})

    parts = df.select(vector).mapInArrow(work, "m binary").rdd.map(lambda r: np.frombuffer(r[0]))
    return parts.treeReduce(lambda a, b: a + b, depth=3)


def whiten(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error) for each usable vector and component.

    An entry c counts as the integer ``floor(scale * c) + offset``.  ``n`` is the number of
    vectors, ``deviation`` the exact sum over dimensions of (n * x - total)², ``whitened``
    the centred vector on the component over its standard deviation, ``explained`` the
    component's share of the variance, and ``identity_error`` the largest entry by which
    the covariance of the results, counted anew over all rows, differs from the identity.

    Left out: vectors that are null or empty, hold null, NaN or infinite entries or entries of
    2**40 / scale and more, or have another length than most (of equally common lengths the
    smaller counts).  Repeated ids stay.  A component without variance has null results, and an
    empty table gives no rows.  Other columns are ignored.
    """
    id_type = df.schema[id_column].dataType
    schema = f"`{id_column}` {id_type.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = df.select(F.col(id_column), F.col(vector).cast("array<double>").alias(vector))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, x in _fixed_point(b, vector, scale, offset):
                yield pa.RecordBatch.from_pydict({"width": np.full(x.shape[1], x.shape[1], np.int32), "at": np.arange(x.shape[1], dtype=np.int32),
                                                  "n": np.full(x.shape[1], len(x)), "total": x.sum(axis=0)})

    found = rows.select(vector).mapInArrow(sums, "width int, at int, n long, total long").groupBy("width", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = found.where("at = 0 and n > 0").orderBy(F.desc("n"), "width").first()
    if not best:
        return df.sparkSession.createDataFrame([], schema)
    width, n = best["width"], best["n"]
    totals = [int(r["total"]) for r in found.where(F.col("width") == width).orderBy("at").collect()]
    whole, rest = np.array([t // n for t in totals]), np.array([t % n / n for t in totals])
    centred = lambda x: (x - whole) - rest  # both differences are exact to the last bits

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c.T @ c).ravel()

    covariance = _sum_over_rows(rows, vector, scale, offset, width, products).reshape(width, width) / n
    values, vectors = symmetric_eigen(covariance)
    count = min(components, width)
    varies = values[:count] > max(values[0], 0) * width * EPS
    matrix = vectors[:, :count] / np.sqrt(np.where(varies, values[:count], np.inf))
    share = values[:count] / np.trace(covariance) if varies.any() else np.zeros(count)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ matrix
        return np.vstack([z.sum(axis=0), z.T @ z]).ravel()

    error = None
    if varies.any():
        seen = _sum_over_rows(rows, vector, scale, offset, width, moments).reshape(count + 1, count) / n
        difference = seen[1:] - np.outer(seen[0], seen[0]) - np.eye(count)
        error = float(np.abs(difference[np.ix_(varies, varies)]).max())

    def deviations(x: np.ndarray) -> list[int]:
        # (n * off - r)² = n² off² - 2 n off r + r²; plain integers hold the sums unless entries or n are huge
        most = int(np.abs(x - whole).max(initial=0)) + 1
        kind = np.int64 if max(most, n) * most * width < 1 << 62 else object
        off, r = (x - whole).astype(kind), np.array([t % n for t in totals], dtype=kind)
        squares, mixed, rest_squares = (off * off).sum(axis=1).tolist(), (off @ r).tolist(), sum(int(v) ** 2 for v in r)
        return [n * n * s - 2 * n * m + rest_squares for s, m in zip(squares, mixed)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for kept, x in _fixed_point(b, vector, scale, offset, width):
                z, size = centred(x) @ matrix, len(kept) * count
                yield pa.RecordBatch.from_arrays([
                    b.column(id_column).take(pa.array(np.repeat(kept, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(kept))),
                    pa.array(np.full(size, n)),
                    pa.array([v for v in deviations(x) for _ in range(count)], pa.decimal128(38, 0)),
                    pa.array(z.ravel(), mask=np.tile(~varies, len(kept))),
                    pa.array(np.tile(share, len(kept)), mask=np.tile(~varies, len(kept))),
                    pa.array([error] * size, pa.float64()),
                ], names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
