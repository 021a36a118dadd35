"""Whitening of embeddings: leading components of their covariance, scaled to unit variance.

Entries are taken in steps of 1/256. Mean and covariance are those of the distinct
vectors, so a vector that many rows share counts once. Spark tasks add up exact sums
and then the covariance of what is centred; only square matrices of the vectors'
dimension, never vectors, reach the driver. There the spectrum is divided and
conquered: the polar factor of the shifted covariance is its sign function, which
gives the projectors onto the subspaces above and below the shift. The QDWH iteration
finds it, and each part is split again until every component stands alone.

Results: rows whose vector is null, empty, or holds a null or non-finite entry are left
out, as are vectors shorter or longer than most; equal vectors get equal results; a
component without variance whitens to null; components of equal variance are any basis
of their subspace; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from crewbook.llm.common import stored

STEPS = 256
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by QR-based dynamically weighted Halley steps."""
    x = a / np.linalg.norm(a)
    low = _EPS  # a lower bound of the singular values of x; it only sets the pace
    for _ in range(60):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + d) + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)), 0))
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(len(x))]))
        step = b / c * x + (h - b / c) / np.sqrt(c) * q[:len(x)] @ q[len(x):].T
        low = min(low * (h + b * low**2) / (1 + c * low**2), 1.0)
        moved, x = np.linalg.norm(step - x), step
        if moved < 1e-9 and 1 - low < 1e-9:
            break
    return x


def leading_components(a: np.ndarray, most: int, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n, size = len(a), np.linalg.norm(a) if size is None else size
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * _EPS * size:
        return np.full(min(n, most), mean), np.eye(n)[:, :most]
    # Some eigenvalue lies at least this far above the mean and some as far below, so every shift between splits them.
    reach = spread / np.sqrt(n - 1)
    flaw, split = np.inf, None
    for part in (0.0, 0.4, -0.4, 0.8, -0.8, 0.2, -0.6):
        above = (polar_factor(a - (mean + part * reach) * np.eye(n)) + np.eye(n)) / 2
        count, now = round(np.trace(above)), np.linalg.norm(above @ above - above)
        if 0 < count < n and now < flaw:
            flaw, split = now, (above, count)
        if flaw < 1e-12 * n:  # a shift close to an eigenvalue leaves no clean projector
            break
    if split is None:
        return np.full(min(n, most), mean), np.eye(n)[:, :most]
    values, vectors = [], []
    for columns in _halves(*split):
        if (left := most - sum(map(len, values))) > 0:
            part = columns.T @ a @ columns
            found, within = leading_components((part + part.T) / 2, left, size)
            values.append(found)
            vectors.append(columns @ within)
    return np.concatenate(values), np.hstack(vectors)


def _halves(projector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of a projector's range, of dimension ``count``, and of what it removes."""
    start = np.random.default_rng(1).normal(size=(len(projector), count))
    for _ in range(3):
        start, _ = np.linalg.qr(projector @ start)
    full, _ = np.linalg.qr(np.hstack([start, np.eye(len(projector))]))
    return full[:, :count], full[:, count:]


@dataclass
class Whitening:
    """What whitens a vector: count and exact sums of the distinct vectors, and the components with their variances."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Integer vectors (one a row), centred, projected on the components and scaled to unit variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            out = (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)
        return np.where(np.isfinite(out), out, np.nan)


def as_steps(vector: Column) -> Column:
    """Entries as whole numbers of steps of 1/256, rounded down; null unless all entries are finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _added(vectors: DataFrame, of: type, outer, width: int) -> np.ndarray:
    """``outer(block)`` summed over all blocks of column ``x``: ``width`` rows, each added up in one place.

    Every task adds up its own blocks first, so what is shuffled grows with the tasks, not the vectors.
    """
    kind = "array<long>" if of is np.int64 else "array<double>"

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = np.atleast_2d(outer(np.stack(batch["x"].to_numpy())))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"line": range(len(total)), "part": list(total)})

    def add(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": [key[0]], "part": [np.sum(np.stack(lines["part"].to_numpy()), axis=0)]})

    found = vectors.mapInPandas(blocks, f"line int, part {kind}").groupBy("line").applyInPandas(add, f"line int, part {kind}").collect()
    return np.array([r["part"] for r in sorted(found)], of).reshape(width, -1)


def fit(embeddings: DataFrame, components: int = 4, vector: str = "embedding") -> Whitening | None:
    """Learn from the distinct vectors of ``embeddings``; None if no row has a usable one."""
    steps = embeddings.select(as_steps(F.col(vector)).alias("x")).where("x is not null")
    usual = steps.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return None
    width = usual["width"]
    distinct = stored(steps.where(F.size("x") == width).distinct())
    n = distinct.count()
    sums = _added(distinct, np.int64, lambda x: x.sum(axis=0), 1)[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return x - sums / n

    covariance = _added(distinct, np.float64, lambda x: centred(x).T @ centred(x), width) / n
    variances, vectors = leading_components(covariance, components)
    variances = np.where(variances > 4 * width * _EPS * np.trace(covariance), variances, 0.0)
    found = Whitening(n, sums, variances, vectors, float(np.trace(covariance)))
    some = variances > 0
    if some.any():
        white = _added(distinct, np.float64, lambda x: found.scaled(x)[:, some].T @ found.scaled(x)[:, some], int(some.sum())) / n
        found.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return found


def whiten(embeddings: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``embeddings`` with ``deviation`` and ``whitened``.

    ``whitened`` has one entry for each component. ``deviation`` is the exact sum over dimensions of
    (n x - sums) squared: the squared distance from the mean in whole numbers. Input columns of these
    names are replaced.
    """
    kept = [c for c in embeddings.columns if c not in ("deviation", "whitened")]
    rows = embeddings.select(F.struct(*kept).alias("row"), as_steps(F.col(vector)).alias("x")).where("x is not null")
    kind = "struct<deviation:decimal(38,0),whitened:array<double>>"
    if model is None:
        return rows.where("false").select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("deviation", "decimal(38,0)"), ("whitened", "array<double>"))])
    shared = embeddings.sparkSession.sparkContext.broadcast(model)  # components times dimensions

    @F.pandas_udf(kind)
    def scaled(x: pd.Series) -> pd.DataFrame:
        m = shared.value
        block = np.stack(x.to_numpy())
        # Python's integers where the sum of squares could pass 2^63.
        fits = len(m.sums) * (float(m.n) * np.abs(block).max() + np.abs(m.sums).max()) ** 2 < 2.0**62
        off = m.n * block.astype(np.int64 if fits else object) - m.sums
        white = m.scaled(block)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in (off * off).sum(axis=1)],
                             "whitened": [[None if np.isnan(w) else float(w) for w in row] for row in white]})

    return (rows.where(F.size("x") == len(model.sums)).withColumn("out", scaled("x"))
            .select("row.*", "out.deviation", "out.whitened"))
