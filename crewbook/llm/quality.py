"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a
text. Every task sums the normal equations of its labelled rows, the sums give
ridge weights, and isotonic regression on labelled rows kept apart turns raw
scores into probabilities.

Results: null and empty texts are scored like any other, by their statistics;
without labelled rows of both kinds every score is the share of good rows (0.5
without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from crewbook.llm.common import bounded_sample, stored
from crewbook.llm.hashing import mix, word_hashes

FEATURES = 256
_KINDS = np.zeros((256, 8), np.float32)
for _c in range(256):
    _s = chr(_c)
    _KINDS[_c] = [_s.islower() and _c < 128, _s.isupper() and _c < 128, _s.isdigit() and _c < 128, _s in " \t", _s in ".,;:?'\"-()",
                  _s == "!", _c == 10, _c < 128 and _c > 32 and not _s.isalnum() and _s not in ".,;:?'\"-()!"]


def _distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / max(len(values), 1)


def statistics(text: str | None) -> np.ndarray:
    """Shares of character kinds, lengths and repetition of words, word triples and lines."""
    body = (text or "").encode()
    chars = np.bincount(np.frombuffer(body, np.uint8), minlength=256) @ _KINDS / max(len(body), 1)
    words = word_hashes(body) if body else np.empty(0, np.uint64)
    most = np.unique(words, return_counts=True)[1].max(initial=0) / max(len(words), 1)
    triples = mix(mix(words[:-2] + mix(words[1:-1])) + words[2:]) if len(words) > 2 else words
    lines = body.split(b"\n")
    return np.array([*np.sqrt(chars), np.log1p(len(words)), len(body) / max(len(words), 1) / 10, most, _distinct(words),
                     _distinct(triples), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))])


SIZE = len(statistics(""))


@dataclass
class QualityModel:
    """Kernel features, ridge weights and the steps of the calibration."""
    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.centre) / self.spread @ self.waves + self.shifts)
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, *self.steps)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels, by pooling adjacent violators."""
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of raw scores
    for x, y in zip(raw[order], labels[order]):
        pools.append([y, 1, x])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[2] / p[1] for p in pools]), np.array([p[0] / p[1] for p in pools])


def fit(labelled: DataFrame, rows: int = 20_000, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1) of about ``rows`` labelled rows at most."""
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stats": [statistics(t) for t in batch["text"]], "label": batch["label"],
                                "apart": [hash_ % 4 == 0 for hash_ in batch["place"]]})

    place = F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit(1)), F.lit(1 << 20))
    sample = stored(bounded_sample(labelled, F.col("text"), rows).withColumn("place", place)
                    .mapInPandas(measure, "stats array<double>, label double, apart boolean"))
    of = [F.col("stats")[i] for i in range(SIZE)]
    sums = sample.agg(F.avg("label"), *[F.avg(c) for c in of], *[F.stddev_pop(c) for c in of]).first()
    centre, spread = (np.array([x or 0.0 for x in part]) for part in (sums[1:SIZE + 1], sums[SIZE + 1:]))
    rng = np.random.default_rng(3)
    model = QualityModel(centre, np.maximum(spread, 1e-3), rng.normal(0, 1 / width, (SIZE, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), (np.zeros(1), np.array([0.5 if sums[0] is None else sums[0]])))
    if sums[0] is None or sums[0] in (0.0, 1.0):
        return model

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.stack(batch["stats"]))
            total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    # The sample is small, so a few tasks hold it and a few sums reach the driver.
    parts = sample.where("not apart").coalesce(8).mapInPandas(equations, "total binary").collect()
    total = sum(np.frombuffer(p[0]).reshape(FEATURES + 1, -1) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * total[-1, -2] * np.eye(FEATURES + 1), total[:, -1])
    kept = sample.where("apart").toPandas()
    if len(kept):
        model.steps = isotonic(model.features(np.stack(kept["stats"])) @ model.weights, kept["label"].to_numpy())
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return docs.withColumn("score", scored("text"))
