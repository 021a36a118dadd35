"""Toxic sentences, learned from labels of whole documents.

A document is toxic if any of its sentences is: sentence probabilities are
combined by noisy-or, and multiple-instance learning fits the sentence model to
document labels alone. The same model then locates the offending sentences.

Words that occur in toxic documents far more often than chance allows are the
model's vocabulary, so that the random words of long texts do not add up.

Results: null and empty texts have one empty sentence and get its small score;
without labelled rows of both kinds every sentence scores 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from crewbook.llm.common import bounded_sample, stored

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


@dataclass
class ToxicityModel:
    """Weights of words, and the log-odds of a sentence with none of them."""
    weights: dict[str, float]
    bias: float
    rest: float = 0.0
    """Log-odds of a label without an offending sentence, once per document."""

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds a word of the model."""
        found = []
        for m in _SENTENCE.finditer(text or ""):
            words = self.weights.keys() & set(_WORD.findall(m[0].lower()))
            if words:
                found.append((m.start(), m.end(), float(_sigmoid(self.bias + sum(self.weights[w] for w in words)))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or of the sentences and of the document's own small chance."""
        return float(1 - (1 - _sigmoid(self.rest)) * np.prod([1 - p for _, _, p in sentences]))


def fit(labelled: DataFrame, rows: int = 20_000, significance: float = 5.0, steps: int = 400) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1) of about ``rows`` labelled rows at most."""
    labelled = labelled.where("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    sample = stored(bounded_sample(labelled, F.col("text"), rows))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, total = sizes.get(1, 0), sum(sizes.values())
    if not toxic or toxic == total:
        return ToxicityModel({}, -50.0, -50.0)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, y) for t, y in zip(batch["text"], batch["label"]) for w in set(_WORD.findall(t.lower()))]
            yield pd.DataFrame(rows, columns=["word", "label"]).groupby("word")["label"].agg(["size", "sum"]).reset_index()

    rate = toxic / total
    surplus = F.col("toxic") - F.col("n") * rate
    chosen = (sample.mapInPandas(words, "word string, size long, sum long").groupBy("word")
              .agg(F.sum("size").alias("n"), F.sum("sum").alias("toxic"))
              .where((F.col("n") >= 4) & (surplus > significance * F.sqrt(F.col("n") * rate * (1 - rate)))))
    vocabulary = {r["word"]: i for i, r in enumerate(chosen.select("word").orderBy("word").collect())}

    def instances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                found = [[vocabulary[w] for w in vocabulary.keys() & set(_WORD.findall(s.lower()))] for s in _SENTENCE.findall(text)]
                rows.append((label, [f for f in found if f]))
            yield pd.DataFrame(rows, columns=["label", "sentences"])

    bags = sample.mapInPandas(instances, "label int, sentences array<array<int>>").toPandas()
    labels = bags["label"].to_numpy()
    flat = [(d, w) for d, found in enumerate(bags["sentences"]) for w in found]
    of = np.array([d for d, _ in flat], int)
    sentence = np.repeat(np.arange(len(flat)), [len(w) for _, w in flat])
    word = np.array([x for _, w in flat for x in w], int)
    # Weights of the words, then the bias of sentences and that of documents; Adam on the exact gradient.
    theta = np.r_[np.ones(len(vocabulary)), -2.0, -3.0]
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[word], len(flat)) + theta[-2]
        clean = np.bincount(of, np.logaddexp(0, z), len(labels)) + np.logaddexp(0, theta[-1])  # -log p(not toxic)
        pull = np.where(labels == 1, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0) / len(labels)
        at_sentence = pull[of] * _sigmoid(z)
        grad = np.r_[np.bincount(word, at_sentence[sentence], len(vocabulary)), at_sentence.sum(), pull.sum() * _sigmoid(theta[-1])]
        grad[:-2] += 1e-5 * theta[:-2]
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({w: float(theta[i]) for w, i in vocabulary.items()}, float(theta[-2]), float(theta[-1]))


def score(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``offending``: start, end and probability of its toxic sentences."""
    @F.pandas_udf("struct<score:double,offending:array<struct<start:int,end:int,p:double>>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [model.sentences(t) for t in texts]
        return pd.DataFrame({"score": [model.score(s) for s in found],
                             "offending": [[{"start": a, "end": b, "p": p} for a, b, p in s if p >= offending] for s in found]})

    return docs.withColumn("_out", scored("text")).select(*docs.columns, "_out.score", "_out.offending")
