"""Language identification by known words, with character n-grams for unseen ones.

A known word counts by its log frequency in each language. An unseen word backs
off: its five-letter strings count if any of them is known, else its four-letter
ones, and so on down to single letters; their log frequencies are averaged, so
that every word has one vote. Languages are whatever the labelled rows name.

Results: a text that is null or has no letter is ``und`` with score 0; a text
whose letters were never seen gets the most frequent language of the labelled
rows; ties go to the alphabetically first language. Without labelled rows every
text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

LONGEST = 5
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """The words of a text in lower case. Fractions, superscripts and Roman numeral signs are not letters."""
    found = _WORD.findall(text.lower())
    return found if text.isascii() else [x for w in found if (x := w if w.isalpha() else "".join(filter(str.isalpha, w)))]


def _grams(word: str, size: int) -> list[str]:
    """The ``size``-letter strings of a word between marks for its ends, each led by its size."""
    marked = f"<{word}>"
    return [f"{size}{marked[i:i + size]}" for i in range(len(marked) - size + 1)] if size > 1 else [f"1{c}" for c in word]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: one row a unit, one column a language."""
    languages: list[str]
    rows: dict[str, int]
    logs: np.ndarray
    prior: np.ndarray

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability."""
        words = _words(text) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        found = [self.rows.get(w) for w in words]
        total = self.prior + self.logs[[r for r in found if r is not None]].sum(axis=0)
        parts, weights = [], []
        for word, row in zip(words, found):
            if row is None:
                for size in range(LONGEST, 0, -1):
                    if known := [r for g in _grams(word, size) if (r := self.rows.get(g)) is not None]:
                        parts += known
                        weights += [1 / len(known)] * len(known)
                        break
        total = total + np.asarray(weights, np.float32) @ self.logs[parts]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, docs_per_language: int = 3000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the labelled rows.

    At most about ``docs_per_language`` documents a language are used, chosen by a hash of all
    columns of ``labelled``, so that copies of a text under other ids are chosen like other rows.
    The model knows every word and n-gram that they hold more than once in a language.
    """
    labelled = labelled.where("lang is not null and text is not null").select(
        "text", "lang", F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000)).alias("place"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(docs_per_language / n * 1e6))])
    sample = labelled.where(F.col("place") < shares[F.col("lang")]).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in _words(t))
                seen = Counter(words)
                for word, n in words.items():
                    for size in range(1, LONGEST + 1):
                        for gram in _grams(word, size):
                            seen[gram] += n
                if seen:
                    yield pd.DataFrame({"lang": lang, "unit": list(seen), "n": list(seen.values())})

    found = sample.mapInPandas(count, "lang string, unit string, n long").groupBy("lang", "unit").agg(F.sum("n").alias("n"))
    # Bounded by the sample; Arrow columns take a fraction of the memory of row objects.
    top = found.where("n > 1").toArrow().sort_by([("unit", "ascending"), ("lang", "ascending")])
    units = top["unit"].combine_chunks().dictionary_encode()
    rows = {unit: i for i, unit in enumerate(units.dictionary.to_pylist())}
    seen = np.zeros((len(rows), len(languages)))
    seen[units.indices.to_numpy(), pc.index_in(top["lang"], pa.array(languages, top["lang"].type)).to_numpy()] = top["n"].to_numpy()
    kinds = np.array([int(u[0]) if u[0].isdigit() else 0 for u in rows], int)
    logs = np.zeros_like(seen)
    for k in np.unique(kinds):
        part = seen[kinds == k] + 0.5
        logs[kinds == k] = np.log(part / part.sum(axis=0))
    total = sum(counts.values())
    return LanguageModel(languages, rows, logs.astype(np.float32),
                         np.log([counts[x] / total for x in languages]).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it learned from

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_lang", scored(text)).select(*docs.columns, "_lang.lang_pred", "_lang.score")
