"""Masked pseudo-likelihood of documents.

Every word of a document is predicted from the two words before and after it; the
summed conditional log-probabilities score the document. Every distinct word of the
corpus is counted on its own (by a 64-bit hash) in a Spark table, and every word has
a class: the most frequent words one each, all others the class of words with similar
neighbours. The number of classes grows with the corpus, and
``p(word | neighbours) = p(class | neighbours) * p(word | class)``: a small network
gives the first factor, the word counts the second.

The network has one table of hidden activations for each neighbour's place and one
softmax layer. It is trained in numpy on every word of all documents: every task
improves a copy of the weights on its own documents, and the copies are averaged by
their number of words. The network only needs the
classes of a text's words, two bytes each, so texts are read and joined to the word
table once (``train_and_score``).

Results: null texts and texts without words score 0 over 0 words; long texts are
scored whole; a word that the corpus lacks counts as half an occurrence in the last
class; an empty corpus gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from crewbook.llm.common import stored
from crewbook.llm.hashing import PUNCTUATION, word_hashes

HIDDEN = 32
PLACES = (-2, -1, 1, 2)
GROUPED = 20_000
"""The centres of the classes start at words among so many of the most frequent ones; all words then move them."""
COMMON = 100_000
"""About so many of the most frequent words travel with the network; documents look up all others in the table by a join."""
_BATCH, _SIDE, _HELD, _ADDERS, _PIECE, _TEXTS = 2048, 6, 1_000_000, 16, 100_000, 1000
_SUMS = [f"s{i}" for i in range(2 * _SIDE)]
_NONE = np.empty(0, np.int64)


_START = word_hashes(b"\xff", PUNCTUATION)
"""Stands before each text; no text holds this byte."""


def _streams(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Hashes of the words of ``texts``, a zero before each text, some texts at a time."""
    held, size = [], 0

    def hashed() -> np.ndarray:
        words = word_hashes(b"".join(held), PUNCTUATION)
        return np.where(words == _START, np.uint64(0), words).view(np.int64)

    for text in texts:
        held += [b" \xff ", (text or "").encode()]
        size += len(held[-1])
        if size >= _PIECE:
            yield hashed()
            held, size = [], 0
    if held:
        yield hashed()


def _summed(words: np.ndarray) -> pd.DataFrame:
    """Each distinct word with its count and the sums of its neighbours' signs, before and after it."""
    found, at, n = np.unique(words, return_inverse=True, return_counts=True)
    out = {"word": found, "n": n}
    for i in range(_SIDE):
        sign = np.where(found == 0, 0, (found >> (8 * i + 3) & 1) * 2 - 1)[at]
        out[f"s{i}"] = np.bincount(at[1:], sign[:-1], len(found)).astype(np.int64)
        out[f"s{i + _SIDE}"] = np.bincount(at[:-1], sign[1:], len(found)).astype(np.int64)
    return pd.DataFrame(out)[found != 0]


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for words in _streams(text for batch in batches for text in batch["text"]):
        held.append(words)
        size += len(words)
        if size >= _HELD:
            yield _summed(np.concatenate(held))
            held, size = [], 0
    if size:
        yield _summed(np.concatenate(held))


def _most_frequent(words: DataFrame, size: int) -> pd.DataFrame:
    """About ``size`` of the most frequent ``words``, most frequent first; the last of them are chosen among equals by hash.

    Counts of words by frequency give the limit, so only the chosen words reach the driver.
    """
    level = F.floor(8 * F.log2("n"))
    left, chosen = size, F.lit(False)
    for at, n in sorted(words.groupBy(level).count().collect(), reverse=True):
        if n > left:
            chosen = (level > at) | (level == at) & (F.col("word") < int(left / n * 2**64) - 2**63)
            break
        left, chosen = left - n, F.lit(True)
    return words.where(chosen).toPandas().sort_values(["n", "word"], ascending=[False, True])


@dataclass
class Classes:
    """Frequent words with a class each, and the centres of the classes of all others."""
    own: np.ndarray
    centres: np.ndarray

    @staticmethod
    def points(words: pd.DataFrame) -> np.ndarray:
        """Average signs of the neighbours, drawn to zero for rare words."""
        return words[_SUMS].to_numpy(np.float32) / (words[["n"]].to_numpy(np.float32) + 2)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T, axis=1)

    def of(self, words: pd.DataFrame) -> np.ndarray:
        order = np.argsort(self.own)
        place = order[np.minimum(np.searchsorted(self.own, words["word"], sorter=order), len(order) - 1)]
        return np.where(self.own[place] == words["word"], place, len(self.own) + self.nearest(self.points(words)))


def _classes(words: DataFrame, top: pd.DataFrame) -> Classes:
    """Classes of all ``words``, whose number grows with the count of running words.

    The most frequent words (``top``) have one each. The others are grouped around centres, which start at
    frequent words and move ten times to the middle of all the words nearest to them.
    """
    half = max(32, int((words.agg(F.sum("n")).first()[0] or 0) ** 0.3)) // 2
    own, rest = top["word"].to_numpy()[:half], top[half:]
    if not len(rest):
        return Classes(own, np.zeros((1, 2 * _SIDE), np.float32))
    found = Classes(own, Classes.points(rest)[np.linspace(0, len(rest) - 1, half).astype(int)])

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((half, 1 + 2 * _SIDE))
        for batch in batches:
            batch = batch[~batch["word"].isin(found.own)]
            points, weights = Classes.points(batch), batch["n"].to_numpy() ** 0.5
            near = found.nearest(points)
            sums += np.stack([np.bincount(near, weights * x, half) for x in (1, *points.T)], axis=1)
        yield pd.DataFrame(sums, columns=["size", *_SUMS]).assign(centre=range(half))

    kind = ", ".join(f"{c} double" for c in ("size", *_SUMS)) + ", centre int"
    for _ in range(10):
        sums = (words.mapInPandas(gathered, kind).groupBy("centre").agg(*[F.sum(c).alias(c) for c in ("size", *_SUMS)])
                .where("size > 0").toPandas())
        centres = found.centres.copy()
        centres[sums["centre"]] = sums[_SUMS].to_numpy() / sums[["size"]].to_numpy()
        found = Classes(own, centres)
    return found


@dataclass
class Network:
    """Weights, the most frequent words (sorted) with their classes and counts, and the table of all words."""
    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    in_class: np.ndarray
    near: np.ndarray
    out: np.ndarray
    table: DataFrame | None = None

    def common(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the most frequent ones, and whether it is one of them."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return place, self.words[place] == words if len(self.words) else np.zeros(len(words), bool)

    def code(self, texts: Iterable[str | None], rare: pd.DataFrame | None = None) -> pd.DataFrame:
        """Each text's number of words, summed log shares of the words in their classes, and the classes, two bytes each.

        ``rare`` has what the table says of the less frequent words.
        """
        words = np.concatenate([_NONE, *_streams(texts)])
        classes, counts = np.full(len(words), len(self.in_class) - 1), np.full(len(words), 0.5)
        place, hit = self.common(words)
        classes[hit], counts[hit] = self.classes[place[hit]], self.counts[place[hit]]
        if rare is not None and len(rare):
            known, first = np.unique(rare["word"], return_index=True)
            others = np.flatnonzero(~hit)
            place = np.minimum(np.searchsorted(known, words[others]), len(known) - 1)
            found = known[place] == words[others]
            others, first = others[found], first[place[found]]
            classes[others], counts[others] = rare["class"].to_numpy()[first], rare["n"].to_numpy()[first]
        shares, start = np.log(counts / self.in_class[classes]), np.flatnonzero(words == 0)
        shares[start] = 0
        end, coded = np.append(start[1:], len(words)), classes.astype("<u2").tobytes()
        return pd.DataFrame({"n_words": end - start - 1, "shares": np.add.reduceat(shares, start) if len(start) else [],
                             "classes": [coded[2 * a + 2:2 * b] for a, b in zip(start, end)]})

    def joined(self, coded: Iterable[bytes]) -> np.ndarray:
        """Classes of the words of several texts; one more class stands twice before, between and after them."""
        edge = np.full(2, len(self.in_class), "<u2").tobytes()
        return np.frombuffer(edge + b"".join(x for text in coded for x in (text, edge)), "<u2")

    def forward(self, around: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Hidden activations (with a constant one) and the classes' logits, small enough for ``exp``.

        Learning leaves the mean of a word's logits as it is, so they never all get too low for ``exp``.
        """
        hidden = np.ones((len(around[0]), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(self.near[i].take(c, axis=0) for i, c in enumerate(around)))
        logits = hidden @ self.out
        if logits.size and logits.max() > 40:
            logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits

    def likelihoods(self, coded: Iterable[bytes]) -> np.ndarray:
        """Summed conditional log-probabilities of the classes of each text."""
        coded = list(coded)
        stream, size = self.joined(coded), len(self.in_class)
        logs, ones = np.zeros(len(stream) - 2), np.ones(size, np.float32)
        for i in range(2, len(stream) - 2, _BATCH):
            classes = stream[i:min(i + _BATCH, len(stream) - 2)]
            _, logits = self.forward([stream[i + p:i + p + len(classes)] for p in PLACES])
            found = logits[np.arange(len(classes)), np.minimum(classes, size - 1)]
            np.exp(logits, out=logits)
            logs[i - 2:i - 2 + len(classes)] = np.where(classes < size, found - np.log(logits @ ones), 0)
        lengths = np.array([len(text) // 2 + 2 for text in coded], np.int64)
        return np.add.reduceat(logs, np.cumsum(lengths) - lengths) if len(coded) else np.empty(0)

    def score(self, text: str | None) -> tuple[int, float]:
        """Number of words and the sum of their conditional log-probabilities, for a text of frequent words."""
        coded = self.code([text])
        return int(coded["n_words"][0]), float(coded["shares"][0] + self.likelihoods(coded["classes"])[0])

    def learn(self, classes: np.ndarray, around: list[np.ndarray], rate: float) -> None:
        """One gradient step on a batch of words."""
        hidden, error = self.forward(around)
        np.exp(error, out=error)
        total = error @ np.ones(error.shape[1], np.float32)
        error[np.arange(len(classes)), classes] -= total
        # Each row is still ``total`` times too large. Its hidden activations are fewer than its classes, so they are scaled.
        scale = 1 / (total * len(classes))[:, None]
        back = (error @ self.out[:-1].T) * scale * (1 - hidden[:, :-1] ** 2)
        self.out -= rate * (error.T @ (hidden * scale)).T
        for i, c in enumerate(around):
            order = np.argsort(c, kind="stable")
            found = c.take(order)
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            self.near[i][found[first]] -= rate * np.add.reduceat(back.take(order, axis=0), first)


def _coded(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``_coded``, what ``Network.code`` tells of each text.

    Less frequent words are looked up in the table. Equal texts share one entry, found by the hash of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(net, table=None))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("_text")
            for i in range(0, len(batch), _TEXTS):
                part = batch[i:i + _TEXTS]
                words = np.concatenate([_NONE, *_streams(part["text"])])
                text = np.cumsum(words == 0) - 1
                chosen = ~shared.value.common(words)[1] & (words != 0)
                yield pd.DataFrame({"_text": part["_text"].to_numpy()[text[chosen]], "word": words[chosen]}).drop_duplicates()

    @F.pandas_udf("struct<n_words:long,shares:double,classes:binary>")
    def code(*columns: pd.Series) -> pd.DataFrame:
        coded = []
        for i in range(0, len(columns[0]), _TEXTS):
            texts, *rare = (column[i:i + _TEXTS] for column in columns)
            known = {name: np.concatenate([_NONE, *column.dropna()]) for name, column in zip(("word", "class", "n"), rare)}
            coded.append(shared.value.code(texts, pd.DataFrame(known)))
        return pd.concat(coded, ignore_index=True)

    key = F.xxhash64("text").alias("_text")
    known = (docs.select(key, "text").mapInPandas(rare, "_text long, word long").join(net.table, "word")
             .groupBy("_text").agg(F.collect_set(F.struct("word", "class", "n")).alias("_rare")))
    return docs.select("*", key).join(known, "_text", "left").select(
        *docs.columns, code("text", "_rare.word", "_rare.class", "_rare.n").alias("_coded"))


def _untrained(docs: DataFrame) -> Network:
    """Word counts and classes over all of ``docs``, and random weights."""
    sums = ", ".join(f"{s} long" for s in _SUMS)
    words = stored(docs.select("text").mapInPandas(_profiles, f"word long, n long, {sums}").groupBy("word")
                   .agg(*[F.sum(c).alias(c) for c in ("n", *_SUMS)]))
    common = _most_frequent(words, max(COMMON, GROUPED))
    groups = _classes(words, common[:GROUPED])

    def classed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "class": groups.of(batch), "n": batch["n"]})

    size = len(groups.own) + len(groups.centres)
    in_class = np.full(size, 0.5)
    if len(common):
        table = words.mapInPandas(classed, "word long, class int, n long")  # cheaper to derive again than to store
        found = table.groupBy("class").agg(F.sum("n").alias("n")).toPandas()
        in_class[found["class"]] += found["n"]
        common = common[:COMMON].sort_values("word")
        classes = groups.of(common)
    else:
        table, classes = words.select("word", F.lit(0).alias("class"), "n"), _NONE
    rng = np.random.default_rng(5)
    return Network(common["word"].to_numpy(np.int64), classes, common["n"].to_numpy(np.int64), in_class,
                   rng.normal(0, 0.1, (len(PLACES), size + 1, HIDDEN)).astype(np.float32),
                   np.vstack([rng.normal(0, 0.1, (HIDDEN, size)), np.log(in_class / in_class.sum())]).astype(np.float32), table)


def _trained(coded: DataFrame, net: Network, every: int, rate: float) -> Network:
    """``net`` with weights learned by predicting every ``every``-th word of the texts in ``_coded``."""
    shared = coded.sparkSession.sparkContext.broadcast(replace(net, table=None))

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, words = replace(shared.value, near=shared.value.near.copy(), out=shared.value.out.copy()), 0
        for batch in batches:
            stream = own.joined(batch["classes"])
            chosen = np.flatnonzero(stream < len(own.in_class))[::every]
            for i in range(0, len(chosen), _BATCH):
                part = chosen[i:i + _BATCH]
                own.learn(stream[part], [stream[part + p] for p in PLACES], rate * len(part) / _BATCH)
            words += len(chosen)
        if words:
            weights = np.concatenate([own.near.ravel(), own.out.ravel()]) * float(words)
            yield pd.DataFrame({"adder": [TaskContext.get().partitionId() % _ADDERS], "weights": [weights], "words": [words]})

    def add(copies: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"adder": copies["adder"][:1], "weights": [np.sum(np.stack(copies["weights"]), axis=0)], "words": [copies["words"].sum()]})

    kind = "adder int, weights array<double>, words long"
    sums = coded.select("_coded.classes").mapInPandas(improve, kind).groupBy("adder").applyInPandas(add, kind).toPandas()
    if len(sums):
        near, out = np.split((np.sum(np.stack(sums["weights"]), axis=0) / sums["words"].sum()).astype(np.float32), [net.near.size])
        net = replace(net, near=near.reshape(net.near.shape), out=out.reshape(net.out.shape))
    return net


def _scored(coded: DataFrame, net: Network) -> DataFrame:
    shared = coded.sparkSession.sparkContext.broadcast(replace(net, table=None))

    @F.pandas_udf("double")
    def likelihood(classes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.likelihoods(classes))

    return coded.select(*[c for c in coded.columns if c != "_coded"], "_coded.n_words",
                        (F.col("_coded.shares") + likelihood("_coded.classes")).alias("log_likelihood"))


def train(docs: DataFrame, every: int = 1, rate: float = 2.0) -> Network:
    """Word counts and classes over all of ``docs`` (``text``), and weights learned by predicting every word (or every ``every``-th)."""
    net = _untrained(docs)
    return _trained(_coded(docs.select("text"), net), net, every, rate)


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``n_words`` and ``log_likelihood``, the summed conditional log-probabilities."""
    return _scored(_coded(docs, net), net)


def train_and_score(docs: DataFrame, every: int = 1, rate: float = 2.0) -> DataFrame:
    """``docs`` without ``text``, scored by a network trained on them; the same result as ``train`` and ``score``."""
    net = _untrained(docs)
    coded = stored(_coded(docs, net).drop("text"))
    return _scored(coded, _trained(coded, net, every, rate))
