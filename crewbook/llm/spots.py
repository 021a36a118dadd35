"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) with the chain of content words that follow
it. Ordinary prose is full of anchors, while menus, tables and boilerplate have
few, so the set of spots stands for what a document says. So that no language or
kind of text is without spots, one other word in eight, chosen by its hash, is an
anchor too; a text without any spot has one that stands for the whole text.

A fingerprint is the base64 form of the sorted 32-bit hashes of all spots: equal
texts have equal fingerprints. Null texts count as empty. The likeness of two
fingerprints is the Jaccard similarity of their sets.

``similar_documents`` groups a whole corpus by that likeness:

* Sets are partitioned by length, in steps of a factor of four; a set close enough to
  the next step to have partners there is in both partitions.
* In a partition, sets meet that share one of 24 keys, each made of four universal hash
  minima. Two sets at likeness 0.8 share none three times in a million.
* Each document is first compared with one other, the least of the bucket it shares most
  keys with, so that a large group of copies costs one comparison a member. Then the
  pairs of a bucket that are not yet connected are compared, one of equal sets each.
* A pair is dropped without comparing its sets where their lengths, or the number of spots
  that each has in common with any other set, keep it below the threshold.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from crewbook.llm.common import side, stored
from crewbook.llm.components import components
from crewbook.llm.hashing import PUNCTUATION, mix, word_hashes

ANCHORS = """
a an and are as at be but by for from had has he in is it of on or that the this to was were with
aber auch das dem den der des die ein eine er es in ist mit nicht sich sie und von zu
au ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une
al como con de del el en es la las lo los no para por que se su un una y
""".split()
"""Frequent function words of English, German, French and Spanish."""

CHAIN = 2
KEYS, MINIMA = 24, 4
_SEEDS = mix(np.arange(1, KEYS * MINIMA + 1, dtype=np.uint64))[:, None]
_ANCHORS = np.unique([word_hashes(w.encode(), PUNCTUATION)[0] for w in ANCHORS])


def spots(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of a text's spots."""
    body = (text or "").encode()
    words = word_hashes(body, PUNCTUATION) if body else np.empty(0, np.uint64)
    common = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, words), len(_ANCHORS) - 1)] == words
    anchors = np.flatnonzero(common | (words % np.uint64(8) == 0))
    content = np.flatnonzero(~common)
    follows = np.searchsorted(content, anchors, side="right")
    full = follows + CHAIN <= len(content)
    found, follows = words[anchors[full]], follows[full]
    for i in range(CHAIN):
        found = mix(found + words[content[follows + i]])
    if not len(found):
        found = mix(np.array([len(body) + 1], np.uint64) + (mix(words).sum() if len(words) else np.uint64(len(body))))
    return np.unique((found >> np.uint64(32)).astype(np.uint32))


def fingerprint(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def spots_of(text_form: str) -> np.ndarray:
    """The spots that a fingerprint holds."""
    return np.frombuffer(base64.b64decode(text_form), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sets of spots.

    Sets whose lengths alone keep them below ``at_least`` are not compared: 0.
    """
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def add_fingerprints(docs: DataFrame, text: str, *others: str) -> DataFrame:
    """``docs`` with ``<column>_fingerprint`` of every named text column, and ``near_<column>``, the
    likeness of each of ``others`` to ``text``."""
    names = [f"{c}_fingerprint" for c in (text, *others)]
    near = [f"near_{c}" for c in others]

    @F.pandas_udf(", ".join([f"{n} string" for n in names] + [f"{n} double" for n in near]))
    def compared(columns: pd.DataFrame) -> pd.DataFrame:
        rows, known = [], {}
        for texts in columns.itertuples(index=False):
            known = {t: known[t] if t in known else spots(t) for t in texts}  # a row often repeats a text of the row before
            found = [known[t] for t in texts]
            rows.append([fingerprint(s) for s in found] + [likeness(found[0], s) for s in found[1:]])
        return pd.DataFrame(rows, columns=names + near)

    return docs.withColumn("_out", compared(F.struct(text, *others))).select("*", "_out.*").drop("_out")


def _keys(found: np.ndarray, at_least: float) -> np.ndarray:
    """The keys of a set of spots in each partition of lengths where it can have partners."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for i in range(0, len(found), 1024):
        least = np.minimum(least, mix(found[i:i + 1024].astype(np.uint64) + _SEEDS).min(axis=1))
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    for row in least.reshape(KEYS, MINIMA).T:
        keys = mix(keys + row)
    longest = int(len(found) / at_least + 1e-9)
    parts = {n.bit_length() // 2 for n in (len(found), longest)}
    return np.concatenate([mix(keys + np.uint64(part)) for part in sorted(parts)]).view(np.int64)


def _alike(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """The pairs ``a, b`` of documents whose sets are at least that similar."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), at_least) >= at_least - 1e-12
                          for x, y in zip(a, b)], dtype=bool)

    left, right = (sets.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("found").alias(f"found_{x}")) for x in "ab")
    near = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(at_least - 1e-12)
    return stored(pairs.join(left, "a").join(right, "b").where(near).where(alike("found_a", "found_b")).select("a", "b"))


def _common(sets: DataFrame) -> DataFrame:
    """``doc, n, common, parts``: how many spots of each set other sets here have too, in all and in each of 64 parts.

    A spot's hash decides its part. Two sets have at most the lesser count of each part in common.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, found in zip(batch.column(0), batch.column(1)):
                found = np.frombuffer(found.as_py(), "<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc.as_py())), pa.array(found)], ["doc", "spot"])

    @F.pandas_udf("array<int>")
    def counts(found: pd.Series, own: pd.Series) -> pd.Series:
        rest = [np.setdiff1d(np.frombuffer(x, "<u4"), [] if y is None else y) for x, y in zip(found, own)]
        return pd.Series([np.bincount(spots.astype(np.int64) % 64, minlength=64) for spots in rest])

    kinds = sets.groupBy("same").agg(F.min_by(F.struct("doc", "n", "found"), "doc").alias("one")).select("one.*")
    own = (kinds.select("doc", "found").mapInArrow(rows, "doc long, spot long").groupBy("spot")
           .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("sets")).where("sets = 1")
           .groupBy("doc").agg(F.collect_list("spot").alias("own")))
    return (kinds.join(own, "doc", "left").select("doc", "n", counts("found", "own").alias("parts"))
            .withColumn("common", F.aggregate("parts", F.lit(0), lambda total, n: total + n)))


def similar_documents(docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``doc_id, group_id`` of every document of ``docs`` (``doc_id, text``) that resembles another one.

    ``group_id`` is the least ``doc_id`` connected with the document by likenesses of ``at_least``
    (0.8 or more). Rows with the same ``doc_id`` count as one document, those without one have no
    group; empty and null texts resemble each other. An empty table has no groups.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_keys(spots(text.as_py()), at_least) for text in batch.column(1)]
            if keys:
                ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids)], ["key", "doc"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spots(text.as_py()).astype("<u4") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int32()), pa.array([s.tobytes() for s in found], pa.binary()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary())],
                ["doc", "n", "found", "same"])

    # One pass over the texts; a key has at most a 24th of all rows.
    bucket = Window.partitionBy("key")
    shared = stored(docs.mapInArrow(keyed, "key long, doc long")
                    .select("key", "doc", F.min("doc").over(bucket).alias("centre"), F.max("doc").over(bucket).alias("last"))
                    .where("centre < last").drop("last"))
    met = docs.join(side(shared.select("doc").distinct()), "doc", "left_semi")
    sets = stored(met.mapInArrow(whole, "doc long, n int, found binary, same binary"))

    # The least document of equal sets stands for all of them.
    twins = stored(sets.groupBy("same").agg(F.min("doc").alias("least")).join(sets.select("same", "doc"), "same").drop("same"))
    shared = stored(shared.join(side(twins.where("doc = least").select("doc").distinct()), "doc", "left_semi"))
    closest = (shared.where("doc <> centre").groupBy("doc", "centre").count()
               .groupBy(F.col("doc").alias("a")).agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("b")))
    links = twins.where("doc > least").select(F.col("doc").alias("a"), F.col("least").alias("b")).unionByName(_alike(closest, sets, at_least))

    # The largest component of a bucket is compared with the others, not with itself.
    first = components(links).withColumnsRenamed({"node": "doc"})
    labelled = shared.select("key", "doc").join(first, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = (labelled.groupBy("key", "component").count().groupBy("key")
             .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    labelled = stored(labelled.join(mixed, "key"))
    common = _common(sets.join(side(labelled.select("doc").distinct()), "doc", "left_semi"))
    labelled = stored(labelled.join(common.where(F.col("common") >= F.col("n") * F.lit(at_least - 1e-9)), "doc"))
    others = labelled.where("component <> main").select("key", *[F.col(c).alias(f"{c}_a") for c in ("doc", "component", "n", "common", "parts")])
    least = (F.col("n") + F.col("n_a")) * F.lit((at_least - 1e-9) / (1 + at_least))  # spots that similar sets have in common
    both = F.aggregate(F.zip_with("parts_a", "parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    apart = ((F.col("component") != F.col("component_a")) & ((F.col("component") == F.col("main")) | (F.col("doc") > F.col("doc_a")))
             & (F.least("common", "common_a") >= least) & (both >= least))
    pairs = others.join(labelled, "key").where(apart).select(F.col("doc_a").alias("a"), F.col("doc").alias("b")).distinct()
    links = links.unionByName(_alike(pairs, sets, at_least))
    return components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"))
