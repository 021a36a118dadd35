"""Near-duplicate documents by MinHash.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``threshold``. Words are separated by white space, with
A-Z lower-cased; a text of fewer words than a shingle is one shingle; a text
without words, or a null one, has an empty set and is linked with nothing.

* Documents with equal sets are one node, so copies cost one row each.
* 512 universal hash minima in 64 bands of 8 rows: a pair at similarity 0.85
  shares no band once in 700 million times.
* Each node is first compared with one partner, the bucket centre it shares most
  bands with. That joins a large group of near copies with one link per member.
* Then the pairs of a bucket that are not yet connected are compared, so no link
  between components is lost. Counts of the shingles that a document shares with any
  other bound its similarity to each of them, which rules out nearly all pairs among
  the more heavily edited copies of one text. A pair is taken once, from the first
  bucket it shares. Signatures sort out others; full sets decide.
* Components: alternating large-star and small-star (``components``).

Rows with a null ``doc_id`` are returned without a component, and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from crewbook.llm.common import stored
from crewbook.llm.components import components
from crewbook.llm.hashing import mix, shingle_set

BANDS, ROWS = 64, 8
_SKETCH = 256
_PARTS = 64
_BROADCAST_IDS = 200_000
_rng = np.random.default_rng(11)
_A = (_rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * 2 + 1).astype(np.uint32)[:, None]
_B = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over a set of shingles."""
    keys, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for i in range(0, len(keys), 512):
        part = (keys[i:i + 512] * _A + _B).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def _sign(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py(), shingle_words)
                if not len(found):
                    out.append((doc, 0, None, None, None, None))
                    continue
                least = minima(found)
                bands = seeds.copy()
                for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                    bands = mix(bands + row)
                whole = mix(found).sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()
                out.append((doc, len(found), *(int(x.view(np.int64)) for x in whole),
                            least[:_SKETCH].astype(np.uint8).tobytes(), bands.view(np.int64)))
            if out:
                names = [c.split()[0] for c in _SIGNED.split(", ")]
                types = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    return rows


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity estimated from two sketches of 256 one-byte minima."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _SKETCH) for x in (a, b))
    return pd.Series(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def _of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given ids; a short list of ids is broadcast."""
    ids = stored(ids)
    return docs.join(F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc_id", "left_semi")


def _shared_parts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node, parts``: how many of a document's shingles other documents here have too, in each of 64 parts.

    A shingle's hash decides its part. Two documents have at most the lesser count of each part in common.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py(), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc, np.int64)), pa.array(found)], ["node", "shingle"])

    def counted(shingles: DataFrame, sign: int) -> DataFrame:
        part = F.col("shingle").bitwiseAND(_PARTS - 1).cast("int").alias("part")
        return shingles.groupBy("node", part).agg((F.count(F.lit(1)) * sign).cast("int").alias("n"))

    shingles = docs.mapInArrow(rows, "node long, shingle long")
    own = (shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
           .where("n = 1").select("node", "shingle"))
    found = (counted(shingles, 1).unionByName(counted(own, -1)).groupBy("node", "part").agg(F.sum("n").cast("int").alias("n"))
             .groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("found")))
    every = F.sequence(F.lit(0), F.lit(_PARTS - 1))
    return found.select("node", F.transform(every, lambda part: F.coalesce(F.try_element_at("found", part), F.lit(0))).alias("parts"))


def _confirmed(pairs: DataFrame, docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    percent = round(threshold * 100)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, left = [], None, None
        for x, y in zip(a, b):
            if x != last:
                last, left = x, shingle_set(x, shingle_words)
            right = shingle_set(y, shingle_words)
            both = len(np.intersect1d(left, right, assume_unique=True))
            out.append(100 * both >= percent * (len(left) + len(right) - both))
        return pd.Series(out, dtype=bool)

    pairs = stored(pairs)
    texts = _of(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(linked("text_a", "text_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least ``doc_id`` connected with the document; only that document is kept.
    ``threshold`` is taken in whole percent, from 0.8 up.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(docs.mapInArrow(_sign(shingle_words), _SIGNED))
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    banded = nodes.select("node", "n", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(banded.join(centres.select("band", "centre"), "band"))

    closest = (shared.where("node <> centre").groupBy("node", "centre").count()
               .groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("b")))
    links = _confirmed(closest, docs, threshold, shingle_words)
    first = components(links)

    # What is left: pairs of a bucket in different components. The largest component of a bucket
    # is only compared with the others, never with itself.
    sizes = first.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    labelled = shared.join(first.join(sizes, "component"), "node", "left").select(
        "band", "node", "n", F.coalesce("component", "node").alias("component"),
        F.coalesce("members", F.lit(1)).alias("members"))
    mixed = labelled.groupBy("band").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"),
        (F.min("component") != F.max("component")).alias("mixed")).where("mixed").select("band", "main")
    labelled = stored(labelled.join(mixed, "band"))
    parts = _shared_parts(_of(docs, labelled.select(F.col("node").alias("doc_id")).distinct()), shingle_words)
    keys = nodes.join(parts, "node").select(
        "node", "parts", F.aggregate("parts", F.lit(0), lambda total, n: total + n).alias("common"),
        F.transform("bands", lambda band: F.hash(band)).alias("keys")).where(F.col("common") >= (threshold - 1e-9) * F.col("n"))
    labelled = labelled.withColumn("band", F.hash("band")).join(keys, "node")
    others = labelled.where("component <> main").select(
        "band", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "common", "component", "keys", "parts")])
    least = (threshold - 1e-9) / (1 + threshold) * (F.col("n") + F.col("n_a"))  # shingles that a link has in common
    both = F.aggregate(F.zip_with("parts_a", "parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    apart = ((F.col("component") != F.col("component_a"))
             & ((F.col("component") == F.col("main")) | (F.col("node") > F.col("node_a")))
             & (F.least("common", "common_a") >= least) & (both >= least)
             & (F.array_intersect("keys_a", "keys")[0] == F.col("band")))  # a pair counts in the first bucket it shares
    pairs = others.join(labelled, "band").where(apart).select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()
    sketches = nodes.select("node", "sketch")
    likely = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
              .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
              .where(_likeness("sketch_a", "sketch_b") >= threshold - 0.13).select("a", "b"))
    links = links.unionByName(_confirmed(likely, docs, threshold, shingle_words))

    found = components(links)
    classes = (nodes.select("set_a", "set_b", "node").join(found, "node", "left")
               .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
