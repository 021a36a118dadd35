"""Removal of long passages that occur more than once anywhere in a corpus.

A byte is removed if it lies in a string of ``window`` bytes that also starts
at another place, in the same document or another one. The work follows a
sparse suffix array:

* Every window has a *leader*: of its ``gram``-byte strings, the one with the
  smallest hash, leftmost on ties. Equal windows have equal leaders at equal
  offsets, so only suffixes that start at leaders need sorting. Neighbouring
  windows with the same leader form one *run*, a row of five integers.
* Splitters taken from a sample range-partition the suffixes by their leading
  tokens (the hash of the leader) and then by the rest of the row, so that even
  one very common passage is spread over many buckets. Each bucket sorts
  locally, compares neighbours, and groups that reach over a bucket's boundary
  are settled from two rows per bucket.
* A run whose whole text occurs elsewhere is repeated in full. A run that only
  shares its leader with different runs is cut into shorter blocks of windows,
  then into single windows, which go through the same sort.

Results: a null text counts as empty; texts shorter than ``window`` bytes keep
everything; repeated rows are copies of each other, so their long passages go;
an empty table gives an empty result; other columns are passed through. With
``over_words``, a passage goes only if it has more words than that.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from crewbook.llm.common import shuffle_partitions, stored
from crewbook.llm.hashing import PUNCTUATION, Hashes, mix

BLOCK = 16
"""Windows per block when a run is cut up."""

_WORD = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|[^\s\xe3-\xe9]+")
"""A Chinese character or kana, which stand without spaces, or a string without white space."""

_PIECE = 1 << 20
_POS = np.uint64((1 << 24) - 1)
_ROWS = "doc_id long, text_hash long, at long, lead long, whole long, bucket int"
_SORTED = ("doc_id long, text_hash long, at long, lead long, whole long, repeated boolean, "
           "first boolean, several boolean, edge_whole boolean, edge_lead boolean, bucket int")


def _tagged(hashes: np.ndarray, *tags: np.ndarray) -> np.ndarray:
    for tag in tags:
        hashes = mix(hashes + tag.astype(np.uint64) * np.uint64(0x5851F42D4C957F2D))
    return hashes


def _pack(start, count, offset) -> np.ndarray:
    """First window, number of further windows and distance of the leader in one integer."""
    return (start << 24) | (count << 12) | offset


def _runs(text: bytes, window: int, gram: int):
    """Runs of windows with one leader: packed place, leader hash, hash of the run's whole text."""
    for base in range(0, max(len(text) - window + 1, 0), _PIECE):
        piece = text[base:base + _PIECE + window - 1]
        hashes, windows = Hashes(piece), len(piece) - window + 1
        place = np.arange(len(piece) - gram + 1)
        grams = hashes(place, place + gram)
        least, width, reach = (grams & ~_POS) | place.astype(np.uint64), 1, window - gram + 1
        while width * 2 <= reach:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        least = np.minimum(least[:windows], least[reach - width:reach - width + windows])
        leader = (least & _POS).astype(np.int64)
        start = np.flatnonzero(np.r_[True, leader[1:] != leader[:-1]])
        count = np.r_[start[1:], windows] - 1 - start
        leader = leader[start]
        whole = _tagged(hashes(start, start + count + window), leader - start, count)
        yield _pack(start + base, count, leader - start), grams[leader], whole


def _blocks(text: bytes, places: np.ndarray, leads: np.ndarray, window: int, width: int):
    """Each run cut into blocks of up to ``width`` windows, aligned to the leader.

    The common core of a block's windows takes the leader's part: blocks with
    different cores share no window.
    """
    at, count, offset = places >> 24, (places >> 12) & 4095, places & 4095
    leader = at + offset
    first, last = offset // width, (offset - count) // width
    blocks = first - last + 1
    run = np.repeat(np.arange(len(at)), blocks)
    block = np.repeat(first, blocks) - (np.arange(len(run)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    start = np.maximum(leader[run] - block * width - width + 1, at[run])
    end = np.minimum(leader[run] - block * width, at[run] + count[run])
    low = leader[run] - block * width
    for base in range(0, len(text), _PIECE):
        here = (start >= base) & (start < base + _PIECE)
        if not here.any():
            continue
        hashes = Hashes(text[base:base + _PIECE + 2 * window])
        s, e, lo, b = start[here] - base, end[here] - base, low[here] - base, block[here]
        core = _tagged(hashes(lo, lo - width + 1 + window), b, leads[run[here]].view(np.uint64))
        whole = _tagged(hashes(s, e + window), lo - s, e - s)
        yield _pack(s + base, e - s, leader[run[here]] - base - s), core, whole


def _bucket(lead: np.ndarray, whole: np.ndarray, doc: np.ndarray, at: np.ndarray, splitters: list[tuple], leads: np.ndarray) -> np.ndarray:
    """Bucket of each row: splitters are compared by leading tokens, ties by the rest."""
    low, high = np.searchsorted(leads, lead, "left"), np.searchsorted(leads, lead, "right")
    for i in np.flatnonzero(low != high):
        low[i] = bisect_left(splitters, (int(lead[i]), int(whole[i]), int(doc[i]), int(at[i])))
    return low.astype(np.int32)


def _suffixes(docs: DataFrame, cut, splitters: list[tuple]) -> DataFrame:
    """Suffix rows of every text; ``cut`` yields them for one row of ``docs``."""
    leads = np.array([s[0] for s in splitters], np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(name) for name in batch.schema.names]
            parts, held = [], 0
            for i in range(batch.num_rows):
                values = [c[i].as_py() for c in cols]
                doc = values[0]
                for at, lead, whole in cut(*values[2:]):
                    lead, whole, same_doc = lead.view(np.int64), whole.view(np.int64), np.full(len(at), doc)
                    parts.append((same_doc, np.full(len(at), values[1]), at, lead, whole,
                                  _bucket(lead, whole, same_doc, at, splitters, leads)))
                    held += len(at)
                if held > 200_000 or parts and i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                                     ["doc_id", "text_hash", "at", "lead", "whole", "bucket"])
                    parts, held = [], 0

    return docs.mapInArrow(rows, _ROWS)


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket by leading tokens, then ties by the rest, and compare neighbours.

    Only rows that share their leader, or might share it with the next bucket, are returned.
    """
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    names = ["doc_id", "text_hash", "at", "lead", "whole"]
    doc, text, at, lead, whole = (table.column(n).to_numpy() for n in names)
    order = np.argsort(lead, kind="stable")
    tied = lead[order]
    edge = np.r_[True, tied[1:] != tied[:-1]]
    ties = np.flatnonzero(~edge | ~np.r_[edge[1:], True])
    order[ties] = order[ties][np.lexsort((at[order[ties]], doc[order[ties]], whole[order[ties]], tied[ties]))]
    doc, text, at, lead, whole = (c[order] for c in (doc, text, at, lead, whole))
    new_lead = np.r_[True, lead[1:] != lead[:-1]]
    first = new_lead | np.r_[True, whole[1:] != whole[:-1]]
    group, unit = np.cumsum(new_lead) - 1, np.cumsum(first) - 1
    repeated = np.bincount(unit)[unit] > 1
    several = np.bincount(group[first])[group] > 1
    edge_lead = (group == 0) | (group == group[-1])
    edge_whole = (unit == 0) | (unit == unit[-1])
    keep = repeated | several | edge_lead
    cols = [doc, text, at, lead, whole, repeated, first, several, edge_whole, edge_lead,
            np.full(len(doc), TaskContext.get().partitionId(), np.int32)]
    for part in pa.Table.from_arrays([pa.array(c[keep]) for c in cols],
                                     [c.split()[0] for c in _SORTED.split(", ")]).to_batches(100_000):
        yield part


def _compare(suffixes: DataFrame, buckets: int) -> DataFrame:
    """Suffixes that share their leader, marked: whole text ``repeated``, ``first`` of its kind,
    ``several`` different texts with this leader."""
    rows = stored(suffixes.repartitionById(buckets, F.col("bucket")).mapInArrow(_sort_bucket, _SORTED))
    # At most two groups a bucket reach over its boundaries, so these tables have O(buckets) rows.
    wholes = F.broadcast(rows.where("edge_whole").groupBy("lead", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min("bucket").alias("at_bucket")))
    leads = F.broadcast(rows.where("edge_lead").groupBy("lead").agg(
        (F.min("whole") != F.max("whole")).alias("differ")))
    return rows.join(wholes, ["lead", "whole"], "left").join(leads, ["lead"], "left").select(
        "doc_id", "text_hash", "at", "lead",
        F.coalesce(F.col("n") > 1, "repeated").alias("repeated"),
        (F.col("first") & F.coalesce(F.col("at_bucket") == F.col("bucket"), F.lit(True))).alias("first"),
        F.coalesce("differ", "several").alias("several"))


def _splitters(rows: DataFrame, buckets: int) -> list[tuple]:
    """``buckets - 1`` evenly spaced rows of a sorted sample: at most 100 of ``rows`` a bucket, chosen by hash."""
    chosen = rows.select("lead", "whole", "doc_id", "at").orderBy(F.xxhash64("doc_id", "text_hash", "at"), "at").limit(100 * buckets)
    sample = sorted(tuple(r) for r in chosen.collect())
    return sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []


def _spread(suffixes: DataFrame, buckets: int) -> DataFrame:
    """Stored suffixes, assigned to buckets by splitters from a sample of about 40 rows a bucket."""
    share = min(1.0, 40 * buckets / max(suffixes.count(), 1))
    place = F.pmod(F.xxhash64("doc_id", "text_hash", "at"), F.lit(1_000_000))
    splitters = _splitters(suffixes.where(place < int(share * 1_000_000)), buckets)
    leads = np.array([s[0] for s in splitters], np.int64)

    @F.pandas_udf("int")
    def bucket(lead: pd.Series, whole: pd.Series, doc: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(_bucket(*(c.to_numpy() for c in (lead, whole, doc, at)), splitters, leads))

    return suffixes.withColumn("bucket", bucket("lead", "whole", "doc_id", "at"))


def repeated_spans(texts: DataFrame, window: int = 400) -> DataFrame:
    """Byte spans covered by repeated windows: ``doc_id, text_hash, spans`` (unmerged, start and end).

    ``texts`` has ``doc_id``, ``text_hash`` and ``body`` (bytes).
    """
    gram, buckets = window // 2, shuffle_partitions(texts.sparkSession)
    long_texts = texts.where(F.length("body") >= window)
    runs = functools.partial(_runs, window=window, gram=gram)
    # About 8 sampled texts a bucket, and an eighth of their suffixes.
    share = min(1.0, 8 * buckets / max(texts.count(), 1))
    sample = long_texts.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1_000_000)) < int(share * 1_000_000))
    spread = _suffixes(sample, runs, []).where(F.pmod(F.xxhash64("doc_id", "at"), F.lit(8)) == 0)
    splitters = _splitters(spread, buckets)
    found = _compare(_suffixes(long_texts, runs, splitters), buckets)
    covered = [found.where("repeated")]
    for width in (BLOCK, 1):
        open_runs = (found.where("first and several").groupBy("doc_id", "text_hash")
                     .agg(F.collect_list(F.struct("at", "lead")).alias("runs")))
        rows = long_texts.join(open_runs, ["doc_id", "text_hash"]).select(
            "doc_id", "text_hash", "body", F.col("runs.at").alias("places"), F.col("runs.lead").alias("leads"))

        def cut(body, places, leads, width=width):
            return _blocks(body, np.array(places, np.int64), np.array(leads, np.int64), window, width)

        found = _compare(_spread(stored(_suffixes(rows, cut, [])), buckets), buckets)
        covered.append(found.where("repeated"))
    start = F.shiftright("at", 24)
    spans = [c.select("doc_id", "text_hash", F.struct(
        start.alias("start"), (start + F.shiftright("at", 12).bitwiseAND(F.lit(4095)) + window).alias("end")
    ).alias("span")) for c in covered]
    return (functools.reduce(DataFrame.unionByName, spans).groupBy("doc_id", "text_hash")
            .agg(F.collect_list("span").alias("spans")))


def _merge(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(s, e) for s, e in merged]


def _words(text: bytes, start: int, end: int) -> int:
    """Words of ``text[start:end]``; a word that goes on beyond an end is not counted there."""
    cut = sum(0 < at < len(text) and not PUNCTUATION[text[at - 1]] and not PUNCTUATION[text[at]] for at in (start, end))
    return sum(1 for _ in _WORD.finditer(text, start, end)) - cut


def _wordy(text: bytes, spans: list[dict], window: int, over_words: int) -> list[dict]:
    """Stretches of ``text`` in which every window is repeated, if they have more than ``over_words`` words.

    Passages that only touch or overlap by less than a window are separate stretches.
    """
    starts = _merge([{"start": s["start"], "end": s["end"] - window + 1} for s in spans])
    return [{"start": a, "end": b + window - 1} for a, b in starts if _words(text, a, b + window - 1) > over_words]


def remove_repeats(docs: DataFrame, window: int = 400, over_words: int = 0, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (maximal removed byte spans).

    ``as_text`` gives ``kept`` as a string; what is left of a character in which a span ends goes with the span.

    ``docs`` needs ``doc_id`` (integer) and ``text``. To find every passage of more than
    ``over_words`` words, ``window`` must be at most ``2 * over_words + 1``: one-letter words and spaces.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    keys = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"),
                       F.xxhash64(body).alias("text_hash"), body.alias("body"))
    spans = repeated_spans(keys, window).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    joined = docs.withColumn("_body", body).join(
        spans, (F.coalesce(docs["doc_id"], F.lit(-1)) == F.col("_id")) & (F.xxhash64("_body") == F.col("_hash")), "left")
    removed = "array<struct<start:long,end:long>>"

    kind = "string" if as_text else "binary"

    @F.pandas_udf(f"struct<kept:{kind},removed:{removed}>")
    def cut_out(bodies, spans):
        kept, gone = [], []
        for text, found in zip(bodies, spans):
            if text is None:
                kept.append(None)
                gone.append(None)
                continue
            merged = _merge(_wordy(text, found, window, over_words) if over_words else found)
            ends = [0, *(x for span in merged for x in span), len(text)]
            left = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            gone.append([{"start": a, "end": b} for a, b in merged])
        return pd.DataFrame({"kept": kept, "removed": gone})

    # Filters on its result would otherwise run the function once more for every row.
    cut_out = cut_out.asNondeterministic()
    untouched = F.struct(F.col("_body").cast(kind).alias("kept"), F.array().cast(removed).alias("removed"))
    return (joined.withColumn("_out", F.when(F.col("spans").isNull(), untouched).otherwise(
        cut_out(F.when(F.col("spans").isNotNull(), F.col("_body")), "spans")))
            .select(*[docs[c] for c in docs.columns], "_out.kept", "_out.removed"))
