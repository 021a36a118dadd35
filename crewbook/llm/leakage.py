"""Benchmark items found inside longer documents.

An item leaks into a document that contains at least ``threshold`` of the item's
distinct word shingles. Words are runs of letters and digits in any case.

Items are partitioned by size. An item's sketch is its ``k`` shingles with the
smallest hashes, where ``k`` follows from the size: a document that lacks at most
``n - ceil(threshold * n)`` of ``n`` shingles has at least one of any
``n - ceil(threshold * n) + 1``. So the search for sketches loses no match, and
documents that share one are then compared with the whole item.

Results: items of fewer than ``shingle_words`` words match as one string of words;
items without words match nothing, nor do null or empty texts; repeated rows
count once; either table may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crewbook.llm.common import stored

BROADCAST_ROWS = 200_000
"""Tables up to this many narrow rows are broadcast; larger ones are joined by a shuffle."""


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of a word array's distinct strings of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))))


def _small(table: DataFrame) -> DataFrame:
    """The stored table, marked for broadcast if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _found(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """Documents joined with the given item shingles, for each shingle size in use."""
    # A column of its own keeps the words from being split again for every shingle.
    words = docs.select("doc_id", _words("text").alias("words"))
    hits = [words.select("doc_id", F.explode(_shingles(F.col("words"), n)).alias("shingle"), F.lit(n).alias("width"))
            for n in sizes]
    table = hits[0]
    for more in hits[1:]:
        table = table.unionByName(more)
    return table.join(shingles, ["shingle", "width"])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id, item_id, containment`` for every document (``doc_id, text``) that holds an item (``item_id, text``)."""
    words = items.select("item_id", F.xxhash64("text").alias("item_text"), _words("text").alias("words"))
    parts = [words.where(F.size("words") == n if n < shingle_words else F.size("words") >= n)
             .select("item_id", "item_text", F.lit(n).alias("width"), _shingles(F.col("words"), n).alias("shingles"))
             for n in range(1, shingle_words + 1)]
    sets = parts[0]
    for part in parts[1:]:
        sets = sets.unionByName(part)
    size = F.size("shingles")
    depth = (size - F.ceil(threshold * size - F.lit(1e-9)) + 1).cast("int")
    sets = stored(sets.distinct().withColumn("n", size).withColumn(
        # Another universal hash of each shingle gives the order for the minima.
        "sketch", F.transform(F.slice(F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("h"), s.alias("s")))),
                                      F.lit(1), depth), lambda x: x["s"])))
    widths = sorted(r[0] for r in sets.select("width").distinct().collect())  # at most ``shingle_words`` values
    if not widths:
        widths = [shingle_words]
    sketches = _small(stored(sets.select("width", F.explode("sketch").alias("shingle")).distinct()))
    # A document that holds any sketch shingle is compared in full.
    near = stored(_found(docs, sketches, widths).select("doc_id").distinct())
    whole = _small(stored(sets.select("item_id", "item_text", "width", "n", F.explode("shingles").alias("shingle"))))
    return (_found(docs.join(_small(near), "doc_id", "left_semi"), whole, widths)
            .groupBy("doc_id", "item_id", "item_text", "n").agg(F.count_distinct("shingle").alias("shared"))
            .where(F.col("shared") >= threshold * F.col("n") - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("n")).alias("containment")))
