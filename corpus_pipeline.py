"""Documents made ready for training in five stages, each stored before the next one starts.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stages
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from crewbook.llm import language, leakage, neardup, pieces, repeats
from crewbook.llm.common import load
from crewbook.llm.jobs import PIECE_MODEL
from crewbook.session import work_dir

LONG_WORDS = 50
"""Repeated passages of more words than this are removed."""


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told: null texts, texts without letters and undecided ones go."""
    model = language.fit(docs.select("doc_id", "text", "lang"))
    found = language.predict(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates; of identical rows, one."""
    groups = neardup.near_duplicates(docs.select("doc_id", "text"), threshold=0.8)
    left = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    once = left.where("doc_id is not null").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
    return once.unionByName(left.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without repeated passages of more than 50 words; documents with nothing else go."""
    cut = repeats.remove_repeats(docs, window=2 * LONG_WORDS + 1, over_words=LONG_WORDS, as_text=True).withColumn("_cut", F.size("removed") > 0)
    return (cut.withColumn("text", F.when(F.col("_cut"), F.col("kept")).otherwise(F.col("text"))).where("not _cut or length(text) > 0")
            .withColumn("n_chars", F.when(F.col("_cut"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = leakage.find_leaks(docs.select("doc_id", "text"), load(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents with the subword pieces of their text."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode(docs, model).withColumn("exact", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("long_repeats", without_repeats),
    ("benchmark_leaks", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    folder, docs = work_dir(spark, "corpus"), load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
