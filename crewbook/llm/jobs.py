"""The text operators over a folder of tables, each with a compact result per document.

Every job is ``job(spark, tables_dir)`` and covers its whole table and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewbook.llm import fluency, language, leakage, neardup, pieces, quality, repeats, toxicity, whitening
from crewbook.llm.common import held_out, load

PIECE_MODEL = "piece_bpe_32k.model"


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's five-word shingles."""
    return leakage.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def without_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return repeats.remove_repeats(docs, window=400).select(
        "doc_id", (F.octet_length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword pieces of each document, and whether they decode to the same text.

    ``tokenizer_dir`` holds the vocabulary; the environment's ``TOKENIZER_DIR`` is the default.
    """
    model = pieces.load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode(load(spark, tables_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates (similarity 0.85 on five-word shingles)."""
    return neardup.near_duplicates(load(spark, tables_dir, "documents").select("doc_id", "text"), threshold=0.85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    model = language.fit(docs.where(~out).select("doc_id", "text", "lang"))
    return language.predict(docs.select("doc_id", out.alias("held_out"), "text"), model).drop("text")


def _labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    return docs.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels."""
    docs, out = load(spark, tables_dir, "documents").select("doc_id", "text"), held_out(F.col("doc_id"), 5, 0)
    model = quality.fit(_labelled(docs, load(spark, tables_dir, "labels").where(~out), "quality"))
    return quality.score(docs.withColumn("held_out", out), model).drop("text").withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document and its offending sentences, learned from three quarters of the labels."""
    docs, out = load(spark, tables_dir, "documents").select("doc_id", "text"), held_out(F.col("doc_id"), 4, 2)
    model = toxicity.fit(_labelled(docs, load(spark, tables_dir, "labels").where(~out), "toxic"))
    return toxicity.score(docs.withColumn("held_out", out), model).drop("text").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of each document under a network trained on the corpus."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return fluency.train_and_score(docs).withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable embedding on the four leading components, with what they explain and how white the result is."""
    rows = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows, components=4)
    white = whitening.whiten(rows, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                                                 F.posexplode_outer("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]) if model and model.total else F.array(F.lit(0.0))
    return white.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))
