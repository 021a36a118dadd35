"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crewbook.session import checkpoint_dir


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side(df: DataFrame, broadcast_rows: int = 200_000) -> DataFrame:
    """``df``, a few plain columns, stored as one side of a join: broadcast if it has at most ``broadcast_rows`` rows."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= broadcast_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def held_out(doc_id: Column, folds: int, fold_no: int) -> Column:
    return fold(doc_id, folds) == fold_no


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows if there are fewer.

    Only the row count is computed first, so the choice needs no sort.
    """
    total = rows.count()
    if total <= limit:
        return rows
    share = int(limit / total * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share)
