"""Stored output on any file system that Spark reaches.

A plain path belongs to the cluster's default file system, which need not be a
disk of the machine that plans the job, so paths are only looked up through Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def _located(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    hadoop, system = _located(spark, path)
    return system.exists(hadoop)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file (and its folders); one that exists stays."""
    hadoop, system = _located(spark, path)
    system.createNewFile(hadoop) or system.exists(hadoop)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; an empty one if nothing was written there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, sorted; none if it does not exist."""
    hadoop, system = _located(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(hadoop)) if system.exists(hadoop) else []


def join_files(spark: SparkSession, folder: str, target: str, header: str) -> None:
    """Write ``header`` and then the part files of ``folder``, in order, as the one file ``target``.

    The bytes pass through a fixed buffer, so a file may be of any size. An existing target is an error.
    """
    jvm = spark.sparkContext._jvm
    path, system = _located(spark, target)
    out = system.create(path, False)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for name in names_in(spark, folder):
            if name.startswith("part-"):
                part = system.open(jvm.org.apache.hadoop.fs.Path(folder, name))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
                finally:
                    part.close()
    finally:
        out.close()


def without_stored(rows: DataFrame, stored: DataFrame, *key: str) -> DataFrame:
    """``rows`` whose ``key`` (one column or more) is not in the table ``stored``.

    The range of the rows' first key column filters the stored files first, so a few new rows do not read the
    keys of the whole table. ``rows`` is evaluated once more for that range: pass rows that are cheap to read.
    """
    low, high = rows.agg(F.min(key[0]), F.max(key[0])).first()
    near = stored.where(F.col(key[0]).between(low, high)) if low is not None else stored.limit(0)
    return rows.join(near.select(*key), list(key), "left_anti")
