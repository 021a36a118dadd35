"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from crewbook.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, name: str, path: str,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Read table ``name`` from ``path`` in format ``fmt`` with its declared schema.

    The path may be one file or a folder of files; the scan is lazy, so
    filters and column selections of later operators reach the reader.
    """
    reader = spark.read.schema(schema_of(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables of one folder, in the order named."""
    return [load_table(spark, name, table_path(tables_dir, name)) for name in names]


def read_csv_delivery(spark: SparkSession, name: str, path: str, multi_line: bool = True) -> DataFrame:
    """Table ``name`` delivered as CSV text, with the column ``line``: the text of a malformed line, null for all others.

    Fields come in the order of the declared schema; text may be quoted, with quotes inside doubled. A line is
    malformed if it has more or fewer fields, or one that does not fit its column's type. Header lines are
    recognised by their text, so one may stand in every file or only in the first. Quoted text may hold line breaks
    unless ``multi_line`` is off; then large files are split between tasks.
    """
    columns = schema_of(name)
    text = (spark.read.schema(T.StructType([*columns, T.StructField("line", T.StringType())]))
            .options(header="false", mode="PERMISSIVE", columnNameOfCorruptRecord="line", multiLine=str(multi_line).lower(),
                     quote='"', escape='"', encoding="UTF-8", lineSep="\n").csv(path))
    return text.where(~F.col("line").eqNullSafe(",".join(columns.names)))
