"""Plain file sources and sinks: CSV with a header, Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options) -> DataFrame:
    """Comma-separated text with a header row.

    Pass ``schema`` in production: inference costs an extra pass over the
    files and can change types from one delivery to the next.
    """
    reader = spark.read.option("header", "true").option("sep", ",")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new path; an existing path raises and is left untouched."""
    df.write.mode("errorifexists").parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` (``df`` must not read ``path``)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
