"""Repeatable row keys and occurrence numbers that tolerate huge groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 100_000


def content_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the named double values with nulls written out by field name,
    so (null, 1) and (1, null) hash differently.  -0.0 is folded into 0.0
    because the two compare equal."""
    fields = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in columns]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.sha2(doc, 256)


def occurrence_numbers(df: DataFrame, group: str, file_col: str, pos_col: str,
                       output: str = "occurrence", bucket_rows: int = DEFAULT_BUCKET_ROWS
                       ) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... in (``file_col``, ``pos_col``) order.

    A plain ``row_number`` window would put a whole group in one task.  Here
    rows are cut into buckets of ``bucket_rows`` consecutive positions of one
    file: bucket sizes come from a partially aggregated count, each bucket's
    offset from a running sum over the group's buckets (one row per bucket),
    and the final ``row_number`` runs per bucket, so no task holds more than
    ``bucket_rows`` rows of a group however large it is.
    """
    bucket = F.floor(F.col(pos_col) / F.lit(bucket_rows)).cast("bigint")
    rows = df.withColumn("_bucket", bucket)
    sizes = rows.groupBy(group, file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(group).orderBy(file_col, "_bucket")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(group, file_col, "_bucket",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, [group, file_col, "_bucket"])
    inner = Window.partitionBy(group, file_col, "_bucket").orderBy(pos_col)
    return (joined.withColumn(output, F.row_number().over(inner) + F.col("_offset"))
                  .drop("_bucket", "_offset"))


def row_key(df: DataFrame, content: Sequence[str], file_col: str, pos_col: str,
            output: str = "row_key", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Give each row a repeatable key from its content and occurrence number.

    Rows with equal content (null equal to null, NaN equal to NaN) are
    numbered in (``file_col``, ``pos_col``) order; the key is the content hash
    plus that number, so it depends on neither the run nor the partitioning.
    Never ``monotonically_increasing_id``, which depends on partitioning.
    """
    hashed = df.withColumn("_content", content_hash(content))
    numbered = occurrence_numbers(hashed, "_content", file_col, pos_col, "_occurrence", bucket_rows)
    key = F.concat_ws("-", F.col("_content"), F.col("_occurrence").cast("string"))
    return numbered.withColumn(output, key).drop("_content", "_occurrence")
