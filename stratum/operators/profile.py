"""Column profiles computed as single distributed aggregates.

Each profile is one ``agg`` over the table (map-side partial aggregation,
one tiny shuffle), unpivoted into one row per column with ``inline``.  NaN
is turned into null first, so statistics skip it the way pandas does;
Spark's own ``max`` and ``stddev_samp`` would otherwise return NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.compare import nan_to_null


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose type is numeric, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        raise ValueError("no numeric columns to profile")
    return cols


def _value(c: str):
    return nan_to_null(F.col(c).cast("double"))


def column_stddev(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, ordinal, stddev)``: sample standard deviation (n - 1) per
    column, null and NaN skipped, null below two values."""
    cols = _columns(df, columns)
    stats = df.agg(*[F.stddev_samp(_value(c)).alias(f"_s{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("ordinal"),
                              F.col(f"_s{i}").cast("double").alias("stddev"))
                     for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))


def max_stddev_column(stddevs: DataFrame) -> DataFrame:
    """The column with the largest standard deviation; ties go to the lowest
    ordinal; ``(null, null)`` when every deviation is null."""
    best = stddevs.agg(F.max_by(F.struct("column", "stddev"),
                                F.struct(F.col("stddev"), -F.col("ordinal"))).alias("b"))
    return best.select(
        F.when(F.col("b.stddev").isNotNull(), F.col("b.column")).alias("column"),
        F.col("b.stddev").alias("stddev"))


def column_extremes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, ordinal, min_value, max_value)`` per column, null and NaN skipped."""
    cols = _columns(df, columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(_value(c)).alias(f"_lo{i}"), F.max(_value(c)).alias(f"_hi{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("ordinal"),
                              F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
                     for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))


def global_extremes(extremes: DataFrame) -> DataFrame:
    """``(global_max, global_min)`` over a :func:`column_extremes` result."""
    return extremes.agg(F.max("max_value").alias("global_max"),
                        F.min("min_value").alias("global_min"))


def global_max(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return global_extremes(column_extremes(df, columns)).select("global_max")


def global_min(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return global_extremes(column_extremes(df, columns)).select("global_min")


def approx_medians(df: DataFrame, columns: Sequence[str] | None = None,
                   accuracy: int = 10000) -> DataFrame:
    """``(column, median)``: approximate median per column (rank error about
    n / accuracy), null and NaN skipped, null when no value remains."""
    cols = _columns(df, columns)
    stats = df.agg(*[F.percentile_approx(_value(c), 0.5, accuracy).alias(f"_m{i}")
                     for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("double").alias("median"))
                     for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))
