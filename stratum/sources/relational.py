"""Relational sources read in parallel key ranges, each row exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``num_partitions`` ranges.

    The ranges cover every value: the first also takes values below
    ``lower`` and nulls, the last everything from its start upwards, so no
    row is lost or read twice whatever the bounds.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    if upper < lower:
        lower, upper = upper, lower
    n = max(1, min(num_partitions, upper - lower + 1))
    step = (upper - lower + 1) / n
    edges = [lower + int(round(step * i)) for i in range(1, n)]
    if not edges:
        return ["1 = 1"]
    preds = [f"{column} < {edges[0]} OR {column} IS NULL"]
    for lo, hi in zip(edges, edges[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {edges[-1]}")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str,
                     num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table over JDBC in ``num_partitions`` parallel key ranges.

    The key bounds come from one ``MIN``/``MAX`` query pushed to the database.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    preds = range_predicates(column, int(bounds["lo"]), int(bounds["hi"]), num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_ranges(source: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """The same range split applied to any table source: one filtered scan per
    range (pushed down to the source), unioned."""
    bounds = source.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds["lo"] is None:
        return source
    preds = range_predicates(column, int(bounds["lo"]), int(bounds["hi"]), num_partitions)
    return reduce(DataFrame.unionByName, [source.where(p) for p in preds])
