"""Band and threshold labels as plain CASE WHEN expressions.

Both labels stay inside whole-stage codegen.  Spark orders NaN above every
number and a comparison with null is never true, so null and NaN inputs fall
through to the last label, which is the behaviour the housing summaries need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Housing age bands: upper edges are exclusive (18 is "ate_29", 37 is "acima_37").
AGE_BAND_EDGES = (18.0, 29.0, 37.0)
AGE_BAND_LABELS = ("de_0_ate_18", "ate_29", "ate_37", "acima_37")

# North/south split by longitude: strictly below -119 is "norte", anything else "sul".
REGION_THRESHOLD = -119.0
REGION_BELOW, REGION_OTHER = "norte", "sul"

AGE_COLUMN = "age"
REGION_COLUMN = "california_region"


def band(column: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``column`` by half-open bands ``(-inf, e1), [e1, e2), ... [en, +inf)``.

    ``labels`` has one more entry than ``edges``; the last one also takes null
    and NaN.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("band edges must be ascending")
    c = F.col(column) if isinstance(column, str) else column
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def threshold(column: str | Column, limit: float, below: str, other: str) -> Column:
    """``below`` when ``column < limit``, else ``other`` (also null and NaN)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c < F.lit(limit), F.lit(below)).otherwise(F.lit(other))


def age_band(column: str | Column = "housing_median_age") -> Column:
    return band(column, AGE_BAND_EDGES, AGE_BAND_LABELS)


def region(column: str | Column = "longitude") -> Column:
    return threshold(column, REGION_THRESHOLD, REGION_BELOW, REGION_OTHER)


def bucketize(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str],
              output: str) -> DataFrame:
    """Add ``output`` holding the band label of ``column``."""
    return df.withColumn(output, band(column, edges, labels))


def threshold_label(df: DataFrame, column: str, limit: float, below: str, other: str,
                    output: str) -> DataFrame:
    """Add ``output``: ``below`` where ``column < limit``, else ``other``."""
    return df.withColumn(output, threshold(column, limit, below, other))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored.

    A rename onto a name that already exists is rejected, because Spark would
    silently produce two columns with the same name.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    remaining = set(df.columns) - set(present)
    clash = [new for new in present.values() if new in remaining]
    if clash:
        raise ValueError(f"rename would duplicate existing columns: {clash}")
    return df.withColumnsRenamed(present) if present else df


def enrich_housing(df: DataFrame) -> DataFrame:
    """Silver transform: keep every input column and append ``age`` and
    ``california_region``.  One projection, so Catalyst fuses it with the scan."""
    return df.select("*", age_band().alias(AGE_COLUMN), region().alias(REGION_COLUMN))
