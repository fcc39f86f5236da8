"""Group summaries: the plain one and an incrementally maintained one.

The incremental summary follows the counting method for view maintenance
(Gupta, Mumick and Subrahmanian, SIGMOD 1993): each change row adds or
subtracts its values.  Per group it stores a row count and, per measure, the
exact decimal sum of finite values, their count, and signed counts of NaN,
+inf and -inf.  Subtraction is exact, NaN never has to "cancel", and the
presented value follows Spark's double rules: any NaN (or both infinities)
gives NaN, an infinity gives that infinity, no value gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.labels import AGE_COLUMN, REGION_COLUMN
from stratum.operators.changes import CHANGE_TYPE, COMMIT_VERSION, DELETE, PREIMAGE

GOLD_KEYS = (AGE_COLUMN, REGION_COLUMN)
# Gold measures: (output column, source column, how it is summarised).
GOLD_MEASURES = (
    ("s_population", "population", "sum"),
    ("m_median_house_value", "median_house_value", "mean"),
)
GOLD_COLUMNS = (*GOLD_KEYS, *(m[0] for m in GOLD_MEASURES))

_DEC = "decimal(38,8)"
ROWS = "_rows"


def group_summary(df: DataFrame, keys: Sequence[str] = GOLD_KEYS,
                  measures: Sequence[tuple[str, str, str]] = GOLD_MEASURES) -> DataFrame:
    """One row per key combination: sums and plain means, Spark's null/NaN rules."""
    aggs = []
    for out, src, how in measures:
        if how == "sum":
            aggs.append(F.sum(src).cast("double").alias(out))
        elif how == "mean":
            aggs.append(F.avg(src).cast("double").alias(out))
        else:
            raise ValueError(f"unknown summary {how!r}")
    return df.groupBy(*keys).agg(*aggs)


# ---------------------------------------------------------------------------
# Signed counters
# ---------------------------------------------------------------------------

def _counter_names(src: str) -> tuple[str, str, str, str, str]:
    return (f"{src}__sum", f"{src}__n", f"{src}__nan", f"{src}__pinf", f"{src}__ninf")


def counter_columns(measures=GOLD_MEASURES) -> list[str]:
    cols = [ROWS]
    for _, src, _ in measures:
        cols.extend(_counter_names(src))
    return cols


def change_sign() -> Column:
    """+1 for inserts and post-images, -1 for pre-images and deletes."""
    t = F.col(CHANGE_TYPE)
    return F.when(t.isin(PREIMAGE, DELETE), F.lit(-1)).otherwise(F.lit(1))


def signed_counters(rows: DataFrame, keys: Sequence[str] = GOLD_KEYS, sign: Column | None = None,
                    extra_keys: Sequence[str] = (), measures=GOLD_MEASURES) -> DataFrame:
    """Per group (and ``extra_keys``), the signed counters of ``rows``.

    ``sign`` defaults to +1 for every row, which summarises a whole table.
    """
    s = F.lit(1) if sign is None else sign
    pos = s > 0
    aggs = [F.sum(s).cast("bigint").alias(ROWS)]
    for _, src, _ in measures:
        x = F.col(src).cast("double")
        nsum, nn, nnan, npinf, nninf = _counter_names(src)
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        dec = x.cast(_DEC)
        aggs += [
            F.coalesce(F.sum(F.when(finite, F.when(pos, dec).otherwise(-dec))),
                       F.lit(0).cast(_DEC)).cast(_DEC).alias(nsum),
            F.sum(F.when(finite, s).otherwise(0)).cast("bigint").alias(nn),
            F.sum(F.when(F.isnan(x), s).otherwise(0)).cast("bigint").alias(nnan),
            F.sum(F.when(x == F.lit(float("inf")), s).otherwise(0)).cast("bigint").alias(npinf),
            F.sum(F.when(x == F.lit(float("-inf")), s).otherwise(0)).cast("bigint").alias(nninf),
        ]
    return rows.groupBy(*keys, *extra_keys).agg(*aggs)


def add_counters(parts: DataFrame, keys: Sequence[str] = GOLD_KEYS,
                 measures=GOLD_MEASURES) -> DataFrame:
    """Sum counter rows per group and drop groups left with no rows."""
    aggs = [F.sum(c).alias(c) for c in counter_columns(measures)]
    out = parts.groupBy(*keys).agg(*aggs)
    return out.where(F.col(ROWS) > 0).select(
        *keys, *[F.col(c).cast(_DEC if c.endswith("__sum") else "bigint").alias(c)
                 for c in counter_columns(measures)])


def _present_one(src: str, how: str) -> Column:
    nsum, nn, nnan, npinf, nninf = (F.col(c) for c in _counter_names(src))
    value = nsum.cast("double") if how == "sum" else nsum.cast("double") / nn.cast("double")
    return (F.when((nnan > 0) | ((npinf > 0) & (nninf > 0)), F.lit(float("nan")))
             .when(npinf > 0, F.lit(float("inf")))
             .when(nninf > 0, F.lit(float("-inf")))
             .when(nn == 0, F.lit(None).cast("double"))
             .otherwise(value))


def present(counters: DataFrame, keys: Sequence[str] = GOLD_KEYS, measures=GOLD_MEASURES,
            extra: Sequence[str] = ()) -> DataFrame:
    """The summary columns a reader sees, derived from counters."""
    return counters.select(*extra, *keys, *[_present_one(src, how).alias(out)
                                            for out, src, how in measures])


# ---------------------------------------------------------------------------
# Summary history across versions
# ---------------------------------------------------------------------------

def counter_history(deltas: DataFrame, base: DataFrame | None, version: str = COMMIT_VERSION,
                    keys: Sequence[str] = GOLD_KEYS, measures=GOLD_MEASURES) -> DataFrame:
    """Cumulative counters per group at each version where the group changed.

    ``deltas`` are signed counters per group and ``version``; ``base`` the
    stored counters before the first of them.  The running-sum window is
    partitioned by group and holds one row per version, so it is bounded by
    the number of versions, not by the data.
    """
    ccols = counter_columns(measures)
    parts = deltas.select(*keys, F.col(version).cast("bigint").alias(version), *ccols)
    if base is not None:
        parts = base.select(*keys, F.lit(None).cast("bigint").alias(version), *ccols).unionByName(parts)
    w = (Window.partitionBy(*keys).orderBy(F.col(version).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = parts.select(*keys, version, *[F.sum(c).over(w).alias(c) for c in ccols])
    return running.where(F.col(version).isNotNull())


def history_to_feed(history: DataFrame, base: DataFrame | None, version: str = COMMIT_VERSION,
                    keys: Sequence[str] = GOLD_KEYS, measures=GOLD_MEASURES) -> DataFrame:
    """Summary change rows per version from a counter history.

    A group that gains its first row is an ``insert``, one that loses its last
    row a ``delete``; a group whose presented values differ (null equal to
    null, NaN equal to NaN) gives an update pair; unchanged groups give nothing.
    """
    outs = [m[0] for m in measures]
    states = present(history.withColumn("_alive", F.col(ROWS) > 0), keys, measures,
                     extra=[version, "_alive"])
    if base is not None:
        prior = present(base, keys, measures, extra=[]).select(
            F.lit(None).cast("bigint").alias(version), F.lit(True).alias("_alive"), *keys, *outs)
        states = prior.unionByName(states)
    w = Window.partitionBy(*keys).orderBy(F.col(version).asc_nulls_first())
    prev_struct = F.struct(*[F.col(c) for c in outs])
    paired = states.select(
        "*",
        F.lag(F.col("_alive")).over(w).alias("_was"),
        F.lag(prev_struct).over(w).alias("_prev"),
    ).where(F.col(version).isNotNull())
    was = F.coalesce(F.col("_was"), F.lit(False))
    alive = F.col("_alive")
    same = F.lit(True)
    for c in outs:
        same = same & F.col("_prev")[c].eqNullSafe(F.col(c))
    new_img = F.struct(*[F.col(c).alias(c) for c in outs])
    old_img = F.struct(*[F.col("_prev")[c].alias(c) for c in outs])
    images = (
        F.when(~was & alive, F.array(F.struct(new_img.alias("_img"), F.lit("insert").alias("_t"))))
         .when(was & ~alive, F.array(F.struct(old_img.alias("_img"), F.lit("delete").alias("_t"))))
         .when(was & alive & ~same, F.array(
             F.struct(old_img.alias("_img"), F.lit("update_preimage").alias("_t")),
             F.struct(new_img.alias("_img"), F.lit("update_postimage").alias("_t"))))
         .otherwise(F.array().cast("array<struct<_img:struct<%s>,_t:string>>"
                                   % ",".join(f"{c}:double" for c in outs)))
    )
    return (paired.select(*keys, version, F.inline(images))
                  .select(*keys, *[F.col("_img")[c].alias(c) for c in outs],
                          F.col("_t").alias(CHANGE_TYPE), F.col(version).alias(COMMIT_VERSION)))


def history_per_version(history: DataFrame, last_version: int, version: str = COMMIT_VERSION,
                        keys: Sequence[str] = GOLD_KEYS, measures=GOLD_MEASURES) -> DataFrame:
    """Counters of every group at every version from its change point until
    the next one (or ``last_version``), dropping versions where it has no rows.

    Uses a range ``explode`` per change point instead of a cross join of
    groups and versions.
    """
    w = Window.partitionBy(*keys).orderBy(version)
    nxt = F.lead(F.col(version)).over(w)
    spans = history.select("*", F.coalesce(nxt - 1, F.lit(last_version).cast("bigint")).alias("_until"))
    expanded = spans.select(
        *[c for c in history.columns if c != version],
        F.explode(F.sequence(F.col(version), F.col("_until"))).alias(version))
    return expanded.where(F.col(ROWS) > 0)
