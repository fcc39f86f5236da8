"""Joins that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.changes import assert_unique_keys

# Largest lookup side (bytes as text) that is broadcast; beyond it the join is salted.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
# A key with more rows than this is spread over several tasks.
HOT_ROWS = 1_000_000


def measured_bytes(small: DataFrame) -> int:
    """Size of a frame's values as text, plus eight bytes each (one aggregate)."""
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8
                 for c in small.columns), F.lit(0).cast("bigint"))
    return small.agg(F.sum(width)).first()[0] or 0


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], salt_cols: Sequence[str],
                how: str = "inner", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Join a large frame to a lookup frame with unique ``on`` keys.

    The lookup side is broadcast only after its size is checked against
    ``max_broadcast_bytes``.  Beyond that bound both sides are shuffled.  Keys
    that more than ``hot_rows`` rows of the large side have are salted by a
    hash of ``salt_cols``, and only their lookup rows are replicated once per
    salt, so a hot key is spread over ``salt_buckets`` tasks instead of one.
    Rows without a key match nothing and are always spread.
    ``salt_cols`` must tell the rows of one key apart.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    on = list(on)
    if set(salt_cols) <= set(on):
        raise ValueError("salt_cols must tell the rows of one key apart")
    if measured_bytes(small) <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    hot = (big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
           .select(*on, F.lit(True).alias("_hot")))
    keyless = F.lit(False)
    for column in on:
        keyless = keyless | F.col(column).isNull()
    spread = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)).cast("int")
    salted_big = big.join(F.broadcast(hot), on, "left").withColumn(
        "_salt", F.when(F.col("_hot") | keyless, spread).otherwise(0)).drop("_hot")
    salted_small = small.join(F.broadcast(hot), on, "left").withColumn("_salt", F.explode(
        F.sequence(F.lit(0), F.when(F.col("_hot"), salt_buckets - 1).otherwise(0)))).drop("_hot")
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")


def flatten_one_to_one(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       columns: Sequence[str]) -> DataFrame:
    """Left rows with ``columns`` of the matching right row (null when none).

    Both sides must be unique on their non-null key, which is checked first,
    so the join can neither drop nor repeat a left row.  A null key never
    matches; such rows stay out of the join.
    """
    assert_unique_keys(left, [left_key], "left side")
    assert_unique_keys(right, [right_key], "right side")
    r = right.select(F.col(right_key).alias("_rk"), *columns)
    joined = left.where(F.col(left_key).isNotNull()).join(r, F.col(left_key) == F.col("_rk"), "left")
    keyless = left.where(F.col(left_key).isNull()).select(
        "*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in columns])
    return joined.drop("_rk").unionByName(keyless)


def remove_sensitive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named sensitive columns; naming a column the frame lacks is an
    error, so a typo can never let a column through."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"sensitive columns not found: {missing}")
    drop = {present[c.lower()] for c in columns}
    return df.select(*[c for c in df.columns if c not in drop])


def as_of_join(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str,
               span: int = 86_400) -> DataFrame:
    """Each event with ``_state``, the newest state row of its key at or before the event's time.

    Events and states are sorted together per key and span of ``span``
    seconds; what an earlier span left behind is carried over.  So a key that
    holds a large share of the events is split by time.  Events without a
    state, a key or a time keep their row with a null ``_state``.
    """
    row = F.struct(*states.columns)
    sides = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.lit(1).alias("_side"),
                          F.struct(*events.columns).alias("_event"), F.lit(None).cast(
                              states.select(row.alias("s")).schema["s"].dataType).alias("_own"))
    sides = sides.unionByName(
        states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(state_time).alias("_at"), F.lit(0).alias("_side"), row.alias("_own")),
        allowMissingColumns=True)
    sides = sides.withColumn("_span", F.floor(F.unix_seconds("_at") / span))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    within = Window.partitionBy("_key", "_span").orderBy("_at", "_side")
    left = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sides.where(timed).groupBy("_key", "_span")
               .agg(F.max_by("_own", F.when(F.col("_side") == 0, F.col("_at"))).alias("_last"))
               .select("_key", "_span", F.last("_last", ignorenulls=True).over(left).alias("_before")))
    found = (sides.where(timed).withColumn("_own", F.last("_own", ignorenulls=True).over(within)).where("_side = 1")
             .join(carried, ["_key", "_span"], "left")
             .select("_event.*", F.coalesce("_own", "_before").alias("_state")))
    return found.unionByName(sides.where(~timed).select("_event.*", F.col("_own").alias("_state")))
