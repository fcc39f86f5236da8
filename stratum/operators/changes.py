"""Keyed upserts and row-level change capture as DataFrame operators.

A *change row* is a table row plus three columns: ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage`` or ``delete``), ``_commit_version``
and ``_commit_timestamp``.

Scale notes
-----------
* "Last row per key" is a ``max_by`` aggregate.  It is partially aggregated
  on the map side, so a key holding a third of all rows is collapsed before
  the shuffle instead of landing whole in one task.  Landed rows are dealt out
  by key once, and only keys with many rows are collapsed before.
* Pre-images come from a ``lag`` window partitioned by key.  Its input holds
  at most one row per key and version (plus one stored row), so a window
  partition is bounded by the number of versions applied in one run, never by
  how often a key was delivered.
* Every comparison is null-safe (``<=>``), which in Spark also treats NaN as
  equal to NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.compare import same_struct_fields

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)
#: Only in stored change rows: the version of the same run that replaced the row, null if none did.
REPLACED_AT = "_replaced_at"

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

UPSERT_OP = "upsert"
DELETE_OP = "delete"

#: A key with more rows than this is reduced where its rows lie, before they are dealt out by key.
OFTEN = 10_000

#: Places in the table of key hashes that ``near_keys`` sends to every task, 64 of them a row.
KEY_MARKS = 1 << 24


# ---------------------------------------------------------------------------
# Row selection
# ---------------------------------------------------------------------------

def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order_by`` tuple is greatest.

    Nulls in the ordering tuple sort lowest, so "last by ``ts`` (null first)"
    is ``order_by=["ts", ...]``.  Rows tying on the whole tuple must be
    identical for the result to be deterministic.
    """
    # keys come from the grouping, not from the row, so a later step by key needs no further shuffle
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(F.lit(0).alias("_"), *[F.col(c) for c in rest]), order).alias("_last"))
              .select(*[F.col(f"_last.{c}") if c in rest else F.col(c) for c in df.columns]))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the newest row per key (alias of :func:`last_per_key`)."""
    return last_per_key(df, keys, order_by)


def keep_last_deliveries(batch_rows: DataFrame, key: str, batch_col: str,
                         order_by: Sequence[str], delivery_cols: Sequence[str]
                         ) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into the rows a merge applies.

    Returns ``(keyed, keyless)``: ``keyed`` holds, per non-null ``key`` and
    batch, the last row by ``order_by``; ``keyless`` holds every distinct
    delivery (by ``delivery_cols``) whose key is null.  Exact repeated
    deliveries collapse in both.

    ``keyed`` is dealt out by ``key``, so pairing its rows needs no further
    shuffle.  The rows of keys delivered very often are reduced before that.
    """
    rows = batch_rows.where(F.col(key).isNotNull())
    often = F.broadcast(rows.groupBy(key).count().where(F.col("count") > OFTEN).select(key))
    reduced = last_per_key(rows.join(often, key, "left_semi").select(*rows.columns), [key, batch_col], order_by)
    dealt = rows.join(often, key, "left_anti").select(*rows.columns).unionByName(reduced).repartition(key)
    keyed = last_per_key(dealt, [key, batch_col], order_by)
    keyless = batch_rows.where(F.col(key).isNull()).dropDuplicates(list(delivery_cols))
    return keyed, keyless


def drop_preimages(changes: DataFrame) -> DataFrame:
    """Remove ``update_preimage`` rows; inserts, post-images and deletes stay."""
    return changes.where(F.col(CHANGE_TYPE) != F.lit(PREIMAGE))


def restrict_to_keys(table: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join of a stored table with a set of changed keys.

    A batch usually touches a small share of the table.  The planner
    broadcasts the key set when its size estimate - an upper bound here,
    since it derives from the pruned batch or change files - is within
    ``spark.sql.autoBroadcastJoinThreshold``, so the stored table is
    filtered in place without a shuffle; larger key sets are joined by a
    shuffled sort-merge join instead.  Rows without a key match nothing and
    stay out of the join, where they would all meet in one task.
    """
    joined = table.where(F.col(key).isNotNull()).join(keys, key, how).select(*table.columns)
    if how == "left_semi":
        return joined
    return joined.unionByName(table.where(F.col(key).isNull()))


def near_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose key is in ``keys``, and a few others.

    Drops most rows that a later join by key would only shuffle in vain.  Keys
    are marked by hash in a table of fixed size, which is all that is gathered
    and sent out; the more keys it holds, the more other rows slip through.
    Rows without a key are dropped.
    """
    kind = _common_type(*[frame.select(key).schema[0].dataType for frame in (table, keys)], key)
    place = F.pmod(F.xxhash64(F.col(key).cast(kind)), F.lit(KEY_MARKS))
    marks = (keys.where(F.col(key).isNotNull()).select(place.alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_row"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_marks")))
    marked = F.getbit(F.col("_marks"), place.bitwiseAND(63).cast("int")) == 1
    return table.where(F.col(key).isNotNull()).join(
        F.broadcast(marks), (F.shiftright(place, 6) == F.col("_row")) & marked, "left_semi")


# ---------------------------------------------------------------------------
# Schema alignment
# ---------------------------------------------------------------------------

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_LONG_DIGITS, _MAX_DIGITS = 20, 38


def _common_type(a: T.DataType, b: T.DataType, name: str) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _INTEGRAL + (T.DecimalType,)) and isinstance(b, _INTEGRAL + (T.DecimalType,)):
        sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (_LONG_DIGITS, 0)
                 for t in (a, b)]
        whole, scale = (max(digits) for digits in zip(*sizes))
        if whole + scale <= _MAX_DIGITS:
            return T.DecimalType(whole + scale, scale)
    if isinstance(a, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)) and \
            isinstance(b, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)):
        return T.DoubleType()
    raise TypeError(f"column {name!r} has incompatible types {a.simpleString()} "
                    f"and {b.simpleString()}")


def aligned_schema(left: DataFrame, right: DataFrame, evolve: bool = True
                   ) -> list[tuple[str, str, str | None, T.DataType]]:
    """Unified column list ``(name, left name, right name, type)``.

    Names match case-insensitively; the left spelling and order win, then
    columns only ``right`` has (dropped when ``evolve`` is false).
    """
    lf = {f.name.lower(): f for f in left.schema.fields}
    rf = {f.name.lower(): f for f in right.schema.fields}
    out = []
    for f in left.schema.fields:
        other = rf.get(f.name.lower())
        dtype = _common_type(f.dataType, other.dataType, f.name) if other else f.dataType
        out.append((f.name, f.name, other.name if other else None, dtype))
    if evolve:
        for f in right.schema.fields:
            if f.name.lower() not in lf:
                out.append((f.name, None, f.name, f.dataType))
    return out


def _project(df: DataFrame, plan, side: int) -> DataFrame:
    cols = []
    for name, lname, rname, dtype in plan:
        src = lname if side == 0 else rname
        if isinstance(dtype, T.NullType):
            dtype = T.StringType()
        if src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(src).cast(dtype).alias(name))
    return df.select(*cols)


def align_schemas(left: DataFrame, right: DataFrame, evolve: bool = True
                  ) -> tuple[DataFrame, DataFrame]:
    """Give each frame the columns it lacks as typed nulls, in one projection each.

    Integral types widen to bigint and mixed numerics to double; any other
    type conflict raises up front instead of failing when a bad value is met.
    """
    plan = aligned_schema(left, right, evolve)
    return _project(left, plan, 0), _project(right, plan, 1)


# ---------------------------------------------------------------------------
# Change pairs and change rows
# ---------------------------------------------------------------------------

def change_pairs(incoming: DataFrame, key: str, version: str,
                 stored: DataFrame | None = None, op: str | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Pair each incoming keyed row with the row it replaces.

    ``incoming`` holds at most one row per (``key``, ``version``) and no null
    keys; ``op`` optionally names a column with ``upsert`` or ``delete``.
    ``stored`` is the table before the run, with unique keys and already
    aligned to the incoming columns.  ``carry`` names incoming columns kept
    beside the row rather than inside it.  The result has ``_key``, ``_ver``,
    ``_op``, ``_row`` (the new row), ``_pre`` (the stored row it replaces, null
    if none), ``_next`` (the version that replaces the new row in turn) and the
    carried columns.

    Incoming and stored rows are each shuffled once, by key.
    """
    skip = {op, *carry}
    cols = [c for c in incoming.columns if c not in skip]
    types = {f.name: f.dataType for f in incoming.schema.fields}
    op_col = F.col(op) if op else F.lit(UPSERT_OP)
    inc = incoming.select(
        F.col(key).alias("_key"), F.col(version).alias("_ver"),
        op_col.alias("_op"), F.struct(*[F.col(c) for c in cols]).alias("_row"),
        *[F.col(c) for c in carry])
    w = Window.partitionBy("_key").orderBy("_ver")
    state = F.when(F.col("_op") == F.lit(DELETE_OP), F.lit(None)).otherwise(F.col("_row"))
    pairs = inc.select("*", F.lag(state).over(w).alias("_pre"), F.lead("_ver").over(w).alias("_next"),
                       F.row_number().over(w).alias("_place"))
    if stored is not None:
        row = [F.col(c) if c in stored.columns else F.lit(None).cast(types[c]).alias(c) for c in cols]
        prior = stored.where(F.col(key).isNotNull()).select(F.col(key).alias("_held"), F.struct(*row).alias("_stored"))
        # files are far smaller than their rows, so a table that looks small is still not gathered on the driver
        pairs = (pairs.join(prior.hint("merge"), F.col("_key") == F.col("_held"), "left")
                 .withColumn("_pre", F.when(F.col("_place") == 1, F.col("_stored")).otherwise(F.col("_pre")))
                 .drop("_held", "_stored"))
    return pairs.drop("_place")


def unchanged_pair(compare: Sequence[str]) -> Column:
    """True for an upsert pair whose compared fields are null-safe equal."""
    return (F.col("_pre").isNotNull() & (F.col("_op") == F.lit(UPSERT_OP))
            & same_struct_fields(F.col("_pre"), F.col("_row"), compare))


def pairs_to_changes(pairs: DataFrame,
                     commit_time: Callable[[Column], Column] | Column | None = None,
                     replaced: bool = False) -> DataFrame:
    """Turn pairs into change rows.

    An upsert without a stored row is an ``insert``; with one, an
    ``update_preimage`` of the stored row and an ``update_postimage`` of the
    new one, even when both are equal; a delete of a stored row is a
    ``delete`` carrying the stored row; a delete of nothing emits nothing.
    ``commit_time`` maps the new row struct to ``_commit_timestamp``.  With
    ``replaced``, for runs that store all their pairs, new rows also say which
    later version of the run replaces them.
    """
    if callable(commit_time):
        ts = commit_time(F.col("_row"))
    elif commit_time is None:
        ts = F.lit(None).cast("timestamp")
    else:
        ts = commit_time
    is_delete = F.col("_op") == F.lit(DELETE_OP)
    images = (
        F.when(is_delete, F.array(F.struct(F.col("_pre").alias("_img"), F.lit(DELETE).alias("_t"))))
         .when(F.col("_pre").isNull(), F.array(F.struct(F.col("_row").alias("_img"), F.lit(INSERT).alias("_t"))))
         .otherwise(F.array(F.struct(F.col("_pre").alias("_img"), F.lit(PREIMAGE).alias("_t")),
                            F.struct(F.col("_row").alias("_img"), F.lit(POSTIMAGE).alias("_t"))))
    )
    live = pairs.where(~(is_delete & F.col("_pre").isNull()))
    until = [F.when(~is_delete, F.col("_next")).cast("bigint").alias(REPLACED_AT)] if replaced else []
    return (live.select(F.col("_ver").alias(COMMIT_VERSION), ts.alias(COMMIT_TIMESTAMP), *until, F.inline(images))
                .select("_img.*", F.col("_t").alias(CHANGE_TYPE), COMMIT_VERSION, COMMIT_TIMESTAMP,
                        *[REPLACED_AT for _ in until]))


def keyless_inserts(keyless: DataFrame, version: str,
                    commit_time: Callable[[Column], Column] | Column | None = None) -> DataFrame:
    """Change rows for rows whose key is null: always inserts."""
    row = F.struct(*[F.col(c) for c in keyless.columns])
    if callable(commit_time):
        ts = commit_time(row)
    elif commit_time is None:
        ts = F.lit(None).cast("timestamp")
    else:
        ts = commit_time
    return keyless.select("*", F.lit(INSERT).alias(CHANGE_TYPE),
                          F.col(version).alias(COMMIT_VERSION), ts.alias(COMMIT_TIMESTAMP))


def apply_changes(snapshot: DataFrame | None, changes: DataFrame, key: str,
                  delivery: Sequence[str] = (), once: bool = False) -> DataFrame:
    """The table after ``changes``: untouched stored rows, the newest image of
    each changed key unless it was deleted, and every keyless insert.

    With ``delivery``, the columns that tell keyless rows apart, deletes of
    keyless rows take effect too.  ``once`` says that ``changes`` hold one new
    image of each key at most.
    """
    live = drop_preimages(changes)
    keyed = live.where(F.col(key).isNotNull())
    if not once:
        keyed = last_per_key(keyed, [key], [COMMIT_VERSION])
    keyless = live.where(F.col(key).isNull())
    if snapshot is None:
        out = keyed.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).drop(*CHANGE_COLUMNS)
    else:
        # stored rows meet the changed keys alone; neither side is small enough to gather
        before, after = align_schemas(snapshot, keyed)
        columns = [c for c in before.columns if c not in CHANGE_COLUMNS]
        untouched = restrict_to_keys(before, after.select(key).hint("merge"), key, "left_anti")
        out = untouched.select(*columns).unionByName(after.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).select(*columns))
    inserted = keyless.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).drop(*CHANGE_COLUMNS)
    out = out.unionByName(inserted, allowMissingColumns=True)
    if delivery:
        gone = keyless.where(F.col(CHANGE_TYPE) == F.lit(DELETE)).select(*delivery)
        out = (out.where(F.col(key).isNull()).join(gone, list(delivery), "left_anti").select(*out.columns)
               .unionByName(out.where(F.col(key).isNotNull())))
    return out


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise if two rows share the same non-null ``keys`` (runs one small job)."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    dup = nonnull.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} has repeated keys {list(keys)}, e.g. {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], evolve: bool = True,
           check_unique: bool = True) -> DataFrame:
    """Whole-row upsert: a source row replaces the target row with equal keys,
    unmatched rows of both sides stay, nothing is deleted.

    Null keys never match, so keyless source rows are always inserted.  A
    column missing from the source nulls the stored value (whole-row replace);
    with ``evolve`` new source columns are added, otherwise dropped.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    t, s = align_schemas(target, source, evolve)
    kept = t.join(s.select(*keys).where(F.col(keys[0]).isNotNull()), list(keys), "left_anti")
    return kept.unionByName(s)


def capture_changes(target: DataFrame, source: DataFrame, key: str,
                    skip_unchanged: bool = False, compare: Sequence[str] | None = None,
                    version: int = 0, commit_time: Column | None = None) -> DataFrame:
    """Change rows an upsert of ``source`` into ``target`` produces.

    With ``skip_unchanged`` an update whose ``compare`` columns (default: all)
    are null-safe equal emits nothing.
    """
    t, s = align_schemas(target, source)
    s = s.withColumn("_cv", F.lit(version))
    keyed = s.where(F.col(key).isNotNull())
    pairs = change_pairs(keyed, key, "_cv", stored=t.dropDuplicates([key]), carry=["_cv"])
    if skip_unchanged:
        pairs = pairs.where(~unchanged_pair(compare or t.columns))
    ts = commit_time if commit_time is not None else F.lit(None).cast("timestamp")
    changes = pairs_to_changes(pairs, ts)
    keyless = keyless_inserts(s.where(F.col(key).isNull()), "_cv", ts).drop("_cv")
    return changes.unionByName(keyless)
