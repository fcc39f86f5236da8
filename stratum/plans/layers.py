"""Landing -> bronze -> silver -> gold for housing batches, on stored layer tables.

* **Landing** holds the batches of the current run and is replaced every run.
* **Bronze** upserts landed rows by district id.  Repeated deliveries count
  once; within a batch the last row per id by (extracted_at nulls first,
  source_file, line_no) wins; null ids are always inserted; nothing is deleted.
  Several pending batches are applied in one pass, each as its own version
  with its own change rows.
* **Silver** reads the bronze change rows it has not consumed (without
  pre-images), adds the age band and region labels and upserts by id.  Its
  first run reads the whole bronze table instead.
* **Gold** reads the silver change rows it has not consumed, pre-images
  included, and maintains exact signed counters per (age, region), so it
  always equals a full recompute over silver.

Bronze records the batches it has applied and each layer its last version, so
a rerun skips what is done and a run stopped anywhere can simply be started
again.  Late batches and withdrawn ones become versions of their own, which
silver and gold follow like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.labels import enrich_housing
from stratum.operators.changes import (
    CHANGE_COLUMNS, CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, DELETE_OP, INSERT,
    REPLACED_AT, UPSERT_OP, align_schemas, change_pairs, drop_preimages, keep_last_deliveries,
    keyless_inserts, last_per_key, near_keys, pairs_to_changes, restrict_to_keys,
)
from stratum.operators.summary import (
    GOLD_COLUMNS, add_counters, change_sign, counter_history, history_to_feed, present,
    signed_counters,
)
from stratum.sources.files import overwrite_parquet
from stratum.sources.layers import LayerTable, path_exists, write_marker

KEY = "id"
BATCH = "batch_id"
DELIVERY = ("source_file", "line_no")
WITHIN_BATCH_ORDER = ("extracted_at", "source_file", "line_no")
COMMIT_TIME = "landed_at"
DEFAULT_DATASET = "california_housing"


@dataclass
class HousingLayers:
    """The four tables of one dataset under ``root``."""

    spark: SparkSession
    root: str
    dataset: str = DEFAULT_DATASET

    def __post_init__(self):
        self.landing_path = f"{self.root.rstrip('/')}/landing/{self.dataset}"
        self.bronze = LayerTable(self.spark, self.root, "bronze", self.dataset, KEY, delivery=DELIVERY)
        self.silver = LayerTable(self.spark, self.root, "silver", self.dataset, KEY, delivery=DELIVERY)
        self.gold = LayerTable(self.spark, self.root, "gold", self.dataset, key=None)

    def gold_summary(self) -> DataFrame | None:
        counters = self.gold.read()
        return None if counters is None else present(counters).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------

def land(layers: HousingLayers, rows: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Replace the landing copy with ``rows`` and record which batches it holds."""
    overwrite_parquet(rows, layers.landing_path)
    write_marker(layers.spark, f"{layers.landing_path}/_BATCHES",
                 ",".join(str(b) for b in batch_ids))
    return layers.spark.read.parquet(layers.landing_path)


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------

def landing_time(row):
    """Commit time of a bronze change: the landing time of the batch it came from."""
    return row[COMMIT_TIME]


def bronze_changes(pending: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Change rows of merging ``pending`` batches into ``stored``, per batch."""
    keyed, keyless = keep_last_deliveries(pending, KEY, BATCH, WITHIN_BATCH_ORDER, DELIVERY)
    if stored is not None:
        stored, keyed = align_schemas(stored, keyed)
        _, keyless = align_schemas(stored, keyless)
    pairs = change_pairs(keyed, KEY, BATCH, stored=stored)
    return (pairs_to_changes(pairs, landing_time, replaced=True)
            .unionByName(keyless_inserts(keyless, BATCH, landing_time), allowMissingColumns=True))


def new_batches(bronze: LayerTable, ids: list[int]) -> list[int]:
    """The batches that bronze has not applied yet, ascending; withdrawn ones are not new."""
    return sorted(set(ids) - bronze.applied_batches().keys())


def merge_into_bronze(bronze: LayerTable, landed: DataFrame, ids: list[int] | None = None,
                      in_parts: bool = False) -> int | None:
    """Apply every landed batch that bronze has not applied yet; returns the version.

    A batch's version is its id, or the next free number once corrections have
    taken that.  Batches older than an applied one are merged on their own, so
    that they don't undo what newer ones brought.  ``ids`` are the landed
    batches, when the caller knows them.  With ``in_parts``, ``landed`` may
    bring further rows of batches that were applied before.
    """
    applied = bronze.applied_batches()
    ids = batch_ids(landed) if ids is None else ids
    new = new_batches(bronze, ids)
    newest = max(applied, default=None)
    on_time = [b for b in new if newest is None or b > newest]
    again = set(ids) & applied.keys() - set(bronze.notice()["withdrawn"]) if in_parts else set()
    for late in sorted({*new, *again} - {*on_time}):
        merge_late_batch(bronze, landed, late)
    if on_time:
        ahead = max(0, (bronze.version() or 0) + 1 - on_time[0])
        pending = landed.where(F.col(BATCH).isin(on_time))
        changes = bronze_changes(pending, bronze.read(keys=pending))
        if ahead:
            changes = changes.withColumns({c: F.col(c) + ahead for c in (COMMIT_VERSION, REPLACED_AT)})
        bronze.commit(changes, on_time[-1] + ahead, applied={b: b + ahead for b in on_time})
    return bronze.version()


# ---------------------------------------------------------------------------
# Corrections: late and withdrawn batches
# ---------------------------------------------------------------------------

def _correction(rows: DataFrame, stored: DataFrame | None, version: int, time: Column) -> DataFrame:
    """Change rows of upserting ``rows``, at most one per id, as one version."""
    keyed = rows.where(F.col(KEY).isNotNull()).withColumn("_v", F.lit(version).cast("bigint"))
    keyless = rows.where(F.col(KEY).isNull()).withColumn("_v", F.lit(version).cast("bigint"))
    pairs = change_pairs(keyed, KEY, "_v", stored=stored, carry=["_v"])
    return pairs_to_changes(pairs, time, replaced=True).unionByName(
        keyless_inserts(keyless, "_v", time).drop("_v"), allowMissingColumns=True)


def _outdated_rows(bronze: LayerTable) -> str:
    return f"{bronze.base}/outdated"


def merge_late_batch(bronze: LayerTable, landed: DataFrame, batch: int) -> int:
    """Merge a batch, or more rows of it, that arrived after newer ones, as one new version.

    A row replaces the stored one only if it comes later in the order of
    batches and, within the batch, of extraction; so the order of arrival never
    changes the table, and rows that arrive again change nothing.  A row that
    the API wrote stays.  Rows that come too late are kept aside: they return
    if the batch that outranks them is withdrawn.
    """
    applied = bronze.applied_batches()
    version = bronze.version() + 1
    late = landed.where(F.col(BATCH) == batch)
    stored, rows = align_schemas(bronze.read(keys=late), late)
    keyed, keyless = keep_last_deliveries(rows, KEY, BATCH, WITHIN_BATCH_ORDER, DELIVERY)
    place = F.struct(BATCH, *WITHIN_BATCH_ORDER)
    held = restrict_to_keys(stored, keyed.select(KEY), KEY, "left_semi").select(
        KEY, place.alias("_held"), F.col(BATCH).isNull().alias("_by_api"))
    ranked = keyed.join(held, KEY, "left").withColumn(
        "_wins", F.col("_held").isNull() | (~F.col("_by_api") & (place > F.col("_held"))))
    outdated = ranked.where(~F.col("_wins") & (place != F.col("_held"))).select(*keyed.columns)
    outdated.write.mode("append").parquet(_outdated_rows(bronze))
    keyless = undelivered(keyless, bronze.read().where(F.col(KEY).isNull()))
    winning = ranked.where("_wins").select(*keyed.columns).unionByName(keyless)
    if batch in applied and winning.isEmpty():
        return bronze.version()
    time = F.lit(rows.agg(F.max(COMMIT_TIME)).first()[0]).cast("timestamp")
    return bronze.commit(_correction(winning, stored, version, time), version,
                         applied={} if batch in applied else {batch: version})


def undelivered(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose delivery is not stored yet."""
    return rows.join(stored.select(*DELIVERY), list(DELIVERY), "left_anti").select(*rows.columns)


def withdraw_from_bronze(bronze: LayerTable, batch: int) -> int:
    """Undo what a merged batch brought, as one new version; returns the version.

    Each stored row of the batch gives way to the newest row that its district
    has from another batch, or is deleted if there is none.  These rows are
    found in the change rows since the first withdrawn batch was merged, and
    among the outdated rows of late batches.
    """
    applied, withdrawn = bronze.applied_batches(), bronze.notice()["withdrawn"]
    if batch in withdrawn:
        return bronze.version()
    if batch not in applied:
        raise ValueError(f"batch {batch} was never merged")
    version = bronze.version() + 1
    out = [*withdrawn, batch]
    stored = bronze.read()
    wrong = stored.where(F.col(BATCH) == batch)
    history = bronze.read_changes(after=min(applied[b] for b in out) - 1).drop(*CHANGE_COLUMNS)
    if path_exists(bronze.spark, _outdated_rows(bronze)):
        outdated = bronze.spark.read.option("mergeSchema", "true").parquet(_outdated_rows(bronze))
        history = history.unionByName(outdated, allowMissingColumns=True)
    others = history.where(~F.col(BATCH).isin(out) | F.col(BATCH).isNull())
    restored = last_per_key(restrict_to_keys(near_keys(others, wrong, KEY), wrong.select(KEY), KEY, "left_semi"),
                            [KEY], [BATCH, *WITHIN_BATCH_ORDER])
    time = F.lit(stored.agg(F.max(COMMIT_TIME)).first()[0]).cast("timestamp")
    replaced = _correction(restored.select(*stored.columns), near_keys(stored, wrong, KEY), version, time)
    found = restored.select(KEY)
    deleted = (wrong.where(F.col(KEY).isNotNull()).join(found, KEY, "left_anti").select(*stored.columns)
               .unionByName(wrong.where(F.col(KEY).isNull()))
               .select("*", F.lit(DELETE).alias(CHANGE_TYPE), F.lit(version).cast("bigint").alias(COMMIT_VERSION),
                       time.alias(COMMIT_TIMESTAMP)))
    return bronze.commit(replaced.unionByName(deleted, allowMissingColumns=True), version, withdrawn=[batch])


def withdraw_batch(layers: HousingLayers, batch: int) -> int:
    """Withdraw a faulty batch from bronze, silver and gold, as if it had never landed.

    The batch counts as applied from then on, so a rerun does not merge it again.
    """
    version = withdraw_from_bronze(layers.bronze, batch)
    promote_to_silver(layers.bronze, layers.silver)
    promote_to_gold(layers.silver, layers.gold)
    return version


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def _commit_time_of(table: LayerTable, version: int):
    ch = table.read_changes(after=version - 1, upto=version)
    if ch is None:
        return None
    return ch.agg(F.max(COMMIT_TIMESTAMP)).first()[0]


def silver_changes(bronze_changes_df: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Silver change rows from bronze change rows (pre-images already removed)."""
    data_cols = [c for c in bronze_changes_df.columns if c not in CHANGE_COLUMNS]
    op = F.when(F.col(CHANGE_TYPE) == F.lit(DELETE), F.lit(DELETE_OP)).otherwise(F.lit(UPSERT_OP))
    fresh = bronze_changes_df.select(
        *data_cols, F.col(COMMIT_VERSION).alias("_v"), F.col(COMMIT_TIMESTAMP).alias("_ts"), op.alias("_op"))
    # newest change per id and version; an id has few per version, so dealing them out by id serves the pairing too
    keyed = enrich_housing(last_per_key(fresh.where(F.col(KEY).isNotNull()).repartition(KEY), [KEY, "_v"], ["_v", "_ts"]))
    keyless = enrich_housing(fresh.where(F.col(KEY).isNull()))
    stored_al = None
    if stored is not None:
        stored_al, keyed = align_schemas(stored, keyed)
        _, keyless = align_schemas(stored, keyless)
    pairs = change_pairs(keyed, KEY, "_v", stored=stored_al, op="_op", carry=["_v", "_ts"])
    changes = pairs_to_changes(pairs, F.col("_ts"), replaced=True)
    without_key = keyless_inserts(keyless, "_v", F.col("_ts")).withColumn(
        CHANGE_TYPE, F.when(F.col("_op") == F.lit(DELETE_OP), F.lit(DELETE)).otherwise(F.lit(INSERT)))
    return changes.unionByName(without_key.drop("_v", "_ts", "_op"), allowMissingColumns=True)


def promote_to_silver(bronze: LayerTable, silver: LayerTable, upto: int | None = None) -> int | None:
    """Bring silver up to bronze's version (or ``upto``)."""
    target = bronze.version()
    if target is None:
        return silver.version()
    if upto is not None:
        target = min(target, upto)
    current = silver.version()
    if current is not None and current >= target:
        return current
    if current is None:
        rows = enrich_housing(bronze.read_as_of(target))
        ts = _commit_time_of(bronze, target)
        changes = rows.select("*", F.lit(INSERT).alias(CHANGE_TYPE),
                              F.lit(target).cast("bigint").alias(COMMIT_VERSION),
                              F.lit(ts).cast("timestamp").alias(COMMIT_TIMESTAMP),
                              F.lit(None).cast("bigint").alias(REPLACED_AT))
    else:
        fresh = drop_preimages(bronze.read_changes(after=current, upto=target))
        changes = silver_changes(fresh, silver.read(keys=fresh))
    silver.commit(changes, target, withdrawn=bronze.notice()["withdrawn"])
    return target


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def promote_to_gold(silver: LayerTable, gold: LayerTable, upto: int | None = None) -> int | None:
    """Bring gold's counters up to silver's version (or ``upto``)."""
    target = silver.version()
    if target is None:
        return gold.version()
    if upto is not None:
        target = min(target, upto)
    current = gold.version()
    if current is not None and current >= target:
        return current
    if current is None:
        counters = signed_counters(silver.read_as_of(target))
        history = counters.withColumn(COMMIT_VERSION, F.lit(target).cast("bigint"))
        feed = history_to_feed(history, None)
        snapshot = add_counters(counters)
    else:
        changes = silver.read_changes(after=current, upto=target)
        deltas = signed_counters(changes, sign=change_sign(), extra_keys=[COMMIT_VERSION])
        base = gold.read()
        feed = history_to_feed(counter_history(deltas, base), base)
        snapshot = add_counters(base.unionByName(deltas.drop(COMMIT_VERSION)))
    gold.commit(feed, target, snapshot=snapshot)
    return target


# ---------------------------------------------------------------------------
# Runner
# ---------------------------------------------------------------------------

def batch_ids(batches: DataFrame) -> list[int]:
    """Distinct batch ids, ascending (one small aggregate; ids, not rows)."""
    return [r[0] for r in batches.select(BATCH).distinct().orderBy(BATCH).collect()
            if r[0] is not None]


def run_layers(spark: SparkSession, batches: DataFrame, root: str,
               dataset: str = DEFAULT_DATASET, runs: list[list[int]] | None = None,
               until: str = "gold") -> HousingLayers:
    """Take batches through the layers, one run per entry of ``runs``.

    ``runs`` groups batch ids (default: one batch per run, ascending).  Each
    run lands its batches, merges them into bronze, then promotes silver and
    gold up to its newest batch.  Batches a layer already applied are skipped,
    so rerunning after a stop completes the work without repeating it.  A
    failing layer raises before any later layer runs.  The catalog shows the
    tables as they are after the last run.
    """
    layers = HousingLayers(spark, root, dataset)
    if runs is None:
        runs = [[b] for b in batch_ids(batches)]
    order = ["bronze", "silver", "gold"]
    stop = order.index(until)
    for run in runs:
        if not run:
            continue
        todo = new_batches(layers.bronze, run)
        if todo:
            landed = land(layers, batches.where(F.col(BATCH).isin(todo)), todo)
            merge_into_bronze(layers.bronze, landed, todo)
        last = max(layers.bronze.applied_batches()[b] for b in run)
        if stop >= 1:
            promote_to_silver(layers.bronze, layers.silver, upto=last)
        if stop >= 2:
            promote_to_gold(layers.silver, layers.gold, upto=last)
    layers.bronze.publish()
    layers.silver.publish()
    return layers


def first_then_rest(ids: list[int]) -> list[list[int]]:
    """Run plan: the first batch alone (it creates the tables), then the rest together."""
    return [ids[:1], ids[1:]] if len(ids) > 1 else [ids]
