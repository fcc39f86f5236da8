"""Bronze, silver and gold results over the landed housing batches.

Two kinds of jobs live here:

* **Stored-layer jobs** run the real pipeline of :mod:`stratum.plans.layers`
  into a fresh folder under the session's checkpoint root and read the
  answer back from the stored tables (tables, change rows, history).
* **Whole-history jobs** compute the same merge semantics for every batch at
  once: the last row per (id, batch) is a partially aggregated ``max_by``,
  and each kept row's pre-image is a ``lag`` over at most one row per batch
  of its id.  Two shuffles, no loop over batches, and no task ever holds more
  than one row per batch of a hot district.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.compare import MEASURES, same_struct_fields
from stratum.functions.labels import (
    AGE_COLUMN, REGION_COLUMN, age_band, enrich_housing, region,
)
from stratum.operators.changes import (
    CHANGE_COLUMNS, CHANGE_TYPE, COMMIT_VERSION, DELETE, INSERT, PREIMAGE, change_pairs,
    drop_preimages, keep_last_deliveries, keyless_inserts, last_per_key, pairs_to_changes, unchanged_pair,
)
from stratum.operators.summary import (
    GOLD_COLUMNS, GOLD_MEASURES, change_sign, counter_history, group_summary, history_per_version,
    history_to_feed, present, signed_counters,
)
from stratum.plans.layers import (
    BATCH, DELIVERY, KEY, WITHIN_BATCH_ORDER, batch_ids, first_then_rest, landing_time,
    run_layers,
)
from stratum.session import read_source, work_folder

BATCH_COLUMNS = (
    "batch_id", "id", *MEASURES, "source_file", "line_no", "extracted_at", "landed_at",
)
SILVER_COLUMNS = (*BATCH_COLUMNS, AGE_COLUMN, REGION_COLUMN)
FEED_COLUMNS = (*BATCH_COLUMNS, *CHANGE_COLUMNS)
SILVER_FEED_COLUMNS = (*SILVER_COLUMNS, *CHANGE_COLUMNS)
COMPARED = (KEY, *MEASURES)
SINCE = datetime(2024, 3, 20, tzinfo=timezone.utc)


def housing_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "housing_batches")


# ---------------------------------------------------------------------------
# Whole-history building blocks
# ---------------------------------------------------------------------------

def deliveries(batches: DataFrame) -> DataFrame:
    """One row per delivered line: exact copies of (source_file, line_no) collapse."""
    return batches.dropDuplicates(list(DELIVERY))


def final_bronze(batches: DataFrame, columns: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """The bronze table after every batch: per non-null id the row of its
    latest batch (last by extracted_at nulls first, source_file, line_no
    within it), plus every distinct delivery with a null id.  Only ``columns``
    and those that order the rows are read."""
    batches = batches.select(*dict.fromkeys((BATCH, KEY, *WITHIN_BATCH_ORDER, *columns)))
    keyed = last_per_key(batches.where(F.col(KEY).isNotNull()), [KEY],
                         [BATCH, *WITHIN_BATCH_ORDER])
    keyless = batches.where(F.col(KEY).isNull()).dropDuplicates(list(DELIVERY))
    return keyed.unionByName(keyless).select(*columns)


def final_silver(batches: DataFrame) -> DataFrame:
    return enrich_housing(final_bronze(batches))


def bronze_pairs(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, keyless): every kept keyed row with the stored row it replaces."""
    keyed, keyless = keep_last_deliveries(batches, KEY, BATCH, WITHIN_BATCH_ORDER, DELIVERY)
    return change_pairs(keyed, KEY, BATCH), keyless


def bronze_feed(batches: DataFrame, skip_unchanged: bool = False) -> DataFrame:
    """All bronze change rows, batch 1 included, as the merges produce them."""
    pairs, keyless = bronze_pairs(batches)
    if skip_unchanged:
        pairs = pairs.where(~unchanged_pair(COMPARED))
    feed = pairs_to_changes(pairs, landing_time).unionByName(
        keyless_inserts(keyless, BATCH, landing_time))
    return feed.select(*FEED_COLUMNS)


def labelled_feed(feed: DataFrame) -> DataFrame:
    """Change rows with the age band and region computed from each row's values."""
    return feed.select(*BATCH_COLUMNS, age_band().alias(AGE_COLUMN), region().alias(REGION_COLUMN),
                       *CHANGE_COLUMNS)


def gold_history(batches: DataFrame) -> DataFrame:
    """Cumulative gold counters per group at each batch where the group changed."""
    feed = labelled_feed(bronze_feed(batches))
    deltas = signed_counters(feed, sign=change_sign(), extra_keys=[COMMIT_VERSION])
    return counter_history(deltas, None)


# ---------------------------------------------------------------------------
# Stored-layer jobs
# ---------------------------------------------------------------------------

def _layers(spark: SparkSession, folder: str, until: str, name: str, one_at_a_time=False):
    batches = housing_batches(spark, folder)
    ids = batch_ids(batches)
    runs = [[b] for b in ids] if one_at_a_time else first_then_rest(ids)
    return run_layers(spark, batches, work_folder(spark, name), runs=runs, until=until)


def initial_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create bronze from the first landed batch alone, as a first run does."""
    batches = housing_batches(spark, folder)
    ids = batch_ids(batches)
    layers = run_layers(spark, batches, work_folder(spark, "initial-bronze"),
                        runs=[ids[:1]], until="bronze")
    return layers.bronze.read().select(*BATCH_COLUMNS)


def landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed batch into bronze by district id; the final table."""
    return _layers(spark, folder, "bronze", "bronze").bronze.read().select(*BATCH_COLUMNS)


def bronze_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows bronze stored for every batch, read back by version."""
    layers = _layers(spark, folder, "bronze", "bronze-feed")
    return layers.bronze.read_changes().select(*FEED_COLUMNS)


def changes_after_batch(spark: SparkSession, folder: str, last: int = 20) -> DataFrame:
    """Stored bronze change rows with a version above ``last``; only those
    change folders are read (partition pruning on ``_commit_version``)."""
    layers = _layers(spark, folder, "bronze", "bronze-after")
    return layers.bronze.read_changes(after=last).select(*FEED_COLUMNS)


def changes_since_time(spark: SparkSession, folder: str, since: datetime = SINCE) -> DataFrame:
    """Stored bronze change rows committed at or after ``since`` (inclusive)."""
    layers = _layers(spark, folder, "bronze", "bronze-since")
    return layers.bronze.read_changes(since=since).select(*FEED_COLUMNS)


def net_differences(changes: DataFrame) -> DataFrame:
    """Districts that a span of silver change rows added or altered, old beside new.

    Old values are those before a district's first change row, new values those
    after its last one, so a district that changed and changed back is left
    out, as are deleted districts and rows without an id.
    """
    shown = (AGE_COLUMN, REGION_COLUMN, "population", "median_house_value")
    row = F.struct(F.col(CHANGE_TYPE).alias("type"), *dict.fromkeys((*shown, *MEASURES)))
    place = F.struct(COMMIT_VERSION, F.col(CHANGE_TYPE) != PREIMAGE)
    ends = changes.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min_by(row, place).alias("old"), F.max_by(row, place).alias("new"))
    added = F.col("old.type") == INSERT
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}")), F.lit(m)) for m in MEASURES]))
    return (ends.where(F.col("new.type") != DELETE)
            .withColumn("differing", F.when(~added, differing))
            .where(added | (F.size("differing") > 0))
            .select(KEY, F.when(added, "added").otherwise("altered").alias("change"), "differing",
                    *[column for name in shown for column in (
                        F.when(~added, F.col(f"old.{name}")).alias(f"old_{name}"),
                        F.col(f"new.{name}").alias(f"new_{name}"))]))


def silver_diff_since_time(spark: SparkSession, folder: str, since: datetime = SINCE) -> DataFrame:
    """What changed in silver since a given time, from its stored change rows."""
    layers = _layers(spark, folder, "silver", "silver-since")
    return net_differences(layers.silver.read_changes(since=since))


def bronze_as_of_version(spark: SparkSession, folder: str, version: int = 15) -> DataFrame:
    """Bronze as it stood after ``version``, rebuilt from the stored history
    once every batch has been applied."""
    layers = _layers(spark, folder, "bronze", "bronze-history")
    return layers.bronze.read_as_of(version).select(*BATCH_COLUMNS)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after every batch: bronze rows with age band and region."""
    return _layers(spark, folder, "silver", "silver").silver.read().select(*SILVER_COLUMNS)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold maintained incrementally from silver changes."""
    return _layers(spark, folder, "gold", "gold").gold_summary()


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch, one at a time, through landing, bronze, silver and gold."""
    return _layers(spark, folder, "gold", "all-layers", one_at_a_time=True).gold_summary()


# ---------------------------------------------------------------------------
# Whole-history jobs
# ---------------------------------------------------------------------------

def enrich_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its age band and region label."""
    return enrich_housing(housing_batches(spark, folder).select(*BATCH_COLUMNS))


def net_changes_without_preimages(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze change rows without update pre-images, as silver consumes them."""
    return drop_preimages(bronze_feed(housing_batches(spark, folder)))


def skip_unchanged_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze change rows without update pairs of rows resent unchanged."""
    return bronze_feed(housing_batches(spark, folder), skip_unchanged=True)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Silver change rows per batch, each labelled from its own values."""
    return labelled_feed(bronze_feed(housing_batches(spark, folder))).select(*SILVER_FEED_COLUMNS)


def gold_full_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Gold recomputed in one pass over the whole silver table."""
    needed = ("housing_median_age", "longitude", *(source for _, source, _ in GOLD_MEASURES))
    bronze = final_bronze(housing_batches(spark, folder), needed)
    return group_summary(enrich_housing(bronze)).select(*GOLD_COLUMNS)


def gold_as_of_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as it stood after each batch."""
    batches = housing_batches(spark, folder)
    last = batches.agg(F.max(BATCH)).first()[0]
    per_version = history_per_version(gold_history(batches), int(last))
    return present(per_version, extra=[COMMIT_VERSION]).select(COMMIT_VERSION, *GOLD_COLUMNS)


def gold_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Gold groups that appeared, changed or vanished with each batch."""
    return history_to_feed(gold_history(housing_batches(spark, folder)), None).select(
        *GOLD_COLUMNS, "_change_type", COMMIT_VERSION)


def band_transitions_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, districts whose update moved them to another band or region."""
    pairs, _ = bronze_pairs(housing_batches(spark, folder))
    pre, post = F.col("_pre"), F.col("_row")
    moved = pairs.where(pre.isNotNull()).select(
        F.col("_ver").alias(COMMIT_VERSION),
        age_band(pre["housing_median_age"]).alias("from_age"),
        region(pre["longitude"]).alias("from_region"),
        age_band(post["housing_median_age"]).alias("to_age"),
        region(post["longitude"]).alias("to_region"))
    moved = moved.where((F.col("from_age") != F.col("to_age"))
                        | (F.col("from_region") != F.col("to_region")))
    return (moved.groupBy(COMMIT_VERSION, "from_age", "from_region", "to_age", "to_region")
                 .agg(F.count(F.lit(1)).alias("districts")))


def district_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each district's stored measures across batches."""
    pairs, _ = bronze_pairs(housing_batches(spark, folder))
    starts = pairs.where(F.col("_pre").isNull()
                         | ~same_struct_fields(F.col("_pre"), F.col("_row"), MEASURES))
    w = Window.partitionBy("_key").orderBy("_ver")
    return starts.select(
        F.col("_key").alias("id"),
        F.col("_ver").alias("valid_from"),
        F.lead("_ver").over(w).alias("valid_to"),
        *[F.col("_row")[m].alias(m) for m in MEASURES])


def batch_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows, repeated, null ids, superseded, inserts, updates and
    unchanged resends, as run counters."""
    batches = housing_batches(spark, folder)
    rows = batches.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"))
    delivered = deliveries(batches).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.count_if(F.col(KEY).isNull()).alias("null_ids"))
    pairs, _ = bronze_pairs(batches)
    kept = pairs.groupBy(F.col("_ver").alias(BATCH)).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.col("_pre").isNull()).alias("_keyed_inserts"),
        F.count_if(F.col("_pre").isNotNull()).alias("updates"),
        F.count_if(unchanged_pair(COMPARED)).alias("unchanged"))
    joined = rows.join(delivered, BATCH, "left").join(kept, BATCH, "left").fillna(
        0, subset=["_kept", "_keyed_inserts", "updates", "unchanged"])
    return joined.select(
        BATCH, "rows",
        (F.col("rows") - F.col("_deliveries")).alias("repeated"),
        "null_ids",
        (F.col("_deliveries") - F.col("null_ids") - F.col("_kept")).alias("superseded"),
        (F.col("_keyed_inserts") + F.col("null_ids")).alias("inserts"),
        "updates", "unchanged")


def bronze_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` bronze rows with the smallest non-null ids (a top-n, not a sort)."""
    bronze = final_bronze(housing_batches(spark, folder))
    return bronze.where(F.col(KEY).isNotNull()).orderBy(KEY).limit(n)


def latest_by_extraction_time(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known row per district by extraction time (late rows never win)."""
    rows = housing_batches(spark, folder).where(
        F.col(KEY).isNotNull() & F.col("extracted_at").isNotNull())
    return last_per_key(rows, [KEY], ["extracted_at", BATCH, "source_file", "line_no"]).select(
        *BATCH_COLUMNS)
