"""Bronze fed by two sources that alternate: batch extracts and the district change API.

All runs are numbered from 1.  Before each batch, an API run takes the
responses saved until that batch landed; one more API run takes the rest.
Each run becomes a bronze version with change rows of its own, whether or not
it changes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratum.functions.compare import MEASURES
from stratum.functions.labels import AGE_COLUMN, REGION_COLUMN
from stratum.operators.changes import (
    CHANGE_TYPE, COMMIT_VERSION, UPSERT_OP, align_schemas, change_pairs, keep_last_deliveries, keyless_inserts,
    last_per_key, pairs_to_changes,
)
from stratum.plans.api import CHANGE_ORDER, api_records
from stratum.plans.batches import BATCH_COLUMNS, housing_batches
from stratum.plans.layers import (
    BATCH, COMMIT_TIME, DELIVERY, KEY, WITHIN_BATCH_ORDER, HousingLayers, promote_to_gold, promote_to_silver,
)
from stratum.plans.register import county_of
from stratum.session import read_source, work_folder
from stratum.sources.api import valid_changes
from stratum.sources.layers import LayerTable

DISTRICT_COLUMNS = (KEY, "source_file", "line_no", *MEASURES, AGE_COLUMN, REGION_COLUMN,
                    "tract_name", "zip_code", "is_active", "county_name")


def effective_records(records: DataFrame, run: str) -> DataFrame:
    """Per district and run the last API record, if it is newer than all its records in earlier runs.

    So saved retries change nothing, and old news never undoes newer ones.
    The window holds one row per district and run.
    """
    last = last_per_key(records, ["district_id", run], list(CHANGE_ORDER))
    earlier = Window.partitionBy("district_id").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    known = F.max("changed_at").over(earlier)
    return last.withColumn("_known", known).where(F.col("_known").isNull() | (F.col("changed_at") > F.col("_known"))).drop("_known")


def merge_alternating(bronze: LayerTable, batches: DataFrame, records: DataFrame, most: int | None = None) -> int:
    """Merge all batches and API records that bronze has not taken yet, or the next ``most`` batches.

    ``records`` are all saved API records, those already taken included: these
    tell which later ones are news.  The table remembers its batches and the
    time up to which it took API responses, so a rerun applies nothing twice.
    """
    notice, done = bronze.notice(), bronze.version() or 0
    taken = notice["notes"].get("responses_until", 0)
    received = F.unix_micros("received_at")
    landed = [(b, t) for b, t in batches.groupBy(BATCH).agg(F.unix_micros(F.max(COMMIT_TIME))).orderBy(BATCH).collect()
              if str(b) not in notice["applied"]]
    records = valid_changes(records)
    newest = records.agg(F.max(received)).first()[0] or 0
    if not landed and newest <= taken:
        return done
    total = 2 * len(landed) + 1
    runs = total if most is None or most >= len(landed) else 2 * most

    # API runs are done + 1, done + 3, ...; each ends when the batch after it landed
    ends, latest = [], taken
    for _, time in landed:
        latest = max(latest, time)
        ends.append(latest)
    passed = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < received)) if ends else F.lit(0)
    run = F.when(received <= taken, F.lit(0)).otherwise(passed * 2 + done + 1).cast("bigint")
    api = effective_records(records.withColumn("_run", run), "_run").where(
        (F.col("_run") > done) & (F.col("_run") <= done + runs))
    news = api.select(F.lit(None).cast("bigint").alias(BATCH), F.col("district_id").alias(KEY), *MEASURES,
                      F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"),
                      F.col("changed_at").alias("extracted_at"), F.col("received_at").alias(COMMIT_TIME),
                      "op", "_run")

    numbers = {batch: done + 2 * place for place, (batch, _) in enumerate(landed, 1) if 2 * place <= runs}
    rows = batches.where(F.col(BATCH).isin(list(numbers))).select(*BATCH_COLUMNS)
    keyed, keyless = keep_last_deliveries(rows, KEY, BATCH, WITHIN_BATCH_ORDER, DELIVERY)
    number = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in (numbers or {0: 0}).items() for x in pair]), F.col(BATCH))
    incoming = keyed.select("*", F.lit(UPSERT_OP).alias("op"), number.alias("_run")).unionByName(news)
    stored = bronze.read()
    if stored is not None:
        stored, _ = align_schemas(stored, rows)
    pairs = change_pairs(incoming, KEY, "_run", stored=stored, op="op", carry=["_run"])
    changes = pairs_to_changes(pairs, lambda row: row[COMMIT_TIME], replaced=True).unionByName(
        keyless_inserts(keyless.withColumn("_run", number), "_run", lambda row: row[COMMIT_TIME]).drop("_run"),
        allowMissingColumns=True)
    until = newest if runs == total else ends[(runs - 1) // 2]
    return bronze.commit(changes, done + runs, applied=numbers, notes={"responses_until": until})


def merged_layers(spark: SparkSession, folder: str, name: str) -> HousingLayers:
    """All batches and API changes in bronze, merged in two goes: five batches, then the rest."""
    layers = HousingLayers(spark, work_folder(spark, name))
    batches, records = housing_batches(spark, folder), api_records(spark, folder)
    merge_alternating(layers.bronze, batches, records, most=5)
    merge_alternating(layers.bronze, batches, records)
    return layers


def api_changes_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows that API upserts and deletes cause in bronze, by run."""
    bronze = merged_layers(spark, folder, "api-runs").bronze
    batch_runs = list(bronze.applied_batches().values())
    return bronze.read_changes().where(~F.col(COMMIT_VERSION).isin(batch_runs)).select(
        COMMIT_VERSION, CHANGE_TYPE, KEY, *MEASURES)


def run_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Districts after all batches and API changes, with their register attributes but no contacts.

    Silver and gold are stored as well.
    """
    layers = merged_layers(spark, folder, "all-sources")
    promote_to_silver(layers.bronze, layers.silver)
    promote_to_gold(layers.silver, layers.gold)
    register = county_of(read_source(spark, folder, "districts"), read_source(spark, folder, "counties")).select(
        F.col("district_id").alias(KEY), "tract_name", "zip_code", "is_active", "county_name")
    return layers.silver.read().join(register, KEY, "left").select(*DISTRICT_COLUMNS)
