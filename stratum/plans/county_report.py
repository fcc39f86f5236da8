"""Population and house value per county, region and age band, with subtotals, kept up to date.

The report is a layer table of signed counters.  Each silver change row adds
to or takes from its group on every level, so a run reads only the changes
that it has not consumed, and every level equals a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.functions.labels import AGE_COLUMN, REGION_COLUMN
from stratum.operators.changes import COMMIT_VERSION
from stratum.operators.joins import lookup_join
from stratum.operators.summary import (
    GOLD_MEASURES, ROWS, add_counters, change_sign, counter_history, history_to_feed, present, signed_counters,
)
from stratum.plans.batches import housing_batches
from stratum.plans.layers import KEY, batch_ids, first_then_rest, run_layers
from stratum.plans.register import counties, county_of, districts
from stratum.session import work_folder
from stratum.sources.layers import LayerTable

COUNTY = "county_code"
LEVELS = {
    "total": (),
    "county": (COUNTY,),
    "county_region": (COUNTY, REGION_COLUMN),
    "county_region_age": (COUNTY, REGION_COLUMN, AGE_COLUMN),
    "region_age": (REGION_COLUMN, AGE_COLUMN),
}
REPORT_KEYS = ("level", COUNTY, REGION_COLUMN, AGE_COLUMN)


def on_every_level(rows: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Each row once per level, with the grouping columns outside that level set to null."""
    placed = lookup_join(rows, county_codes, [KEY], ["source_file", "line_no"], "left").withColumn(
        COUNTY, F.coalesce(COUNTY, F.lit("unknown")))
    groups = F.array(*[
        F.struct(F.lit(level).alias("level"), *[
            (F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in REPORT_KEYS[1:]])
        for level, columns in LEVELS.items()])
    return placed.withColumn("_group", F.explode(groups)).drop(*REPORT_KEYS).select("*", "_group.*").drop("_group")


def update_report(silver: LayerTable, report: LayerTable, county_codes: DataFrame) -> int | None:
    """Bring the report up to silver's version; ``county_codes`` has one row per known district id."""
    current, target = report.version(), silver.version()
    if target is None or current is not None and current >= target:
        return current
    rows = silver.read() if current is None else silver.read_changes(after=current)
    sign = None if current is None else change_sign()
    deltas = signed_counters(on_every_level(rows, county_codes), REPORT_KEYS, sign)
    base = report.read()
    counters = add_counters(deltas if base is None else base.unionByName(deltas), REPORT_KEYS)
    history = counter_history(deltas.withColumn(COMMIT_VERSION, F.lit(target)), base, keys=REPORT_KEYS)
    return report.commit(history_to_feed(history, base, keys=REPORT_KEYS), target, snapshot=counters)


def county_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report after all batches, updated once after the first and once after the others."""
    batches, root = housing_batches(spark, folder), work_folder(spark, "county-report")
    report = LayerTable(spark, root, "gold", "county_report", key=None)
    known = county_of(districts(spark, folder), counties(spark, folder)).where(F.col("known_code").isNotNull()).select(
        F.col("district_id").alias(KEY), F.col("known_code").alias(COUNTY))
    for run in first_then_rest(batch_ids(batches)):
        update_report(run_layers(spark, batches, root, runs=[run], until="silver").silver, report, known)
    counters = report.read()
    return present(counters, REPORT_KEYS, extra=[F.col(ROWS).alias("districts")]).select(
        *REPORT_KEYS, "districts", *[measure[0] for measure in GOLD_MEASURES])
