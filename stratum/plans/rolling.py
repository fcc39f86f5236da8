"""Rolling profiles of recent batches from one small summary per batch and gold group.

A summary holds two sketches: one of distinct district ids (HyperLogLog), one
of house values (KLL quantiles).  Sketches merge, so the profile of a week
reads the summaries of its batches and never their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.functions.labels import enrich_housing
from stratum.operators.summary import GOLD_KEYS
from stratum.plans.batches import deliveries, housing_batches
from stratum.plans.layers import BATCH, KEY
from stratum.session import work_folder
from stratum.sources.layers import list_children

WEEK = 7
DISTINCT_BITS = 14  # standard error of about 0.8 %
QUANTILE_K = 800  # rank error of about 0.4 %


def batch_summaries(rows: DataFrame) -> DataFrame:
    """Per batch and gold group: sketches of ids and house values, and how many values there are."""
    value = F.when(~F.isnan("median_house_value"), F.col("median_house_value"))
    return enrich_housing(deliveries(rows)).groupBy(BATCH, *GOLD_KEYS).agg(
        F.hll_sketch_agg(KEY, DISTINCT_BITS).alias("districts"),
        F.kll_sketch_agg_double(value, QUANTILE_K).alias("house_values"), F.count(value).alias("n"))


def add_summaries(rows: DataFrame, folder: str) -> None:
    """Store the summaries of all batches in ``rows`` that the folder doesn't have yet."""
    stored = [int(name.split("=")[1]) for name in list_children(rows.sparkSession, folder) if name.startswith(f"{BATCH}=")]
    batch_summaries(rows.where(~F.col(BATCH).isin(stored))).write.mode("append").partitionBy(BATCH).parquet(folder)


def rolling_profile(summaries: DataFrame, batches: int = WEEK) -> DataFrame:
    """For each batch, the districts and median house value per group over it and the ``batches`` - 1 before."""
    reports = summaries.select(BATCH).distinct()
    reached = summaries.withColumn(BATCH, F.explode(F.sequence(F.col(BATCH), F.col(BATCH) + batches - 1)))
    merged = reached.join(reports, BATCH, "left_semi").groupBy(BATCH, *GOLD_KEYS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("districts")).alias("approx_districts"),
        F.kll_merge_agg_double("house_values").alias("_values"), F.sum("n").alias("_n"))
    median = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(0.5)))
    return merged.select(BATCH, *GOLD_KEYS, "approx_districts", median.alias("approx_median"))


def rolling_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Districts and median house value per gold group over the last seven batches, for each batch."""
    path = f"{work_folder(spark, 'rolling')}/summaries"
    add_summaries(housing_batches(spark, folder), path)
    schema = "age string, california_region string, districts binary, house_values binary, n long, batch_id long"
    return rolling_profile(spark.read.schema(schema).parquet(path))
