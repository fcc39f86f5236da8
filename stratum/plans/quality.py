"""Checks on landed batches before they are merged."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.compare import MEASURES
from stratum.plans.batches import BATCH, deliveries, housing_batches

FIRST_BATCH_DAY = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Rule bounds for a plausible district location, in degrees.
LONGITUDE_RANGE = (-124.5, -114.0)
LATITUDE_RANGE = (32.5, 42.0)
COUNT_MEASURES = ("total_rooms", "total_bedrooms", "population", "households")


def late_arrivals(batches: DataFrame, first_day: datetime = FIRST_BATCH_DAY) -> DataFrame:
    """Per batch: deliveries extracted before the batch's own day and the
    earliest such extraction time."""
    day_start = F.timestamp_seconds(
        F.lit(int(first_day.timestamp())) + (F.col(BATCH) - 1) * F.lit(86400))
    late = F.col("extracted_at") < day_start
    return deliveries(batches).groupBy(BATCH).agg(
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("extracted_at"))).alias("earliest_extracted_at"))


def late_arrivals_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(housing_batches(spark, folder))


def column_quality(batches: DataFrame) -> DataFrame:
    """Per batch and measure: deliveries, nulls, NaNs and the range of the rest.

    One aggregate with four statistics per measure, unpivoted with ``inline``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(MEASURES):
        x = F.col(m)
        clean = F.when(~F.isnan(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"_n{i}"), F.count_if(F.isnan(x)).alias(f"_x{i}"),
                 F.min(clean).alias(f"_lo{i}"), F.max(clean).alias(f"_hi{i}")]
    stats = deliveries(batches).groupBy(BATCH).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("column"), F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_x{i}").alias("nans"), F.col(f"_lo{i}").alias("min_value"),
                              F.col(f"_hi{i}").alias("max_value"))
                     for i, m in enumerate(MEASURES)])
    return stats.select(BATCH, "rows", F.inline(rows)).select(
        BATCH, "column", "rows", "nulls", "nans", "min_value", "max_value")


def batch_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    return column_quality(housing_batches(spark, folder))


def rule_breaches() -> dict[str, F.Column]:
    """Named district rules; a null value breaks none of them."""
    lon, lat = F.col("longitude"), F.col("latitude")
    bad_location = (F.isnan(lon) | F.isnan(lat)
                    | (lon < LONGITUDE_RANGE[0]) | (lon > LONGITUDE_RANGE[1])
                    | (lat < LATITUDE_RANGE[0]) | (lat > LATITUDE_RANGE[1]))
    negative = F.lit(False)
    for c in COUNT_MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    nan_value = F.lit(False)
    for m in MEASURES:
        if m not in ("longitude", "latitude"):
            nan_value = nan_value | F.isnan(F.col(m))
    bedrooms = F.col("total_bedrooms") > F.col("total_rooms")
    return {
        "bad_location": F.coalesce(bad_location, F.lit(False)),
        "bedrooms_exceed_rooms": F.coalesce(bedrooms & ~F.isnan(F.col("total_bedrooms")), F.lit(False)),
        "nan_value": F.coalesce(nan_value, F.lit(False)),
        "negative_count": negative,
        "null_id": F.col("id").isNull(),
    }


def split_valid(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid deliveries, quarantine with every broken rule per delivery)."""
    rules = rule_breaches()
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name))
                                                     for name, cond in sorted(rules.items())])))
    tagged = deliveries(batches).withColumn("reasons", reasons)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0).select("source_file", "line_no", BATCH, "id", "reasons")
    return valid, bad


def invalid_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_valid(housing_batches(spark, folder))[1]


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    return (housing_batches(spark, folder)
            .groupBy("source_file", "line_no")
            .agg(F.first(BATCH).alias(BATCH), F.first("id").alias("id"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def most_resent_districts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` districts with the most distinct deliveries (a top-n report)."""
    counts = (deliveries(housing_batches(spark, folder)).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("deliveries")))
    top = counts.orderBy(F.desc("deliveries"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("deliveries"), F.asc("id"))
    return top.select("id", "deliveries", F.row_number().over(w).cast("int").alias("rank"))
