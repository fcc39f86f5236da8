"""Alerts over arriving extracts: districts that fell silent, API changes that no extract followed.

Both are plain streaming queries.  Their state leaves once the watermark has
passed it, and the Parquet sink records each micro-batch with the progress, so
a restart neither loses nor repeats a row.  Watermarks count milliseconds: what
is due by less than that waits for the next arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.api import classify_responses, records_of


def silent_districts(landed: DataFrame, days: int = 7) -> DataFrame:
    """One row each time a district sends nothing for more than ``days`` days.

    ``landed`` is a stream of rows with id, batch_id and landed_at.  Deliveries
    at most ``days`` days apart form one session of a district; the session is
    over, and reported, once any row has landed later than that after its last
    delivery.  Rows without an id keep the time going but are no district.
    Returns (id, last_landed_at, last_batch_id).
    """
    sessions = (landed.withWatermark("landed_at", "0 seconds")
                .groupBy(F.session_window("landed_at", f"{days * 24} hours 1 microsecond"), "id")
                .agg(F.max(F.struct("landed_at", "batch_id")).alias("last")))
    # A condition on id alone would be moved below the watermark, which must see every row.
    district = F.when(F.col("last").isNotNull(), F.col("id").isNotNull())
    return sessions.where(district).select(
        "id", F.col("last.landed_at").alias("last_landed_at"), F.col("last.batch_id").alias("last_batch_id"))


def changes_with_followups(responses: DataFrame, bronze_changes: DataFrame, hours: int = 24) -> DataFrame:
    """API upserts and deletes beside the extract rows that delivered their district soon after.

    ``responses`` is a stream of saved API responses, ``bronze_changes`` one of
    bronze change rows, each in time order; the two may run apart.  A change
    matches rows committed from its arrival until less than ``hours`` hours
    later.  A change without any gets one row without an extract once both
    streams are past that time; until then it waits.  After a restart a stream's
    time counts from its next arrival, which can delay such rows but loses none.
    """
    records = records_of(classify_responses(responses.withWatermark("received_at", "1 millisecond")))
    changes = records.where(F.col("district_id").isNotNull() & F.col("op").isin("upsert", "delete")).select(
        "response_id", "position", "district_id", "op", "received_at",
        F.col("population").alias("api_population"), F.col("median_house_value").alias("api_median_house_value"))
    # Rows without an id match nothing but must reach the watermark, so the key depends on the time column.
    key = F.when(F.col("_commit_timestamp").isNotNull(), F.col("id"))
    extracts = (bronze_changes.withWatermark("_commit_timestamp", "1 millisecond")
                .where(F.col("_change_type") != "update_preimage")
                .select(key.alias("id"), "_commit_timestamp", "batch_id", "population", "median_house_value"))
    soon_after = ((F.col("district_id") == F.col("id"))
                  & (F.col("_commit_timestamp") >= F.col("received_at"))
                  & (F.col("_commit_timestamp") < F.col("received_at") + F.expr(f"interval {hours} hours")))
    return changes.join(extracts, soon_after, "left").drop("id", "_commit_timestamp")


def store_arrived(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process all that has arrived since the last call; return every row reported so far."""
    query = (stream.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(out)
