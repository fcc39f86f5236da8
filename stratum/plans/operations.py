"""Running the layers when deliveries go wrong, and for readers that keep their own pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.operators.changes import CHANGE_TYPE, COMMIT_VERSION
from stratum.plans.batches import BATCH_COLUMNS, housing_batches
from stratum.plans.layers import (
    BATCH, HousingLayers, batch_ids, first_then_rest, land, merge_into_bronze, run_layers, withdraw_batch,
)
from stratum.session import work_folder

LATE, FAULTY = 12, 15
READERS = {"daily": 1, "weekly": 7}


def late_batch_corrections(spark: SparkSession, folder: str, late: int = LATE) -> DataFrame:
    """What changes in bronze when batch ``late`` arrives after all others.

    Only districts that no newer batch has delivered take its rows.  Silver
    and gold follow.
    """
    batches = housing_batches(spark, folder)
    others = [b for b in batch_ids(batches) if b != late]
    layers = run_layers(spark, batches, work_folder(spark, "late-batch"), runs=[*first_then_rest(others), [late]])
    corrections = layers.bronze.read_changes(after=layers.bronze.applied_batches()[late] - 1)
    return corrections.select(*BATCH_COLUMNS, CHANGE_TYPE)


def withdrawn_batch_corrections(spark: SparkSession, folder: str, faulty: int = FAULTY) -> DataFrame:
    """What changes in bronze when batch ``faulty`` is withdrawn after all have been merged.

    Its rows give way to those that they had replaced, or go.  Silver and gold
    follow.
    """
    batches = housing_batches(spark, folder)
    layers = run_layers(spark, batches, work_folder(spark, "withdrawn-batch"), runs=first_then_rest(batch_ids(batches)))
    version = withdraw_batch(layers, faulty)
    return layers.bronze.read_changes(after=version - 1).select(*BATCH_COLUMNS, CHANGE_TYPE)


def feed_reader_log(spark: SparkSession, folder: str, readers: dict[str, int] | None = None) -> DataFrame:
    """Each read of bronze's change rows by readers that come every so many runs.

    Batches are merged one per run.  After the reads of a run, versions that
    all readers have taken are cleaned up.  The log has one row per read.
    """
    readers = readers or READERS
    batches = housing_batches(spark, folder)
    layers = HousingLayers(spark, work_folder(spark, "feed-readers"))
    bronze, log = layers.bronze, []
    for run, batch in enumerate(batch_ids(batches), 1):
        merge_into_bronze(bronze, land(layers, batches.where(F.col(BATCH) == batch), [batch]), [batch])
        reads = []
        for reader, every in readers.items():
            if run % every == 0:
                first, last, rows = bronze.unread(reader).agg(
                    F.min(COMMIT_VERSION), F.max(COMMIT_VERSION), F.count(F.lit(1))).first()
                bronze.confirm(reader, last)
                reads.append((reader, batch, first, last, rows))
        bronze.clean_up(list(readers))
        log += [(*read, len(bronze.stored_versions())) for read in reads]
    return spark.createDataFrame(log, "consumer string, after_batch long, first_version long, last_version long, "
                                      "change_rows long, versions_left long")
