"""Joins, pairwise comparison and connected components that hot groups cannot stall."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.session import work_folder


ROWS_AT_ONCE = 1000
Batches = Iterator[pa.RecordBatch]


def free_shuffles(spark: SparkSession) -> None:
    """Have the session delete the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver happens to collect garbage, and the
    steps of a long job add up on disk.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have the session hand Python at most 1,000 rows at once, as texts can be long."""
    free_shuffles(texts.sparkSession)
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ROWS_AT_ONCE:
        conf.set(name, str(ROWS_AT_ONCE))
    return texts


def freeing(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Have a task hand its freed memory back to the system when it ends.

    Python workers are used again by later tasks, and would keep it until then.
    """

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back, which ends its lineage."""
    free_shuffles(frame.sparkSession)
    folder = work_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def salted_left_join(many: DataFrame, few: DataFrame, key: str, spread: str, salts: int = 16) -> DataFrame:
    """Left join in which rows of one key spread over ``salts`` tasks by their ``spread`` column.

    ``few`` has at most one row per key; it is repeated once per salt.
    """
    left = many.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    right = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [key, "_salt"], "left").drop("_salt")


def pair_cells(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal the members of each group to cells, so that every two of them meet in some cell.

    A group is cut into blocks of about ``block`` members and has a cell for
    every two blocks, so a cell holds about ``2 * block`` members at most,
    whatever the group's size.  Adds ``_one`` and ``_two``, the cell's blocks.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_size"))
    large = sizes.where(F.col("_size") > block).select(
        group, F.ceil(F.col("_size") / block).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks")).cast("int")
    dealt = salted_left_join(members, large, group, member)
    return (dealt.withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_one", F.least("_own", "_other"))
            .withColumn("_two", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each group; one group at a time is held in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            changed = np.zeros(len(batch), bool)
            for key in keys:
                column = batch.column(key).to_numpy(zero_copy_only=False)
                changed[1:] |= column[1:] != column[:-1]
                changed[0] |= bool(waiting) and waiting[-1].column(key)[-1].as_py() != column[0]
            at = 0
            for start in [*np.flatnonzero(changed).tolist(), len(batch)]:
                if start > at:
                    waiting.append(batch.slice(at, start - at))
                if start < len(batch):
                    yield from function(pa.Table.from_batches(waiting))
                    waiting = []
                at = start
        if waiting:
            yield from function(pa.Table.from_batches(waiting))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(freeing(run), schema)


def map_cells(cells: DataFrame, group: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each cell of ``pair_cells``."""
    return map_groups(cells, [group, "_one", "_two"], function, schema)


def spanning_links(near: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from each row of a symmetric neighbour matrix to its component's first row."""
    label = np.arange(len(ids))
    while True:
        least = np.where(near, label[None, :], len(ids)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            break
        label = least
    linked = np.flatnonzero(label != np.arange(len(ids)))
    if len(linked):
        yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[label[linked]]})


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    An id should have few links to smaller ones, as spanning links do.  First
    each id is tied to its smallest neighbour alone and the other neighbours
    to that one, which leaves one link for most ids.  Then labels sink along
    the links and along themselves until none changes.  Each round is written
    to the shared folder; the driver sees only whether anything changed.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    below = down.groupBy("a").agg(F.collect_set("b").alias("below")).withColumn("b", F.array_min("below"))
    pairs = below.select(F.explode(F.array_append("below", F.col("a"))).alias("a"), "b").where("a != b").distinct()
    both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("least"))
                    .select(F.col("a").alias("id"), F.least("a", "least").alias("component")), "labels")
    while True:
        seen = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("least"))
        lower = (labels.join(seen, labels.id == seen.a)
                 .select("id", F.col("component").alias("before"), F.least("component", "least").alias("component")))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        following = stored(lower.join(above, "component", "left").select(
            "id", "before", F.least("component", "above").alias("component")), "labels")
        labels = following.select("id", "component")
        if following.where("component != before").isEmpty():
            return labels
