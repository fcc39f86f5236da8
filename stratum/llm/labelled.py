"""Choosing labelled rows to learn from, with a documented bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    max_per_class: int) -> DataFrame:
    """Texts to learn ``label`` from: (doc_id, text, label), at most ``max_per_class`` per class.

    Rows of the held-out fold, null labels and ids without a text never take
    part.  The sample is the rows with the smallest hash of their id, so it is
    the same in every run.  Being bounded, the chosen ids are broadcast and the
    texts stay where they are read.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
              .distinct())
    parts = [usable.where(F.col("label") == value)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for value in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
