"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its five-word shingles.  Its sketch keeps, for each of
128 buckets, the leading zeros and ten further bits of the smallest hash.
Documents that agree on any band of four registers are candidates.  Within the
candidates of a band, sketches estimate the Jaccard similarity, corrected for
registers that agree by chance; what may be similar is compared exactly.

Equal sets count once until the end, so exact copies cost nothing.  A large
group of similar documents is compared in blocks over many tasks, and tasks
return spanning links, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import (
    connected_components, freeing, in_small_batches, map_cells, pair_cells, salted_left_join, spanning_links, stored,
)
from stratum.llm.hashing import mix, shingle_sets
from stratum.session import read_source

SHINGLE = 5
REGISTERS, BAND = 128, 4
MANTISSA = 10
SIMILARITY = 75
#: Sketches err by 0.04 (standard deviation); pairs estimated this far below the bound are dropped.
MARGIN = 0.2
SKETCH_BLOCK, SET_BLOCK = 512, 256


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of sorted hash sets; an empty set has zeros.

    The top seven bits of a hash choose its bucket.  An empty bucket borrows
    from the first filled one in a sequence of its own, so small sets compare
    as well as large ones.
    """
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    for row, hashes in enumerate(sets):
        if not len(hashes):
            continue
        first = np.searchsorted(hashes, edges)
        found = hashes[np.minimum(first, len(hashes) - 1)]
        filled = (first < len(hashes)) & (found >> np.uint64(57) == np.arange(REGISTERS, dtype=np.uint64))
        empty, turn = np.flatnonzero(~filled), 1
        donor = np.arange(REGISTERS)
        while len(empty):
            tried = (mix(empty.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(turn))
                     % np.uint64(REGISTERS)).astype(np.int64)
            good = filled[tried]
            donor[empty[good]] = tried[good]
            empty, turn = empty[~good], turn + 1
        least[row] = found[donor]
    value = least << np.uint64(7) | np.uint64(1)
    _, exponent = np.frexp(value.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint64)
    bits = (value << zeros) << np.uint64(1) >> np.uint64(64 - MANTISSA)
    return (zeros << np.uint64(MANTISSA) | bits).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band of ``BAND`` registers."""
    bands = registers.astype(np.uint64).reshape(len(registers), -1, BAND)
    packed = (bands << (np.arange(BAND, dtype=np.uint64) * np.uint64(16))).sum(axis=2, dtype=np.uint64)
    return mix(packed + mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1)))


@lru_cache(maxsize=64)
def chance_agreement(magnitude: int) -> float:
    """How likely registers of two disjoint sets of 2**magnitude shingles agree."""
    per_bucket = max(2.0 ** magnitude / REGISTERS, 1.0)
    zeros = np.arange(40)[:, None]
    low = 2.0 ** -(zeros + 1) * (1 + np.arange(1 << MANTISSA)[None, :] / (1 << MANTISSA))
    high = low + 2.0 ** -(zeros + 1 + MANTISSA)
    inside = np.exp(per_bucket * np.log1p(-low)) - np.exp(per_bucket * np.log1p(-np.minimum(high, 1 - 1e-12)))
    return float((inside ** 2).sum())


def estimated_similarity(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of every two sketches."""
    agree = np.zeros((len(registers), len(registers)), np.int16)
    for column in registers.T:
        agree += column[:, None] == column[None, :]
    by_size = np.array([chance_agreement(int(s).bit_length()) for s in sizes])
    chance = np.maximum(by_size[:, None], by_size[None, :])
    return np.maximum((agree / REGISTERS - chance) / (1 - chance), 0)


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets have 100 * intersection >= 75 * union, counted exactly."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[high - 1]) - start + 1)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sets = shingle_sets(part.column("text"), SHINGLE)
            registers = sketch(sets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "registers": [r.tobytes() for r in registers],
                "bands": pa.array(list(band_keys(registers).view(np.int64)), pa.list_(pa.int64()))})


def _likely_links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    ids = rows["doc_id"].to_numpy()
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
    near = estimated_similarity(registers, rows["n_shingles"].to_numpy()) >= SIMILARITY / 100 - MARGIN
    return spanning_links(near, ids)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            yield pa.RecordBatch.from_pydict({
                "component": part.column("component"), "doc_id": part.column("doc_id"),
                "shingles": [s.tobytes() for s in shingle_sets(part.column("text"), SHINGLE)]})


def _exact_links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    ids = rows["doc_id"].to_numpy()
    return spanning_links(similar_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]), ids)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.75.

    Returns (doc_id, n_shingles, component_id, kept): component_id is the
    smallest doc_id reachable over such links, and that document is kept.
    Texts shorter than five words are one shingle; null, empty and blank texts
    have none and stay alone.  Only the columns doc_id and text are used.  Of
    two documents exactly at the bound, fewer than one pair in 100,000 shares
    no band.
    """
    texts = in_small_batches(docs).select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        freeing(_sketches), "doc_id long, n_shingles long, content binary, registers binary, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    copies = filled.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    copies = stored(copies, "copies")
    distinct = filled.join(copies.select("doc_id"), "doc_id", "left_semi")

    banded = stored(distinct.select("doc_id", F.explode("bands").alias("band")), "bands")
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(pivots.select("band", "pivot"), "band").select("pivot", "doc_id").distinct()
    sketched = candidates.join(distinct.select("doc_id", "n_shingles", "registers"), "doc_id")
    likely = connected_components(map_cells(
        pair_cells(sketched, "pivot", "doc_id", SKETCH_BLOCK), "pivot", _likely_links, "a long, b long"))

    chosen = likely.select(F.col("id").alias("doc_id"), "component")
    shingles = texts.join(chosen, "doc_id").mapInArrow(
        freeing(_shingle_rows), "component long, doc_id long, shingles binary")
    linked = connected_components(map_cells(
        pair_cells(stored(shingles, "shingles"), "component", "doc_id", SET_BLOCK),
        "component", _exact_links, "a long, b long"))

    groups = (copies.join(linked, copies.doc_id == linked.id, "left")
              .where("copies > 1 or component is not null")
              .select("content", F.coalesce("component", "doc_id").alias("component_id")))
    found = salted_left_join(sketches.select("doc_id", "n_shingles", "content"), groups, "content", "doc_id")
    return (found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("component_id") == F.col("doc_id")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_source(spark, folder, "documents"))
