"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it where the hash matches
a pattern: a strict one while the chunk is short, a loose one later, so chunk
sizes stay close to normal.  Cuts depend only on nearby bytes, hence an edit
changes the chunks around it and no others.  A fingerprint lists the distinct
chunk digests with their lengths; the share of one text's length whose chunks
occur in another measures how far the second contains the first.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import in_small_batches
from stratum.llm.hashing import BLOCK, BYTE_CODES, prefix_hash, span_hash, text_bytes
from stratum.session import read_source

SHORTEST, NORMAL, LONGEST = 8, 24, 128
WINDOW = 32
STRICT = np.uint32(0xFC000000)
LOOSE = np.uint32(0xE0000000)
GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def _gear_matches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places after which the rolling hash of the last 32 bytes allows a strict or loose cut."""
    strict, loose = [], []
    for at in range(0, len(data), BLOCK):
        begin = max(at - WINDOW, 0)
        rolled, width = GEAR[data[begin:at + BLOCK]], 1
        while width < WINDOW:
            longer = rolled.copy()
            longer[width:] += rolled[:-width] << np.uint32(width)
            rolled, width = longer, 2 * width
        rolled = rolled[at - begin:]
        found = np.flatnonzero((rolled & LOOSE) == 0)
        loose.append(found + at + 1)
        strict.append(found[(rolled[found] & STRICT) == 0] + at + 1)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *strict]), np.concatenate([none, *loose])


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the content-defined chunks of one text's bytes."""
    strict, loose = (places.tolist() for places in _gear_matches(data))
    strict.append(len(data))
    loose.append(len(data))
    ends, start, size = [], 0, len(data)
    i = j = 0
    while start < size:
        i = bisect_left(strict, min(start + SHORTEST, size), i)
        end = strict[i]
        if end > start + NORMAL:
            j = bisect_left(loose, min(start + NORMAL, size), j)
            end = min(loose[j], start + LONGEST)
        ends.append(end)
        start = end
    return ends


def chunk_sets(column: pa.Array) -> list[np.ndarray]:
    """Per text, its distinct chunks, sorted: digest in the high bits, length in the low eight."""
    data, offsets = text_bytes(column)
    sets = []
    for begin, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        part = data[begin:stop]
        ends = np.array(chunk_ends(part), np.int64)
        starts = np.concatenate([np.zeros(min(len(ends), 1), np.int64), ends[:-1]])
        digests = np.zeros(len(ends), np.uint64)
        at = 0
        while at < len(ends):
            last = int(np.searchsorted(ends, starts[at] + BLOCK, "right"))
            low = starts[at]
            digests[at:last] = span_hash(prefix_hash(part[low:ends[last - 1]]),
                                         starts[at:last] - low, ends[at:last] - low)
            at = last
        sets.append(np.unique(digests >> np.uint64(24) << np.uint64(8) | (ends - starts).astype(np.uint64)))
    return sets


def fingerprint(chunks: np.ndarray) -> str:
    """A chunk set as text: twelve hexadecimal digits per chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def containment(chunks: np.ndarray, other: np.ndarray) -> float:
    """Share of the length of ``chunks`` that ``other`` has too; an empty text is in an empty one."""
    if not len(chunks):
        return float(not len(other))
    if not len(other):
        return 0.0
    at = np.minimum(np.searchsorted(other, chunks), len(other) - 1)
    lengths = chunks & np.uint64(255)
    return float(lengths[other[at] == chunks].sum() / lengths.sum())


def with_next(docs: DataFrame) -> DataFrame:
    """Lay out (doc_id, text) so that each partition holds ranges of ids, descending, each
    followed by the first document of the next range.

    Adds ``_range`` and ``_guest``, true for that extra row.  Ranges come from
    quantiles of the ids; after the smallest id comes the largest again.  Null
    ids come after all others.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id")))
        part = F.greatest(part, F.lit(0))
    ranged = docs.select("doc_id", "text", part.alias("_range"))
    tops = ranged.groupBy("_range").agg(F.max("doc_id").alias("top")).orderBy("_range").collect()
    if not tops:
        return ranged.withColumn("_guest", F.lit(False))
    own = F.struct(F.col("_range"), F.lit(False).alias("_guest"))
    places = F.array(own)
    hosts = [F.lit(x) for i, row in enumerate(tops) if row["top"] is not None
             for x in (row["top"], tops[(i + 1) % len(tops)]["_range"])]
    if hosts:
        host = F.create_map(*hosts)[F.col("doc_id")]
        places = F.when(host.isNull(), places).otherwise(
            F.array(own, F.struct(host.alias("_range"), F.lit(True).alias("_guest"))))
    return (ranged.select("doc_id", "text", F.explode(places).alias("_place"))
            .select("doc_id", "text", "_place._range", "_place._guest")
            .repartitionByRange(parts, "_range")
            .sortWithinPartitions("_range", "_guest", F.desc("doc_id"), "text"))


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Fingerprint (doc_id, text, next text) rows and their edited texts."""
    texts = [row[1] for row in rows]
    edited = []
    for text, (_, _, following) in zip(texts, rows):
        tail = len(text) // 3
        edited.append(text[:len(text) - tail] + following[:tail])
    own, changed = chunk_sets(pa.array(texts, pa.large_string())), \
        chunk_sets(pa.array(edited, pa.large_string()))
    after = own[1:] + chunk_sets(pa.array([rows[-1][2]], pa.large_string()))
    for i in range(len(rows) - 1):
        if rows[i][2] is not texts[i + 1]:
            after[i] = chunk_sets(pa.array([rows[i][2]], pa.large_string()))[0]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "n_chars": pa.array([len(text) for text in texts], pa.int64()),
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": [fingerprint(x) for x in own],
        "edited_fingerprint": [fingerprint(x) for x in changed],
        "near_edited": [containment(x, y) for x, y in zip(own, changed)],
        "near_next": [containment(x, y) for x, y in zip(own, after)]})


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it and the document after it.

    The edited text ends with the start of the next document (descending id)
    in place of its own last third.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.  Null texts
    count as empty.  Texts cross the network once; tasks hold a few texts at a
    time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, ready, size = None, [], 0
        for batch in batches:
            for doc_id, text, part, guest in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text or ""
                if waiting is not None and waiting[2] == part:
                    ready.append((waiting[0], waiting[1], text))
                    size += len(text)
                waiting = None if guest else (doc_id, text, part)
                if size > BLOCK:
                    yield _compare(ready)
                    ready, size = [], 0
        if ready:
            yield _compare(ready)

    return with_next(in_small_batches(docs)).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_source(spark, folder, "documents"))
