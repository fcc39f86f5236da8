"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

Each sequence in turn gets the combination of pieces that fills it best, found
by subset-sum dynamic programming over the lengths still available, with sets
of reachable sums held as bits of one integer.  Which piece goes where depends
on lengths alone, so the driver plans over a histogram with at most
``capacity`` counters, whatever the corpus size.  A combination is used as
often as its lengths last.  Spark tokenises, numbers the pieces of each length
and hands out the places.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratum.llm.grouping import freeing, in_small_batches
from stratum.session import read_source, work_folder

CAPACITY = 4096
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 100_000

# White space to Python, but not to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of texts whose tokenizer drops white space, one cached word at a time.

    The result equals encoding the whole text, since no token spans white
    space.  Words are cached in two generations of about ``CACHED_WORDS``
    each, so frequent ones stay and a task's memory has a bound.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if _SEPARATORS.search(text):
            return self._ids(text)
        if len(self.words) > CACHED_WORDS:
            self.older, self.words = self.words, {}
        known, words = self.words, text.split()
        for word in set(words):
            if word not in known:
                known[word] = self.older.get(word) or self._word(word)
        return b"".join([known[word] for word in words])

    def _ids(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._ids(word)
        model = self.tokenizer.model
        return b"".join([token.id.to_bytes(4, "little") for part in plain.groups() if part
                         for token in model.tokenize(part.lower())])


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32).  Every document ends
    with the end-of-text id, so null and empty texts have one piece of length 1.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordTokenizer(tokenizer), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        freeing(cut), "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], lengths: list[int], capacity: int) -> list[int]:
    """Lengths, with repeats, whose sum comes closest to ``capacity`` from below.

    ``lengths`` holds the keys of ``counts`` with copies left, longest first.
    The longest length always takes part, as it is the hardest to place later.
    """
    room = capacity - lengths[0]
    mask, reachable, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        if length > room:
            continue
        copies, batch = min(counts[length] - (length == lengths[0]), room // length), 1
        while copies > 0:
            batch = min(batch, copies)
            steps.append((length, batch, reachable))
            reachable |= (reachable << (length * batch)) & mask
            copies -= batch
            batch *= 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, [lengths[0]]
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * batch
            total -= length * batch
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, covering all ``counts`` pieces."""
    left = {length: n for length, n in counts.items() if n > 0}
    lengths, plan = sorted(left, reverse=True), []
    while lengths:
        chosen = fullest(left, lengths, capacity)
        times = min(left[length] // chosen.count(length) for length in set(chosen))
        for length in set(chosen):
            left[length] -= times * chosen.count(length)
            if not left[length]:
                del left[length]
                lengths.remove(length)
        plan.append((chosen, times))
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Needs the columns doc_id, piece and length; others pass through.  Pieces
    of one length are numbered in groups by their document's hash, so a length
    that many documents share is not sorted in one task.
    """
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(1024)).cast("int"))
    sizes = keyed.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["n"] for row in
              sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    slots, first, used = [], 0, {}
    for chosen, times in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(chosen), reverse=True):
            copies = chosen.count(length)
            start = used.get(length, 0)
            slots.append((length, start, start + copies * times, copies, first, offset))
            used[length] = start + copies * times
            offset += copies * length
        first += times
    slots = pieces.sparkSession.createDataFrame(
        slots, "length long, _from long, _to long, _copies long, _first long, _offset long")
    ranges = slots.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("_from", "_to", "_copies", "_first", "_offset"))).alias("_ranges"))

    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("_rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .join(F.broadcast(ranges), "length"))
    slot = F.filter("_ranges", lambda r: (r["_from"] <= F.col("_rank")) & (F.col("_rank") < r["_to"]))[0]
    return (ranked.withColumn("_slot", slot)
            .withColumn("_at", F.col("_rank") - F.col("_slot._from"))
            .select(*pieces.columns,
                    (F.col("_slot._first") + F.floor(F.col("_at") / F.col("_slot._copies")))
                    .cast("long").alias("sequence_id"),
                    (F.col("_slot._offset") + F.col("_at") % F.col("_slot._copies") * F.col("length"))
                    .cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and place whole documents: one row per piece, with its sequence and offset.

    Pieces are written to the shared work folder first, so texts are tokenised
    once.  Repeated rows are packed as often as they occur; an empty table
    gives an empty result.  Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "pieces")
    cut_documents(docs, tokenizer, capacity).write.parquet(folder)
    return place_pieces(spark.read.parquet(folder), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_source(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
