"""Benchmark items inside documents, also with other numbers, names and units.

Items and documents become templates: numbers, names and units of measure turn
into typed placeholders.  Five-word windows of both are joined by hash.  A
document leaks an item if one place of it has at least three quarters of the
item's windows with slots filled consistently, one value of the item always
standing for the same value there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import freeing, in_small_batches, stored
from stratum.llm.hashing import FOLDED_CODES, PUNCTUATION, mix, prefix_hash, span_hash, text_blocks, text_bytes
from stratum.session import read_source

WINDOW = 5
LITERALS = 3
COVERAGE = 0.75
FILTER_BITS = 22

# Units of measure and money that may differ between two versions of a question.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer "
         "kilometers mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter "
         "liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros usd eur gbp percent degrees").split()


def _hash_words(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return span_hash(prefix_hash(data, FOLDED_CODES), offsets[:-1], offsets[1:])


_UNIT_HASHES = np.sort(_hash_words(UNITS))
NUMBER, NAME, UNIT = mix(np.arange(101, 104, dtype=np.uint64))


def template_windows(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the template windows of texts, in blocks: row, place in the text, window hash, slot values.

    Words are runs of letters, digits and non-ASCII characters.  A word with a
    digit is a number; a capital within a sentence makes a name.  A capital at
    the start of a sentence may be either, so windows with such words come in
    every form, and these words count as plain.  Windows with fewer than
    ``LITERALS`` plain words say too little and are left out.  Slot values are
    0 for plain words.  ``wanted`` marks the hashes worth keeping by their low bits.
    A text that comes in several pieces takes its last words along to the next
    one, so windows across a cut are there as well.
    """
    data, offsets = text_bytes(column)
    text = -1
    for first, _, part, ends in text_blocks(data, offsets):
        word = ~PUNCTUATION[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        edges = ends[1:-1][ends[1:-1] < len(part)]
        edges = edges[edges > 0]
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if first != text:
            text, seen, unbroken, carried = first, 0, False, None
        value = span_hash(prefix_hash(part, FOLDED_CODES), start, stop)
        count = lambda mask: np.concatenate([[0], np.cumsum(mask)])
        digits = count((part >= 48) & (part <= 57))
        breaks = count(np.isin(part, np.frombuffer(b".!?:\n", np.uint8)))
        row = np.searchsorted(ends, start, "right") - 1
        within = np.zeros(len(start), bool)
        within[:1] = unbroken & (breaks[start[:1]] == 0)
        within[1:] = (breaks[start[1:]] == breaks[stop[:-1]]) & (row[1:] == row[:-1])
        number = digits[stop] > digits[start]
        unit = _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)] == value
        capital = (part[start] >= 65) & (part[start] <= 90) & ~number & ~unit
        slot, either = number | unit | capital & within, capital & ~within
        token = np.where(number, NUMBER, np.where(unit, UNIT, np.where(slot, NAME, value)))
        unbroken = breaks[-1] == breaks[stop[-1]] if len(stop) else unbroken and breaks[-1] == 0
        words = [row, value, token, slot, either]
        if carried:
            words = [np.concatenate(pair) for pair in zip(carried, words)]
        before, seen = seen - (len(words[0]) - len(start)), seen + len(start)
        carried = [column[1 - WINDOW:] for column in words]
        row, value, token, slot, either = words
        size = len(row) - WINDOW + 1
        if size < 1:
            continue
        plain, open_forms = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for k in range(WINDOW):
            plain += ~slot[k:k + size]
            open_forms |= either[k:k + size].astype(np.int64) << k
        whole = np.flatnonzero((row[:size] == row[WINDOW - 1:]) & (plain >= LITERALS))
        open_forms = open_forms[whole]
        for names in range(1 << WINDOW):
            chosen = whole[open_forms & names == names]
            if not len(chosen):
                continue
            as_name = [bool(names >> k & 1) for k in range(WINDOW)]
            window = np.zeros(len(chosen), np.uint64)
            for k in range(WINDOW):
                window = mix(window + (NAME if as_name[k] else token[chosen + k]))
            if wanted is not None:
                kept = wanted[window & np.uint64((1 << FILTER_BITS) - 1)]
                chosen, window = chosen[kept], window[kept]
            around = chosen[:, None] + np.arange(WINDOW)
            values = np.where(slot[around] | as_name, value[around] | np.uint64(1), np.uint64(0)).view(np.int64)
            place = chosen - np.searchsorted(row, row[chosen]) + before
            yield row[chosen] + first, place, window.view(np.int64), values


def _windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, place, window, slots) of all texts; ``wanted`` marks the hashes worth keeping."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            for row, place, window, slots in template_windows(batch.column("text"), wanted):
                if len(row):
                    yield pa.RecordBatch.from_pydict({
                        key: keys[row], "place": place, "window": window,
                        "slots": pa.array(list(slots), pa.list_(pa.int64()))})

    return (texts.select(key, "text").where(F.col(key).isNotNull() & F.col("text").isNotNull())
            .mapInArrow(freeing(run), f"{key} long, place long, window long, slots array<long>"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, coverage, changed).

    A document can hold an item several times, each time with other values, so
    every occurrence is judged by itself; the fullest one is returned, an
    unchanged one first.  ``coverage`` is the share of the item's windows found
    there; ``changed`` tells whether any slot holds another value than in the
    item.  Items with fewer than five words, or hardly any plain ones, have no
    windows and never match; null and empty texts leak nothing.  Only doc_id,
    item_id and text are used.  Documents are first held against a bit map of
    fixed size, whatever the number of items; the join decides.
    """
    items = _windows(benchmark, "item_id").dropDuplicates(["item_id", "place", "window"])
    low_bits = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[items.select(low_bits.alias("bits")).distinct().toPandas()["bits"].to_numpy(np.int64)] = True
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("size"),
                                         (F.max("place") + WINDOW).alias("words"))

    # Windows of one occurrence have about the same distance from their place in the item.  Distances are
    # cut into ranges as long as the item, twice and half a range apart, so that no occurrence is cut in both.
    found = _windows(in_small_batches(docs), "doc_id", wanted).withColumnsRenamed({"place": "at", "slots": "filled"})
    shift, words = F.col("at") - F.col("place"), F.col("words")
    matched = stored(found.join(items, "window").join(sizes, "item_id").select(
        "doc_id", "item_id", "place", "size", shift.alias("shift"),
        F.filter(F.arrays_zip("slots", "filled"), lambda x: x["slots"] != 0).alias("pairs"),
        F.explode(F.array(F.floor(shift / words) * 2, F.floor(shift / words + 0.5) * 2 + 1)).alias("range")), "matches")
    occurrence = ["doc_id", "item_id", "range"]
    likely = (matched.groupBy(*occurrence, "size")
              .agg(F.countDistinct("place").alias("found"), F.mode("shift").alias("usual_shift"))
              .where(F.col("found") >= COVERAGE * F.col("size")).drop("found", "size"))
    aligned = (matched.join(likely, occurrence).groupBy(*occurrence, "size", "place")
               .agg(F.min_by("pairs", F.struct(F.abs(F.col("shift") - F.col("usual_shift")), F.size("pairs"), "shift"))
                    .alias("pairs")))

    slots = aligned.select(*occurrence, "size", "place", F.explode_outer("pairs").alias("pair")).select(
        *occurrence, "size", "place", *(F.coalesce(f"pair.{name}", F.lit(0)).alias(name) for name in ("slots", "filled")))
    votes = slots.groupBy(*occurrence, "slots", "filled").agg(F.count("*").alias("n"))
    usual = votes.groupBy(*occurrence, "slots").agg(
        F.max(F.struct("n", F.col("filled") == F.col("slots"), "filled"))["filled"].alias("usual"))
    held = (slots.join(usual, [*occurrence, "slots"]).groupBy(*occurrence, "size", "place")
            .agg(F.min(F.col("filled") == F.col("usual")).alias("consistent"),
                 F.max(F.col("filled") != F.col("slots")).alias("changed"))
            .where("consistent"))

    return (held.groupBy(*occurrence, "size")
            .agg((F.count("*") / F.col("size")).alias("coverage"), F.max("changed").alias("changed"))
            .where(F.col("coverage") >= COVERAGE)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", (~F.col("changed")).alias("exact"))).alias("best"))
            .select("doc_id", "item_id", "best.coverage", (~F.col("best.exact")).alias("changed")))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))
