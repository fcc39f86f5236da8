"""Periodic runs of words (a passage said over and over) and their removal.

A run is a stretch of words in which each word equals the one ``period``
places before it, at least twice as long as that period, which no neighbouring
word extends.  All runs of all texts of a batch are found from one enhanced
suffix array over their words:

1. prefix doubling orders the suffixes; the ranks of each doubling step also
   give the longest common prefixes;
2. every place in that order where two suffixes part after ``d`` words is an
   interval node.  For each suffix ``i`` of its smaller side, the other side
   is asked for ``i + d`` and ``i - d`` through the inverse suffix array: a
   hit is a square (a word sequence said twice) that its next word ends;
3. each square is rotated to the left as long as it stays one, which gives the
   run.  Squares of a multiple of a run's period are dropped.

No tree is built, and the work grows with n log n in the number of words.
Ranks tell texts apart, so no run crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratum.llm.grouping import in_small_batches

SHORTEST = 12
AT_ONCE = 1 << 20
LEVELS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``symbols`` and the ranks by the first 1, 2, 4, ... symbols.

    The last symbol of each text must occur once.  A rank is the first place
    of its group in the order; only groups of several suffixes are sorted on.
    """
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    ordered = symbols[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    ranks = [np.empty(len(symbols), np.int32)]
    starts = np.flatnonzero(first)
    ranks[0][order] = np.repeat(starts, np.diff(np.r_[starts, len(symbols)]))
    open_places = np.flatnonzero(~(first & np.r_[first[1:], True]))
    depth = 1
    while len(open_places):
        rank = ranks[-1]
        suffix = order[open_places]
        key = rank[suffix].astype(np.int64) << 32 | rank[suffix + depth]
        by_key = np.argsort(key, kind="stable")
        suffix, key = suffix[by_key], key[by_key]
        order[open_places] = suffix
        first = np.r_[True, key[1:] != key[:-1]]
        starts = np.flatnonzero(first)
        rank = rank.copy()
        rank[suffix] = np.repeat(open_places[starts], np.diff(np.r_[starts, len(key)]))
        ranks.append(rank)
        open_places = open_places[~(first & np.r_[first[1:], True])]
        depth *= 2
    return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """For each place in the order, how many symbols its suffix shares with the one before."""
    shared = np.zeros(len(order), np.int32)
    place = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    one, two = order[place - 1].copy(), order[place].copy()
    for level in reversed(range(len(ranks))):
        same = np.where(ranks[level][one] == ranks[level][two], np.int32(1 << level), np.int32(0))
        shared[place] += same
        one += same
        two += same
    return shared


def _nearest_lower(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place, the nearest one before it with a lower (or equal) value; place 0 must have one.

    Small values, nearly all of them in ordinary texts, are settled level by
    level.  The others then jump from place to place, ever further.
    """
    before = np.arange(len(values)) - 1
    before[0] = 0
    todo = np.flatnonzero(values > 0)
    for level in range(1, LEVELS + 1):
        if not len(todo):
            return before
        here = values[todo] == level
        barrier = np.where(np.r_[True, todo[1:] != todo[:-1] + 1], todo - 1, 0)
        if or_equal:
            barrier[1:] = np.maximum(barrier[1:], np.where(here[:-1], todo[:-1], 0))
        before[todo[here]] = np.maximum.accumulate(barrier)[here]
        todo = todo[~here]
    while len(todo):
        at = before[todo]
        higher = values[at] > values[todo] if or_equal else values[at] >= values[todo]
        todo = todo[higher & (at > 0)]
        before[todo] = before[before[todo]]
    return before


def branching_squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose next word differs from the one a period before it."""
    count = len(order)
    inverse = np.empty(count, np.int32)
    inverse[order] = np.arange(count, dtype=np.int32)
    node = np.flatnonzero(shared)
    if not len(node):
        return node, node
    # the node's sides are the places [low, node) and [node, high)
    low = _nearest_lower(shared, True)[node]
    high = count - _nearest_lower(np.r_[np.int32(-1), shared[::-1]], False)[count - node]
    left_smaller = node - low <= high - node
    size = np.where(left_smaller, node - low, high - node)
    start = np.where(left_smaller, low, node)
    other_low, other_high = np.where(left_smaller, node, low), np.where(left_smaller, high, node)
    starts, periods = [], []
    reach = np.cumsum(size)
    at = 0
    while at < len(node):
        last = max(at + 1, int(np.searchsorted(reach, reach[at] - size[at] + AT_ONCE, "right")))
        sizes = size[at:last]
        which = np.repeat(np.arange(at, last), sizes)
        suffix = order[start[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        depth = shared[node[which]]
        for square, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            place = inverse[np.maximum(partner, 0)]
            hit = (partner >= 0) & (place >= other_low[which]) & (place < other_high[which])
            starts.append(square[hit])
            periods.append(depth[hit])
        at = last
    return np.concatenate(starts).astype(np.int64), np.concatenate(periods).astype(np.int64)


def _rotate_left(symbols: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The first place from which the period holds up to each given start."""
    start = start.copy()
    todo, width = np.arange(len(start)), 16
    while len(todo):
        step = np.arange(1, width + 1)
        for at in range(0, len(todo), max(1, AT_ONCE // width)):
            some = todo[at:at + max(1, AT_ONCE // width)]
            place = start[some, None] - step
            same = (place >= 0) & (symbols[np.maximum(place, 0)] == symbols[np.maximum(place, 0) + period[some, None]])
            start[some] -= np.where(same.all(axis=1), width, same.argmin(axis=1))
            todo[at:at + len(some)] = np.where(same.all(axis=1), some, -1)
        todo = todo[todo >= 0]
        width = min(width * 2, AT_ONCE)
    return start


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of two periods or more, by start, then period."""
    order, ranks = suffix_order(symbols)
    shared = common_prefixes(order, ranks)
    del ranks
    square, period = branching_squares(order, shared)
    end = square + 2 * period
    by_end = np.lexsort((period, end))
    square, period, end = square[by_end], period[by_end], end[by_end]
    runs = []
    while len(end):
        # the shortest period left at each end is that of a run; squares inside it repeat its period
        first = np.r_[True, end[1:] != end[:-1]]
        begin = _rotate_left(symbols, square[first], period[first])
        runs.append(np.stack([begin, end[first], period[first]]))
        outside = ~first & (square < begin[np.cumsum(first) - 1])
        square, period, end = square[outside], period[outside], end[outside]
    start, end, period = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)
    by_start = np.lexsort((period, start))
    return start[by_start], end[by_start], period[by_start]


def _text_runs(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word count, runs and the text without repeats, for each text."""
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    counts = np.array([len(w) for w in words], np.int64)
    codes, vocabulary = pd.factorize(np.array([w for text in words for w in text], object))
    # each text ends in a symbol of its own, and texts share no symbols
    offsets = np.r_[0, np.cumsum(counts + 1)]
    row = np.repeat(np.arange(len(words)), counts + 1)
    symbols = row * (len(vocabulary) + 1) + len(vocabulary)
    symbols[np.delete(np.arange(len(row)), offsets[1:] - 1)] -= len(vocabulary) - codes
    start, end, period = find_runs(symbols) if len(symbols) else (np.zeros(0, np.int64),) * 3
    long_enough = end - start >= shortest
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    in_row = row[start] if len(start) else start

    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    collapsed = [b" ".join(text if all_kept else [w for w, k in zip(text, kept[at:at + len(text)]) if k]).decode()
                 for text, at, all_kept in zip(words, offsets.tolist(),
                                               np.logical_and.reduceat(kept, offsets[:-1]).tolist()
                                               if len(words) else [])]
    runs = pa.StructArray.from_arrays([pa.array(start - offsets[in_row]), pa.array(end - start), pa.array(period)],
                                      ["start", "length", "period"])
    edges = np.searchsorted(in_row, np.arange(len(words) + 1)).astype(np.int32)
    return pa.array(counts), pa.ListArray.from_arrays(edges, runs), pa.array(collapsed, pa.string())


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The periodic runs of every text: (doc_id, n_words, runs, collapsed).

    ``runs`` holds start (word number from 0), length and smallest period of
    each run of ``shortest`` words or more, by start, then period.
    ``collapsed`` is the text with each run cut down to its first period and
    its words joined by one space.  Words are separated by ASCII white space;
    case counts.

    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Rows are judged one by one, so repeated rows give repeated results, and an
    empty table gives an empty one.  Columns other than doc_id and text are
    ignored, whatever their names.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_text_runs(batch.column("text"), shortest)],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("_longest", F.when(F.size("runs") > 0, longest))
    length, period = -F.col("_longest.order"), F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
