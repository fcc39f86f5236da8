"""Phrases of two and three words that stand together more often than chance, per language.

Phrases are counted by dynamic itemset counting.  The documents are dealt to
shards, which are scanned in a cycle.  Words count from the first scan on; a
pair joins in with the next scan once both of its words have been seen often
enough, and a triple once both of its pairs have.  Each phrase is counted for
one full cycle from its own start, so its count is exact whenever it started.

When a word or pair became frequent is kept in a table of fixed size, indexed
by hash.  Where hashes meet, the earlier start counts for both, which may
count a phrase needlessly but never wrongly.  So what the driver gathers and
sends out has the same bound for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from stratum.llm.grouping import in_small_batches, salted_left_join, stored
from stratum.llm.hashing import BLOCK, FOLDED_CODES, mix, prefix_hash, span_hash, text_bytes
from stratum.session import read_source, work_folder

FREQUENT = 10
REPORTED = 2000
SHARDS = 2
SLOTS = 1 << 23
NEVER = 255
GATHERED = 1 << 20
COUNTS = "one long, two long, lang string, word string, n long, size byte"
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True


def piece_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of the texts in blocks; per word its start and end there, its row, its piece and its hash.

    A piece ends at punctuation, at a line's end or with the text.  Blocks end between words.
    """
    # a line break after each text keeps texts apart
    line_end, nothing = (pa.scalar(text, pa.large_string()) for text in ("\n", ""))
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, line_end))
    at, pieces = 0, 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while not _SEPARATORS[data[end - 1]]:
            ahead = np.flatnonzero(_SEPARATORS[data[end:end + BLOCK]])
            end = end + int(ahead[0]) + 1 if len(ahead) else end + BLOCK
        part = data[at:end]
        edge = np.diff(np.r_[True, _SEPARATORS[part]].astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        broken = np.cumsum(_BREAKS[part])
        yield (part, starts, ends, np.searchsorted(offsets, starts + at, "right") - 1, broken[starts] + pieces,
               span_hash(prefix_hash(part, FOLDED_CODES), starts, ends))
        pieces += int(broken[-1])
        at = end


@cache
def _number_of(text: str) -> int:
    """A 64-bit number for a short text that is the same in every process."""
    value = 0xCBF29CE484222325
    for byte in text.encode():
        value = (value ^ byte) * 0x100000001B3 % (1 << 64)
    return value


def _joined(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return mix(one * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) ^ mix(two + np.uint64(0x632BE59BD9B4E019))


def _start_of(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[(keys & np.uint64(len(table) - 1)).astype(np.int64)].astype(int)


def _rows(size: int, one: np.ndarray, two: np.ndarray, lang: pa.Array, word: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lang, word, pa.array(n),
         pa.array(np.full(len(n), size, np.int8))], ["one", "two", "lang", "word", "n", "size"])


def _tallied(size: int, one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
    _, first, n = np.unique(_joined(one, two), return_index=True, return_counts=True)
    nothing = pa.nulls(len(first), pa.string())
    return _rows(size, one[first], two[first], nothing, nothing, n)


def _words(part, starts, ends, row, key, langs) -> pa.RecordBatch:
    """Distinct words of a block with their text, lower-cased (A-Z), and language."""
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    text = [part[low:high].tobytes().lower().decode() for low, high in zip(starts[first].tolist(), ends[first].tolist())]
    return _rows(1, key[first], np.zeros(len(first), np.uint64), langs.take(pa.array(row[first])),
                 pa.array(text, pa.string()), n)


def _scan(step: int, shards: int, frequent):
    """Count what is due in this step's shard: each phrase for ``shards`` steps from its start."""

    def due(start: np.ndarray) -> np.ndarray:
        return (start <= step) & (step < start + shards)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_start, pair_start = frequent.value
        waiting: dict[int, list] = {2: [], 3: []}
        for batch in batches:
            langs = batch.column("lang")
            seeds = mix(np.array([_number_of(lang) for lang in langs.to_pylist()], np.uint64))
            before = tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64))
            for part, starts, ends, row, piece, word in piece_words(batch.column("text")):
                word = mix(word ^ seeds[row])
                if step < shards:
                    yield _words(part, starts, ends, row, word, langs)
                # the last two words of a block go on into the next one
                piece, word = (np.concatenate(both) for both in zip(before, (piece, word)))
                fresh = len(before[0])
                before = piece[-2:], word[-2:]
                if step == 0 or len(word) < 2:
                    continue
                pair = _joined(word[:-1], word[1:])
                start = _start_of(word, word_start)
                together = piece[:-1] == piece[1:]
                wanted = together & due(np.maximum(start[:-1], start[1:]))
                wanted[:max(0, fresh - 1)] = False
                waiting[2].append((word[:-1][wanted], word[1:][wanted]))
                if len(pair) > 1:
                    start = _start_of(pair, pair_start)
                    wanted = together[:-1] & together[1:] & due(np.maximum(start[:-1], start[1:]))
                    waiting[3].append((pair[:-1][wanted], pair[1:][wanted]))
                for size, parts in waiting.items():
                    if sum(len(one) for one, _ in parts) >= GATHERED:
                        yield _tallied(size, *map(np.concatenate, zip(*parts)))
                        parts.clear()
        for size, parts in waiting.items():
            if parts:
                yield _tallied(size, *map(np.concatenate, zip(*parts)))

    return scan


def _note_starts(table: np.ndarray, keys: DataFrame, step: int) -> np.ndarray:
    """Set the start of all slots in which a key lies and none lay before."""
    slot = F.col("key").bitwiseAND(len(table) - 1)
    bits = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    mask = np.zeros(len(table) // 64, np.int64)
    mask[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    used = np.unpackbits(mask.view(np.uint8), bitorder="little").astype(bool)
    return np.where(used & (table == NEVER), np.uint8(step), table)


@F.arrow_udf(LongType())
def pair_key(one: pa.Array, two: pa.Array) -> pa.Array:
    """The key under which triples know a pair of words."""
    return pa.array(_joined(*(x.to_numpy().view(np.uint64) for x in (one, two))).view(np.int64))


def _may_be_frequent(seen: DataFrame, frequent: int, shards: int) -> DataFrame:
    """Counts of the scans without most phrases that are too rare.

    A frequent phrase has a fair share of the threshold in one scan at least.
    """
    fair = seen.where(F.col("n") * shards >= frequent).select(pair_key("one", "two").alias("key"))
    known = seen.sparkSession.sparkContext.broadcast(_note_starts(np.full(SLOTS, NEVER, np.uint8), fair, 0))

    @F.arrow_udf("boolean")
    def fair_somewhere(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(_start_of(_joined(*(x.to_numpy().view(np.uint64) for x in (one, two))), known.value) == 0)

    return seen.where(fair_somewhere("one", "two"))


def phrase_counts(docs: DataFrame, frequent: int = FREQUENT, shards: int = SHARDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all words, and of the pairs and triples that occur ``frequent`` times or more.

    Words have lang, word, key and n; pairs key, n and the keys of their
    words, one and two; triples n and the keys of their first and last pair,
    one and two.  Keys are 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "phrase-shards")
    (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text",
                 F.pmod(F.xxhash64("text", "doc_id"), F.lit(shards)).cast("int").alias("shard"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(folder))
    dealt = spark.read.schema("lang string, text string, shard int").parquet(folder)
    starts = [np.full(SLOTS, NEVER, np.uint8), np.full(SLOTS, NEVER, np.uint8)]
    scanned, totals = [], []
    for step in range(3 * shards):
        known = spark.sparkContext.broadcast(starts)
        found = in_small_batches(dealt.where(F.col("shard") == step % shards).select("lang", "text")).mapInArrow(
            _scan(step, shards, known), COUNTS)
        scanned.append(work_folder(spark, "phrase-counts"))
        (found.groupBy("size", "one", "two", "lang", "word").agg(F.sum("n").alias("n"))
         .write.partitionBy("size").option("compression", "zstd").parquet(scanned[-1]))
        known.destroy()
        for size in range(len(totals) + 1, 4 if step + 1 == 3 * shards else 3):
            seen = reduce(DataFrame.unionByName, (spark.read.schema(COUNTS).parquet(path) for path in scanned))
            seen, complete = seen.where(F.col("size") == size), step + 1 == size * shards
            if not complete:
                # frequent so far, judged by the scans that hold a fair share of the threshold
                seen = seen.where(F.col("n") * shards >= frequent)
            elif size > 1:
                seen = _may_be_frequent(seen, frequent, shards)
            total = seen.groupBy("one", "two", "lang", "word").agg(F.sum("n").alias("n"))
            if size > 1 or not complete:
                total = total.where(F.col("n") >= frequent)
            total = total.withColumn("key", pair_key("one", "two") if size == 2 else F.col("one"))
            if complete:
                total = stored(total, "phrase-totals")
                totals.append(total)
            if size < 3:
                starts[size - 1] = _note_starts(starts[size - 1], total.where(F.col("n") >= frequent), step + 1)
    words, pairs, triples = totals
    return (words.select("lang", "word", "key", "n"), pairs.select("key", "one", "two", "n"),
            triples.select("one", "two", "n"))


def _score(left: str, right: str) -> Column:
    """floor(1000000 a a / (l r)), in decimals that hold counts of up to 13 digits exactly."""
    a, one, two = (f"cast({name} as decimal(13,0))" for name in ("a", left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div ({one} * {two})")


def candidate_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs and triples with the counts of their two parts, cut where these explain them best.

    Leaves out pairs of which at least half the occurrences lie in one frequent triple.
    """
    first = words.select("lang", F.col("word").alias("first"), F.col("key").alias("one"), F.col("n").alias("n_first"))
    second = words.select(F.col("word").alias("second"), F.col("key").alias("two"), F.col("n").alias("n_second"))
    pairs = pairs.withColumnRenamed("n", "a")
    pairs = salted_left_join(salted_left_join(pairs, first, "one", "key"), second, "two", "key")
    triples = triples.withColumnRenamed("n", "a")

    inside = (triples.select(F.col("one").alias("key"), "a").unionByName(triples.select(F.col("two").alias("key"), "a"))
              .groupBy("key").agg(F.max("a").alias("longer")))
    two_words = (pairs.join(inside, "key", "left").where("longer is null or 100 * longer < 50 * a")
                 .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a",
                         F.col("n_first").alias("l"), F.col("n_second").alias("r"))
                 .withColumn("score", _score("l", "r")))

    head = pairs.select(F.col("key").alias("one"), "lang", F.concat_ws(" ", "first", "second").alias("head"),
                        "n_first", F.col("a").alias("n_head"))
    tail = pairs.select(F.col("key").alias("two"), F.col("second").alias("last"), F.col("n_second").alias("n_last"),
                        F.col("a").alias("n_tail"))
    cut = [F.struct(_score(left, right).alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"),
                    F.col(right).alias("r"))
           for place, left, right in ((1, "n_first", "n_tail"), (2, "n_head", "n_last"))]
    three_words = (salted_left_join(salted_left_join(triples, head, "one", "two"), tail, "two", "one")
                   .withColumn("cut", F.least(*cut))
                   .select("lang", F.concat_ws(" ", "head", "last").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    return two_words.unionByName(three_words)


def _best(table: pa.Table, most: int) -> pa.Table:
    table = table.sort_by([("lang", "ascending"), ("score", "descending"), ("a", "descending"), ("phrase", "ascending")])
    lang = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    start = np.flatnonzero(np.r_[True, lang[1:] != lang[:-1]]) if len(lang) else lang
    rank = np.arange(len(lang)) - np.repeat(start, np.diff(np.r_[start, len(lang)]))
    return table.filter(pa.array(rank < most))


def highest_scoring(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, ranked; each task passes on no more than that."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            best = _best(table if best is None else pa.concat_tables([best, table]), most)
        if best is not None:
            yield from best.to_batches()

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.mapInArrow(leading, phrases.schema)
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most))


def collocations(docs: DataFrame, frequent: int = FREQUENT, most: int = REPORTED, shards: int = SHARDS) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts into which the
    lowest-scoring cut divides it; ``n`` counts all words of the language.
    Case of A-Z is ignored and phrases never cross punctuation or line ends.

    A null language counts as ``und``.  Null and empty texts hold no words.
    Repeated rows count each time.  Phrases that tie in score and count are
    ranked by their text.  An empty table gives an empty result.  Columns
    other than doc_id, text and lang are ignored.
    """
    words, pairs, triples = phrase_counts(docs, frequent, shards)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = highest_scoring(candidate_phrases(words.where(F.col("n") >= frequent), pairs, triples), most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases in each language of the documents."""
    return collocations(read_source(spark, folder, "documents"))
