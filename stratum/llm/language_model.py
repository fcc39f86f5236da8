"""Language-model scores of documents from the counts of all their words, pairs and triples.

Texts are gathered in chunks.  Each chunk sends its distinct n-grams to shards
dealt by hash, which count them over all training documents and send the
counts back, so no n-gram is left out for being rare and a frequent one weighs
no more than once a chunk.  Number and size of the messages follow the input;
no task holds more than a shard or a chunk.  Probabilities are smoothed by
absolute discounting, and what the discounts free at the lowest order is the
probability of an unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import freeing, in_small_batches, map_groups, stored
from stratum.llm.hashing import mix, word_hashes
from stratum.llm.labelled import fold
from stratum.llm.ngram_trie import EliasFano, NgramTrie
from stratum.session import read_source

FOLDS, HELD_OUT = 7, 2
DISCOUNT = 0.75
CHUNK_TOKENS = 500_000
SHARD_TOKENS = 2_000_000
WORD_BYTES = 7
TEXTS_AT_ONCE = 1000
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of each text followed by the end token, and the n + 1 offsets."""
    words, offsets = word_hashes(column)
    tokens = np.insert(words, offsets[1:], END)
    return tokens, offsets + np.arange(len(offsets))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _log10(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-16))


def build_trie(words: np.ndarray, counts: np.ndarray, total: int,
               ngrams: dict[int, tuple[np.ndarray, np.ndarray]]) -> NgramTrie:
    """Smooth and encode n-grams: sorted word hashes with counts, and per size sorted keys with counts."""
    size = max(len(words), 1)
    lower = (counts - DISCOUNT) / max(total, 1)
    scores, backoffs, levels = [NgramTrie.quantise(_log10(lower))], [], []
    pairs, pair_counts = ngrams[2]
    triples, triple_counts = ngrams[3]
    parent = np.searchsorted(pairs, triples // size)
    known = pairs[np.minimum(parent, max(len(pairs) - 1, 0))] == triples // size if len(pairs) else triples < 0
    triples, triple_counts, parent = triples[known], triple_counts[known], parent[known]
    suffix = triples % (size * size)
    at = np.minimum(np.searchsorted(pairs, suffix), max(len(pairs) - 1, 0))
    previous = lower
    for keys, count, context, seen in (
            (pairs, pair_counts, pairs // size, counts),
            (parent * size + triples % size, triple_counts, parent, pair_counts)):
        kept = (count - DISCOUNT) / np.maximum(seen[context], 1)
        free = np.clip(1 - np.bincount(context, kept, len(seen)), 1e-9, 1)
        if keys is pairs:
            below = previous[keys % size]
        else:
            by_word = pair_free[triples // size % size] * lower[triples % size]
            below = np.where(pairs[at] == suffix, previous[at], by_word) if len(pairs) else by_word
        previous = kept + free[context] * below
        pair_free = free if keys is pairs else None
        levels.append(EliasFano.encode(keys))
        scores.append(NgramTrie.quantise(_log10(previous)))
        backoffs.append(NgramTrie.quantise(_log10(free)))
    return NgramTrie(words, levels, scores, backoffs)


def _pack(values: np.ndarray, width: int = WORD_BYTES) -> bytes:
    return np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(parts: list[bytes], width: int = WORD_BYTES) -> np.ndarray:
    raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
    values = np.zeros((len(raw), 8), np.uint8)
    values[:, :width] = raw
    return values.view(np.int64).ravel()


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left.astype(np.uint64)) + right.astype(np.uint64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, about ``CHUNK_TOKENS`` tokens in a row."""
    task, made = TaskContext.get().partitionId() << 32, 0
    tokens, sizes, ids, held = [], [], [], []

    def flush() -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([task + made]), "ids": pa.array([ids], pa.list_(pa.int64())),
            "held": [_pack(np.array(held), 1)], "sizes": [_pack(np.concatenate(sizes), 4)],
            "words": [_pack(words)], "codes": [_pack(codes, 4)]})

    for batch in _slices(batches):
        token, offsets = _tokens(batch.column("text"))
        tokens.append(token.view(np.int64) & ((1 << 8 * WORD_BYTES) - 1))
        sizes.append(np.diff(offsets))
        ids += batch.column("doc_id").to_pylist()
        held += batch.column("held_out").to_pylist()
        if sum(map(len, tokens)) >= CHUNK_TOKENS:
            yield flush()
            made += 1
            tokens, sizes, ids, held = [], [], [], []
    if tokens:
        yield flush()


class _Ngrams:
    """The distinct words, pairs and triples of a chunk, in the order of the shards that count them."""

    def __init__(self, row: dict, shards: int):
        self.words, self.codes = _unpack([row["words"]]), _unpack([row["codes"]], 4)
        self.sizes, held = _unpack([row["sizes"]], 4), _unpack([row["held"]], 1)
        self.training = np.repeat(held == 0, self.sizes)
        place = np.arange(len(self.codes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        span = len(self.words)

        self.word_shard = (mix(self.words.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        self.word_order = np.argsort(self.word_shard, kind="stable")

        second = np.flatnonzero(place >= 1)
        pairs, found = np.unique(self.codes[second - 1] * span + self.codes[second], return_inverse=True)
        left, right = self.words[pairs // span], self.words[pairs % span]
        shard = (_pair_hash(left, right) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.left, self.right, self.pair_shard = left[order], right[order], shard[order]
        self.pair = np.full(len(self.codes), -1)
        self.pair[second] = rank[found]

        third = np.flatnonzero(place >= 2)
        triples, found = np.unique(self.pair[third - 1] * span + self.codes[third], return_inverse=True)
        self.parent, self.last = triples // span, self.words[triples % span]
        self.triple = np.full(len(self.codes), -1)
        self.triple[third] = found

    def counts(self, kind: np.ndarray, length: int) -> np.ndarray:
        """How often each n-gram occurs in the training texts."""
        return np.bincount(kind[self.training & (kind >= 0)], minlength=length)


def _messages(chunk: int, kind: int, shards: list[int], columns: dict[str, list[bytes]]) -> pa.RecordBatch:
    blank = [b""] * len(shards)
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([chunk] * len(shards), pa.int64()), "kind": pa.array([kind] * len(shards), pa.int32()),
        "shard": pa.array(shards, pa.int64()),
        **{name: pa.array(columns.get(name, blank), pa.binary()) for name in "abcdef"}})


MESSAGE = "chunk long, kind int, shard long, a binary, b binary, c binary, d binary, e binary, f binary"
WORDS, PAIRS, FOLLOWERS = range(3)


def _ask(shards: int, kind: int):
    """Send the distinct n-grams of each chunk, with their training counts, to the shards that count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
                own = _Ngrams(row, shards)
                edges = np.arange(shards + 1)
                if kind == WORDS:
                    order = own.word_order
                    cut = np.searchsorted(own.word_shard[order], edges).tolist()
                    split = lambda x, width: [_pack(x[i:j], width) for i, j in zip(cut, cut[1:])]
                    columns = {"a": split(own.words[order], WORD_BYTES),
                               "b": split(own.counts(own.codes, len(own.words))[order], 4)}
                else:
                    cut = np.searchsorted(own.pair_shard, edges)
                    below = np.searchsorted(own.parent, cut).tolist()
                    cut = cut.tolist()
                    split = lambda x, width, cut=cut: [_pack(x[i:j], width) for i, j in zip(cut, cut[1:])]
                    columns = {"a": split(own.left, WORD_BYTES), "b": split(own.right, WORD_BYTES),
                               "c": split(own.counts(own.pair, len(own.left)), 4),
                               "d": split(np.bincount(own.parent, minlength=len(own.left)), 4),
                               "e": split(own.last, WORD_BYTES, below),
                               "f": split(own.counts(own.triple, len(own.last)), 4, below)}
                yield _messages(row["chunk"], kind, list(range(shards)), columns)

    return run


def _answers(table: pa.Table, kind: int, values: dict[str, tuple[np.ndarray, list[int]]]) -> Iterator[pa.RecordBatch]:
    """Give every chunk the part of ``values`` that belongs to its n-grams."""
    at = dict.fromkeys(values, 0)
    for k, (chunk, shard) in enumerate(zip(table["chunk"].to_pylist(), table["shard"].to_pylist())):
        columns = {}
        for name, (value, lengths) in values.items():
            columns[name] = [_pack(value[at[name]:at[name] + lengths[k]], 5)]
            at[name] += lengths[k]
        if chunk >= 0:
            yield _messages(chunk, kind, [shard], columns)


def _count_pairs(shards: int):
    """Count the pairs and triples of one shard, and what follows each word and pair."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        a, b, c, d, e, f = (table[name].to_pylist() for name in "abcdef")
        left, below = _unpack(a), _unpack(d, 4)
        keys, first, pair = np.unique(_pair_hash(left, _unpack(b)), return_index=True, return_inverse=True)
        count = np.bincount(pair, _unpack(c, 4), len(keys)).astype(np.int64)
        parent = np.repeat(pair, below)
        triples, one, triple = np.unique(_pair_hash(keys[parent], _unpack(e)), return_index=True, return_inverse=True)
        often = np.bincount(triple, _unpack(f, 4), len(triples)).astype(np.int64)
        followers = np.bincount(parent[one], often > 0, len(keys)).astype(np.int64)
        pairs, last = [len(x) // WORD_BYTES for x in a], [len(x) // WORD_BYTES for x in e]
        yield from _answers(table, PAIRS, {"a": (count[pair], pairs), "b": (followers[pair], pairs),
                                           "c": (often[triple], last)})
        words, n = np.unique(left[first[count > 0]], return_counts=True)
        shard = (mix(words.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        for to in np.unique(shard).tolist():
            yield _messages(-1, FOLLOWERS, [to], {"a": [_pack(words[shard == to])], "c": [_pack(n[shard == to], 4)]})

    return run


def _count_shard_words(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Counts of one shard's words and of the distinct words after each; a row of totals goes to chunk -1."""
    a, b, c = (table[name].to_pylist() for name in "abc")
    asked = np.array(table["kind"].to_pylist()) == WORDS
    lengths = [len(x) // WORD_BYTES for x in a]
    words, word = np.unique(_unpack(a), return_inverse=True)
    from_chunk = np.repeat(asked, lengths)
    count = np.bincount(word[from_chunk], _unpack(b, 4), len(words)).astype(np.int64)
    followers = np.bincount(word[~from_chunk], _unpack(c, 4), len(words)).astype(np.int64)
    yield from _answers(table, WORDS, {"a": (count[word], lengths), "b": (followers[word], lengths)})
    yield _messages(-1, WORDS, [int((count > 0).sum())], {})


def _score_chunk(shards: int, total: int, distinct: int):
    """Interpolate the probability of every token from the counts that the shards sent back."""
    unknown = max(DISCOUNT * distinct / max(total, 1), 1 / (max(total, 1) + 1))

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by([("kind", "ascending"), ("shard", "ascending")])
        rows = table.to_pylist()
        own = _Ngrams(next(row for row in rows if row["words"] is not None), shards)
        ids = next(row["ids"] for row in rows if row["words"] is not None)
        get = lambda kind, name: _unpack([row[name] for row in rows if row["kind"] == kind and row["words"] is None], 5)
        count, followers = np.zeros((2, len(own.words)), np.int64)
        count[own.word_order], followers[own.word_order] = get(WORDS, "a"), get(WORDS, "b")
        pair_count, pair_followers, triple_count = get(PAIRS, "a"), get(PAIRS, "b"), get(PAIRS, "c")

        n = count[own.codes]
        chance = np.where(n > 0, (n - DISCOUNT) / max(total, 1), unknown)
        for place, often, context, seen, after in (
                (own.pair, pair_count, own.codes, count, followers),
                (own.triple, triple_count, own.pair, pair_count, pair_followers)):
            at = np.flatnonzero(place >= 0)
            before = context[at - 1]
            at, before = at[seen[before] > 0], before[seen[before] > 0]
            chance[at] = (np.maximum(often[place[at]] - DISCOUNT, 0) + DISCOUNT * after[before] * chance[at]) / seen[before]
        row = np.repeat(np.arange(len(ids)), own.sizes)
        sums = lambda x: np.bincount(row, x, len(ids))
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "held_out": own.training[np.cumsum(own.sizes) - 1] == 0,
            "n_tokens": own.sizes, "n_known": sums(n > 0).astype(np.int64), "train_tokens": np.full(len(ids), total),
            "base_score": sums(np.log10((n + 1) / (total + distinct + 1))), "score": sums(np.log10(chance))})

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document with a model of the training documents.

    Training documents are those whose crc32(doc_id) modulo 7 is not 2.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (one
    added to every word count) and score, both log10 probabilities of all
    words and the end.  Null and empty texts have the end token alone.
    """
    held = F.coalesce(fold(F.col("doc_id"), FOLDS), F.lit(0)) == HELD_OUT
    chunks = stored(in_small_batches(docs).select("doc_id", "text", held.alias("held_out")).mapInArrow(
        freeing(_chunks), "chunk long, ids array<long>, held binary, sizes binary, words binary, codes binary"), "chunks")
    tokens = chunks.agg(F.coalesce(F.sum(F.length("codes")), F.lit(0))).first()[0] // 4
    shards = max(12, tokens // SHARD_TOKENS)

    pairs = stored(map_groups(chunks.mapInArrow(freeing(_ask(shards, PAIRS)), MESSAGE), ["shard"], _count_pairs(shards), MESSAGE), "pairs")
    asked = chunks.mapInArrow(freeing(_ask(shards, WORDS)), MESSAGE).unionByName(pairs.where(F.col("kind") == FOLLOWERS))
    words = stored(map_groups(asked, ["shard"], _count_shard_words, MESSAGE), "words")
    distinct = words.where("chunk < 0").agg(F.coalesce(F.sum("shard"), F.lit(0))).first()[0]
    trained = chunks.mapInArrow(_training_tokens, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    answers = pairs.unionByName(words).where("chunk >= 0").select("chunk", "kind", "shard", "a", "b", "c")
    return map_groups(chunks.unionByName(answers, allowMissingColumns=True), ["chunk"],
                      _score_chunk(shards, trained, distinct),
                      "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                      "base_score double, score double")


def _training_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, held = _unpack(batch.column("sizes").to_pylist(), 4), _unpack(batch.column("held").to_pylist(), 1)
        yield pa.RecordBatch.from_pydict({"n": [int(sizes[held == 0].sum())]})


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_source(spark, folder, "documents"))
