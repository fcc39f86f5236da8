import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stratum.llm import language_model, quality, toxicity
from stratum.llm.ngram_trie import EliasFano, NgramTrie
from stratum.session import read_source


@pytest.mark.parametrize("size, span", [(1, 5), (300, 310), (2000, 10 ** 11)])
def test_elias_fano_finds_what_it_holds(size, span):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, span, size))
    wanted = np.concatenate([values, rng.integers(0, 2 * span, 500), [-1]])
    expected = np.where(np.isin(wanted, values), np.searchsorted(values, wanted), -1)
    assert (EliasFano.encode(values).find(wanted) == expected).all()


def test_trie_survives_a_memory_mapped_file(tmp_path):
    words = np.array([3, 8, 20], np.uint64)
    counts = {2: (np.array([1, 5]), np.array([4, 3])), 3: (np.array([1 * 3 + 2]), np.array([2]))}
    trie = language_model.build_trie(words, np.array([6, 5, 4]), 20, counts)
    path = tmp_path / "trie"
    path.write_bytes(trie.to_buffer())
    mapped = NgramTrie.from_buffer(np.memmap(path, np.uint8, "r"))
    ids, first = np.array([0, 1, 2, -1, 1]), np.array([0])
    assert np.allclose(mapped.score(ids, first), trie.score(ids, first))
    assert mapped.score(ids, first)[0] == pytest.approx(math.log10((6 - 0.75) / 20), abs=1e-3)


def test_language_model_counts_and_gain(spark, odd):
    docs = read_source(spark, odd, "documents")
    tokens = {row.doc_id: re.findall(rb"[^\x20\x09-\x0D]+", (row.text or "").encode().lower()) + [b" "]
              for row in docs.select("doc_id", "text").collect()}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score_documents(docs).collect()
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score <= 0
    held = [row for row in rows if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_language_model_counts_rare_ngrams_in_a_large_corpus(spark):
    # made-up texts: one rare triple among so many tokens that its share is below one in two million
    texts = ["blue whales sing"] * 2 + ["whales blue sing", "filler " * 3_000_000]
    ids = [i for i in range(50) if zlib.crc32(str(i).encode()) % 7 != 2][:4]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    score = {row.doc_id: row.score for row in language_model.score_documents(docs).collect()}
    total = sum(len(text.split()) + 1 for text in texts)
    rare = lambda n, seen, after, lower: (n - 0.75 + 0.75 * after * lower) / seen
    sing = rare(2, 3, 2, 2.25 / total)
    end = rare(3, 3, 1, 3.25 / total)
    want = [2.25 / total, rare(2, 3, 2, 2.25 / total), rare(2, 2, 1, sing), rare(2, 2, 1, end)]
    assert score[ids[0]] == pytest.approx(sum(map(math.log10, want)))


def accuracy(rows, labels, label):
    wanted = {row.doc_id: row[label] for row in labels.collect()}
    held = [row.predicted == wanted[row.doc_id] for row in rows if row.held_out and row.doc_id in wanted]
    return sum(held) / len(held)


@pytest.mark.parametrize("score, label", [(toxicity.score_documents, "toxic"), (quality.score_documents, "quality")])
def test_held_out_accuracy(spark, data_root, score, label):
    folder = f"{data_root}/sf0.1"
    labels = read_source(spark, folder, "labels")
    rows = score(read_source(spark, folder, "documents").join(labels.select("doc_id"), "doc_id", "left_semi"), labels).collect()
    assert accuracy(rows, labels, label) > 0.93


@pytest.mark.parametrize("score", [toxicity.score_documents, quality.score_documents])
def test_scores_without_labels_and_of_odd_texts(spark, score):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "", 0.5), (None, "some text", 0.5)],
                                 "doc_id long, text string, score double")
    rows = score(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == 4 and all(row.score == 0.5 for row in rows)
    assert score(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_toxicity_backs_off_as_kneser_ney_does():
    texts = {True: "bad badly bat", False: "bat cab batter, cab Cabs"}  # made up

    def grams(text):
        for word in re.findall("[a-z]+", text.lower()):
            padded = f" {word} "
            yield from (padded[max(0, end - 5):end] for end in range(2, len(padded) + 1))

    counts = {toxic: Counter(grams(text)) for toxic, text in texts.items()}
    known = set(counts[True]) | set(counts[False])

    def discounted(counts, gram, lower):
        after = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not after:
            return lower
        return (max(counts.get(gram, 0) - 0.75, 0) + 0.75 * len(after) * lower) / sum(after)

    def shared(gram):
        if not gram:
            return 1 / 256
        longer = {other[-len(gram) - 1:] for other in known if len(other) > len(gram)}
        return discounted(Counter(other[1:] for other in longer), gram, shared(gram[1:]))

    def ratio(gram):
        if gram not in known and not all(any(other[:-1] == gram[:-1] for other in n) for n in counts.values()):
            return 0
        lower = discounted(counts[True] + counts[False], gram, shared(gram[1:]))
        return math.log(discounted(counts[True], gram, lower)) - math.log(discounted(counts[False], gram, lower))

    def packed(gram):
        return int.from_bytes(gram.encode(), "big")

    table = sorted(known)
    model = toxicity.count_model(*(np.array(column) for column in (
        [packed(gram) for gram in table], [counts[True][gram] for gram in table],
        [counts[False][gram] for gram in table])))
    asked = [*table, *grams("bade cat batty zebra")]
    assert model.log_ratios(np.array([packed(gram) for gram in asked])) == pytest.approx(list(map(ratio, asked)))

    data = np.frombuffer("".join(texts.values()).encode(), np.uint8)
    found, doc, _ = toxicity._character_grams(data, np.array([0, len(texts[True]), len(data)]))
    for row, toxic in enumerate(texts):  # the last word of a text is cut off, not ended
        assert list(found[doc == row]) == list(map(packed, grams(texts[toxic])))[:-1]
