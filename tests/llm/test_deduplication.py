import hashlib
import random

import numpy as np
import pyarrow as pa
from stratum.llm.grouping import connected_components
from stratum.llm.hashing import shingle_sets, word_hashes
from stratum.llm.near_duplicates import estimated_similarity, near_duplicate_groups, similar_sets, sketch

SCHEMA = "doc_id long, text string, content string, component_id long"


def made_up_texts():
    """Invented word salad with exact copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéfgh", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(25)]
    for k in range(20):
        copy = texts[k % 5].split(" ")
        for _ in range(k // 5):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=20))
    texts += [f"{texts[7][:40]} {passage} {texts[8][:60]}", f"x {passage}\n{texts[9][:30]}", "spam " * 60,
              "eggs " + "spam " * 40, "", None, " \n ", "one", "One", "two words", texts[3]]
    return texts


def rows_of(texts):
    # the last columns only share their names with columns that the operators make
    return [(i * 3, text, "other", 7) for i, text in enumerate(texts)]


def test_words_are_cut_at_white_space_in_any_block_size(monkeypatch):
    texts = made_up_texts() + ["longword" * 50 + " end"]
    monkeypatch.setattr("stratum.llm.hashing.BLOCK", 64)
    cut, offsets = word_hashes(pa.array(texts))
    monkeypatch.undo()
    whole, same = word_hashes(pa.array(texts))
    assert (cut == whole).all() and (offsets == same).all()
    assert np.diff(offsets).tolist() == [len((text or "").split()) for text in texts]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    sets = [np.unique(base[:800]), np.unique(base[200:]), np.unique(rng.integers(0, 1 << 63, 900, dtype=np.uint64))]
    near = estimated_similarity(sketch(sets), np.array([len(s) for s in sets]))
    assert abs(near[0, 1] - 0.6) < 0.15 and near[0, 2] < 0.05 and near[0, 0] == 1


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    got = {row.doc_id: row for row in near_duplicate_groups(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    sets = [set((" ".join(w[i:i + 5])) for i in range(max(1, len(w) - 4))) if w else set()
            for w in ((text or "").lower().split() for text in texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    label[i] = label[j] = min(label[i], label[j])
    assert {i: row.component_id for i, row in got.items()} == {3 * i: 3 * x for i, x in enumerate(label)}
    assert all(row.kept == (i == row.component_id) for i, row in got.items())
    assert [got[3 * i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_exact_similarity_at_the_bound():
    sets = [np.arange(1, 8, dtype=np.uint64), np.arange(2, 9, dtype=np.uint64), np.arange(1, 7, dtype=np.uint64)]
    assert similar_sets(sets).tolist() == [[True, True, True], [True, True, False], [True, False, True]]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {row.id: row.component for row in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
