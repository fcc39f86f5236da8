import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import hashing
from stratum.llm.decontamination import benchmark_leaks, template_windows
from stratum.llm.fingerprints import fingerprint_edits
from stratum.llm.licenses import license_notices
from stratum.llm.packing import VOCABULARY, fullest, pack_documents, plan_sequences
from stratum.llm.pages import BlockLabeller, extract_main_text, label_pages, page_blocks
from stratum.session import read_source

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_fullest_combination_equals_trying_all():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(1, 40) for _ in range(8)]
        counts = {length: lengths.count(length) for length in lengths}
        keys = sorted(counts, reverse=True)
        chosen = fullest(counts, keys, 60)
        sums = {keys[0]}
        rest = lengths.copy()
        rest.remove(keys[0])
        for length in rest:
            sums |= {s + length for s in sums if s + length <= 60}
        assert sum(chosen) == max(sums)
        assert all(chosen.count(length) <= counts[length] for length in chosen)


def test_plan_places_every_piece_once():
    counts = {4096: 3, 4000: 10, 96: 7, 50: 1000, 1: 5}
    used = {}
    for chosen, times in plan_sequences(counts):
        assert sum(chosen) <= 4096
        for length in chosen:
            used[length] = used.get(length, 0) + times
    assert used == counts


def test_packed_ids_and_places(spark):
    from tokenizers import Tokenizer

    texts = ["Hello, world! It's 2024.", None, "", "Ça va? naïve ĐÀ́ <|endoftext|> x<|endoftext|>y", "one\x1ctwo three\u2003four", "word " * 9000, "Hello, world! It's 2024."]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    want = set()
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        want |= {(i, at // 4096, at, len(ids[at:at + 4096]), zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()))
                 for at in range(0, len(ids), 4096)}
    assert {tuple(row)[:5] for row in rows} == want and len(rows) == len(want)
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert len(ends) == 3 and max(ends.values()) <= 4096


@pytest.mark.parametrize("ids", [[5, 9, 2, 40], [3], [7, 7, 1]])
def test_fingerprints_of_neighbours(spark, ids):
    texts = ["the quick brown fox jumps over the lazy dog and runs away " * 5, "", "élan vital " * 9, "abc"][:len(ids)]
    got = {(row.doc_id, row.n_chars, row.edited_sha256) for row in
           fingerprint_edits(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    order = sorted(zip(ids, texts), key=lambda row: (-row[0], row[1]))
    want = set()
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        tail = len(text) // 3
        want.add((i, len(text), hashlib.sha256((text[:len(text) - tail] + after[:tail]).encode()).hexdigest()))
    assert got == want


def test_leaks_with_other_names_and_numbers(spark):
    # made-up questions; the second document only fills the slots anew
    item = "Alice has 3 apples and she gives Bob 2 apples in 5 minutes so how many apples does Alice have left"
    other = item.replace("Alice", "Carol").replace("Bob", "Dave").replace("3", "7").replace("minutes", "hours")
    docs = spark.createDataFrame([(1, f"intro. {item}", 0), (2, f"{other} end", 0), (3, "has apples and gives apples", 0),
                                  (4, None, 0), (5, "", 0)], "doc_id long, text string, window int")
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    assert {(row.doc_id, row.item_id, row.changed) for row in benchmark_leaks(docs, items).collect()} \
        == {(1, 10, False), (2, 10, True)}


def test_leak_beside_versions_with_other_values(spark):
    # made-up worksheets: one question several times, each time with other names and numbers
    item = "today Alice has 3 apples and she gives Bob 2 apples so how many apples does Alice have left over now"
    fills = [("Alice", "3", "Bob", "2"), ("Carol", "7", "Dave", "9"), ("Erin", "5", "Frank", "4"), ("Grace", "8", "Heidi", "6")]
    versions = [item.replace("Alice", a).replace("3", n).replace("Bob", b).replace("2", m) for a, n, b, m in fills]
    sheets = [". ".join(versions[k:] + versions[:k]) for k in range(4)] + [". ".join(versions[1:])]
    docs = spark.createDataFrame(list(enumerate(sheets)), "doc_id long, text string")
    leaks = benchmark_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()
    assert {(row.doc_id, row.coverage, row.changed) for row in leaks} == {(k, 1.0, k == 4) for k in range(5)}


def test_leak_with_other_names_at_sentence_starts(spark):
    # made-up questions that differ in names only
    item = "Tom has 5 apples. Anna has 3 more apples than he has. Peter eats 2 of them. How many apples are left?"
    other = item.replace("Tom", "Ravi").replace("Anna", "Mei").replace("Peter", "Olga")
    docs = spark.createDataFrame([(1, other), (2, item), (3, f"Yesterday {other}")], "doc_id long, text string")
    leaks = benchmark_leaks(docs, spark.createDataFrame([(10, item)], "item_id long, text string")).collect()
    assert {(row.doc_id, row.coverage, row.changed) for row in leaks} == {(1, 1.0, True), (2, 1.0, False), (3, 1.0, True)}


def test_windows_across_the_pieces_of_a_long_text(monkeypatch):
    item = "when Alice has 3 apples and gives Bob 2 apples then how many apples are left"

    def windows(text):
        return {(int(place), int(window), *slots) for _, places, hashes, values in template_windows(pa.array([text]))
                for place, window, slots in zip(places, hashes, values.tolist())}

    whole = windows(item)
    monkeypatch.setattr(hashing, "BLOCK", 100)
    for lead in range(60):
        found = windows("x " * lead + item + " x" * 100)
        assert {(place + lead, *rest) for place, *rest in whole} <= found


def test_license_notices(spark):
    filler = "nothing to see here in this long text about boats and the sea " * 4
    docs = spark.createDataFrame([
        (1, f"{filler} Licensed under the Apache License, Version 2.0. {filler}"),
        (2, f"{filler}\nLicensed under CC BY-NC 4.0."), (3, filler), (4, None), (5, ""),
        (6, "This work is licensed under the GNU General Public License, version 3."),
        (7, "This work is licensed under the GNU General Public License, version 1."),
        (8, f"{filler} licensed under the Apache License, version 2 {filler * 100}"),
        (9, "Subject to the terms of the Mozilla Public License, v. 1.1"),
        (9, "Subject to the terms of the Mozilla Public License, v. 2.0")], "doc_id long, text string")
    docs = docs.withColumn("license", F.lit("own")).withColumn("band", F.lit(1))
    assert {(row.doc_id, row.license) for row in license_notices(docs).collect()} \
        == {(1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (8, "Apache-2.0"), (9, "MPL-2.0")}
    assert license_notices(docs.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><li>Home<li>News</nav>'
            '<article><h1>Big &amp; bold</h1><p>First\n <b>part</b>.<p>Second part.</article>'
            '<div class="comments"><p>I agree with this text.</p></div><footer>&copy; me</footer></body')
    pages = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, "w", "")], "page_id long, url string, html string")
    got = {row.page_id: (row.text, row.n_chars) for row in extract_main_text(pages).collect()}
    text = "Big & bold\nFirst part.\nSecond part."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert page_blocks("<p>cut &am")[0][1] == "cut &am"
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, texts", [
    ('<p title="a > b">x</p>', ["x"]), ("<p title = 'a > b' class=c>x</p>y", ["x", "y"]),
    ("<p title=it's>x</p><p>it's</p>", ["x", "it's"]), ('<p title="never closed>x</p>', ["x"]),
    ('<script data-x="</script>">1 > 0</script>x', ["x"]), ("<br a=b>x<p", ["x"]), ("1 < 2 > 0", ["1 < 2 > 0"])])
def test_quotes_in_tags(page, texts):
    assert [text for _, text in page_blocks(page)] == texts


def test_long_pages_are_labelled_by_themselves():
    sizes = []

    class Every(BlockLabeller):
        def label(self, x, mask):
            sizes.append(x.shape[:2])
            return mask[:, :, 0]

    pages = ["<p>a</p>" * n for n in [3] * 300 + [40_000, 200, 0]]
    assert [len(text.split()) for text in label_pages(Every(), pages)] == [3] * 300 + [40_000, 200, 0]
    assert sorted(sizes)[-1] == (40_000, 1) and all(blocks * width <= 32_768 or width == 1 for blocks, width in sizes)


def test_pipeline_keeps_the_table_shape(spark, odd):
    docs = read_source(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
