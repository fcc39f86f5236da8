import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stratum.llm import collocations as phrases
from stratum.llm.periodic_runs import _text_runs, periodic_runs, run_digests
from stratum.llm.personal_data import find_personal_data, may_hide, personal_data, span_report

# the last columns only share their names with columns that the operators make
SCHEMA = "doc_id long, text string, lang string, n long, spans string, runs string"


def frame(spark, texts, langs=("en",)):
    return spark.createDataFrame([(i, text, langs[i % len(langs)], 1, "x", "y") for i, text in enumerate(texts)], SCHEMA)


# ---------------------------------------------------------------------------
# Periodic runs
# ---------------------------------------------------------------------------

def runs_by_comparison(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                if place - start >= period and place + period - start >= shortest:
                    found.setdefault((start, place + period), period)
                start = place + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_comparison_of_all_periods():
    rng = random.Random(4)
    for shortest in (2, 12) * 60:
        texts = []
        for _ in range(rng.randint(0, 6)):
            length, letters = rng.choice([0, 1, 7, 30, 90]), "abcdef"[:rng.randint(1, 6)]
            words = rng.choices(letters, k=length)
            if length > 3 and rng.random() < 0.5:
                period = rng.randint(1, length // 2)
                words = [words[i % period] for i in range(length)]
            texts.append(" ".join(words))
        counts, runs, collapsed = _text_runs(pa.array(texts, pa.string()), shortest)
        for text, count, got, left in zip(texts, *(x.to_pylist() for x in (counts, runs, collapsed))):
            words = text.split()
            expected = runs_by_comparison(words, shortest)
            assert count == len(words) and [tuple(run.values()) for run in got] == expected
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert left == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "once", "no no " * 8, "no no " * 8, "Is is " * 6, "a b c d e " * 30_000, "é\x1cé " * 12]
    rows = {row.doc_id: row for row in periodic_runs(frame(spark, texts)).collect()}
    assert [len(rows[i].runs) for i in range(len(texts))] == [0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert rows[7].runs[0].asDict() == {"start": 0, "length": 150_000, "period": 5}
    assert [rows[i].collapsed for i in (0, 1, 2, 3, 4, 6, 8)] == ["", "", "", "once", "no", "Is is", "é\x1cé"]
    assert periodic_runs(frame(spark, [])).count() == 0


def test_longest_run_is_reported_first_by_length_then_place(spark):
    text = " ".join(["a b"] * 6 + ["x"] + ["c d"] * 6 + ["y"] + ["e"] * 13)
    row = run_digests(frame(spark, [text, "none"])).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 26, 13, 1, 13_000)
    assert (row[1].n_runs, row[1].start, row[1].period, row[1].exponent_milli) == (0, None, None, None)


# ---------------------------------------------------------------------------
# Phrases
# ---------------------------------------------------------------------------

def phrases_by_counting(rows, frequent, most):
    lower = {code: code + 32 for code in range(65, 91)}
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(zip(*(words[k:] for k in range(size))))
    result = []
    for lang, count in counts.items():
        often = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= frequent}
        covered = {part for phrase, a in often.items() if len(phrase) == 3
                   for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * often[part]}
        found = []
        for phrase, a in often.items():
            if phrase not in covered:
                score, cut = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), a, count[phrase[:cut]], count[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), a, left, right, totals[lang], -score)
                   for rank, (score, _, phrase, a, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shards):
    monkeypatch.setattr(phrases, "SLOTS", 64)
    rng = random.Random(shards)
    words = ["The", "the", "of", "new", "york", "ünder", "a", "b", "c", "d."]
    texts = [rng.choice(["", None, "x" * 200, "of the new york"]) if i % 9 == 0 else
             " ".join(rng.choices(words, k=40)) + rng.choice(["", "\n", "\t! "]) for i in range(60)]
    langs = ("en", "fr", None)
    got = phrases.collocations(frame(spark, texts, langs), frequent=6, most=25, shards=shards).collect()
    expected = phrases_by_counting([(text, langs[i % 3]) for i, text in enumerate(texts)], 6, 25)
    assert sorted(map(tuple, got)) == expected and len(expected) > 50


def test_words_are_the_same_in_any_block_size(monkeypatch):
    texts = pa.array(["Ab cd, ef", None, "", "x" * 200 + " y\tz\n", " one"])

    def words():
        found = [[x.tolist() for x in block[3:]] for block in phrases.piece_words(texts)]
        return [sum(column, []) for column in zip(*found)]

    whole = words()
    monkeypatch.setattr(phrases, "BLOCK", 7)
    assert words() == whole and whole[0] == [0, 0, 0, 3, 3, 3, 4]
    assert [a == b for a, b in zip(whole[1], whole[1][1:])] == [True, False, False, True, True, False]


def test_texts_and_counts_are_compressed_well_between_scans(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "work_folder", lambda spark, name: str(tmp_path / f"{name}-{len(list(tmp_path.iterdir()))}"))
    docs = spark.createDataFrame([(1, "red wine and red wine", "en")], "doc_id long, text string, lang string")
    phrases.phrase_counts(docs, frequent=2)
    files = [path.name for path in tmp_path.rglob("*.parquet") if path.is_file()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_no_phrases_without_texts(spark):
    assert phrases.collocations(frame(spark, [])).count() == 0
    assert phrases.collocations(frame(spark, [None, ""])).count() == 0


# ---------------------------------------------------------------------------
# Personal data.  All identifiers below are made up for the test.
# ---------------------------------------------------------------------------

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_pattern(text):
    def accepted(kind, found):
        digits = [int(c) for c in re.findall("[0-9]", found)]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and check % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return {kind: [m.span() for m in re.finditer(pattern, text) if accepted(kind, m.group())]
            for kind, pattern in PATTERNS.items()}


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(6)
    parts = ["a", "b1", "@", ".", "_", "-", "%", "+", " ", "1", "0", "25", "255", "4", "(", ")", "é", "@a.b", "1.2.3.4",
             "4111111111111111", "+1 555"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert find_personal_data(text)[0] == spans_by_pattern(text)


@pytest.mark.parametrize("before, hidden, kind", [
    ("write to ", "jane.doe [at] mail dot example dot com", "email"),
    ("", "jane at example dot com", "email"),
    ("by ", "jane.23 at mail3.example.com", "email"),
    ("Ihre ", "jаne@exаmple.com", "email"),
    ("", "ｊａｎｅ＠example．com", "email"),
    ("", "jane&#64;mail&#46;example.com", "email"),
    ("", "jane@exam​ple.com", "email"),
    ("host ", "one nine two dot one six eight dot one dot 7", "ip"),
    ("", "192 [dot] 168 [dot] 1 [dot] 1", "ip"),
    ("card ", "four one one one 1111 1111 one one one one", "card"),
    ("card ", "4lll-1111-1111-1111", "card"),
    ("", "+1 five five five 0 one two three four five six", "phone"),
    ("", "plus 1 (O17) 555-77I3", "phone"),
])
def test_disguised_identifiers_point_back_to_their_source(before, hidden, kind):
    text = f"{before}{hidden}, thanks"
    plain, extra = find_personal_data(text)
    assert not any(plain.values()) and may_hide(pa.array([text]))[0].as_py()
    assert {k: v for k, v in extra.items() if v} == {kind: [(len(before), len(before) + len(hidden))]}


@pytest.mark.parametrize("text", [
    "Look at example.com for more.", "We met at noon. Then one or two left at five.", "He is at point blank range.",
    "Version 2.0 at last", "one two three", "On page 4, 1 of 2.", "Она живёт в Москве", "5 dot 6", "at @ home. Then"])
def test_ordinary_text_is_left_alone(text):
    plain, extra = find_personal_data(text)
    assert not any(plain.values()) and not any(extra.values())


def test_personal_data_of_odd_texts(spark):
    texts = [None, "", "a@b.cd", "a@b.cd", "1" * 500_000, "x" * 500_000, "@" * 100_000 + " 10.0.0.1"]
    rows = personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.stop) for s in row.spans] for row in rows] == [
        [], [], [("email", 0, 6)], [("email", 0, 6)], [], [], [("ip", 100_001, 100_009)]]
    report = span_report(frame(spark, ["é a@b.cd 1.2.3.4 c at d dot com"])).first()
    assert (report.n_email, report.n_ip, report.n_disguised) == (1, 1, 1)
    assert report.spans == "email:2:8,email:17:31,ip:9:16"
    assert personal_data(frame(spark, [])).count() == 0
