"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands.  Disguised ones ("jane
[at] mail dot example dot com", digits spelled out or replaced by look-alike
letters) are found in a normalised text.  Rewriting rules produce it one after
the other, and each rule passes on where every character came from, so the
spans found there point back to the characters of the source.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import in_small_batches
from stratum.session import read_source

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, beside their Latin counterparts.
_LOOK_ALIKES = ("авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαοιντρυκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                "abekmhopctyxijsdqwABEKMHOPCTYXIJSaoivtpukABEZHIKMNOPTYX")
_WIDE = {0xFF01 + i: 0x21 + i for i in range(94)}
_DASHES_AND_DOTS = dict.fromkeys(map(ord, "‐‑‒–—−﹣"), "-") | dict.fromkeys(map(ord, "․。｡﹒"), ".") | {ord("﹫"): "@"}
_GLYPHS = str.maketrans(*_LOOK_ALIKES) | _WIDE | _DASHES_AND_DOTS | dict.fromkeys(map(ord, "   "), " ")
_HAS_GLYPH = re.compile("[" + "".join(map(re.escape, map(chr, _GLYPHS))) + "]")
_INVISIBLE = re.compile("[­​-‍⁠﻿]+")
_ENTITY = re.compile(r"&(?:#0*(?:64|46|43)|#[xX]0*(?:40|2[eEbB])|commat|period|plus);")
_ENTITY_TEXT = {"64": "@", "46": ".", "43": "+", "40": "@", "2e": ".", "2b": "+",
                "commat": "@", "period": ".", "plus": "+"}

# Digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {name: str(value) for names in _DIGIT_NAMES for value, name in enumerate(names.split())}
_NAME = r"(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + r")"
_JOINT = r"(?:[ -]{1,3}|[ ]?[(\[]?(?:dot|punkt|point|punto)[)\]]?[ ]?|\.)"
_SPELLED = re.compile(rf"\b{_NAME}(?:[ -]{{1,3}}{_NAME})*\b", re.IGNORECASE)
_SPELLED_NUMBER = re.compile(rf"\b{_NAME}{_JOINT}(?:{_NAME}\b|[0-9])|[0-9]{_JOINT}{_NAME}\b", re.IGNORECASE)
_LETTER_DIGITS = re.compile(r"(?<=[0-9])[OoIl|]+(?=[0-9])|(?<=[0-9][ -])[OoIl|]+(?=[0-9])|(?<=[0-9])[OoIl|]+(?=[ -][0-9])"
                            r"|(?<=\()[OoIl|]+(?=[0-9])")
_LETTER_VALUES = str.maketrans("OoIl|", "00111")
_NUMBER_DOT = re.compile(r"(?<=[0-9])\s*[(\[{]?\s*(?:dot|punkt|point|punto|\.)\s*[)\]}]?\s*(?=[0-9])", re.IGNORECASE)
_PLUS = re.compile(r"\b(?:plus|más)\s+(?=[0-9(])", re.IGNORECASE)

_AT_WORD = r"(?:at|arobase|arroba)"
_DOT_WORD = r"(?:dot|punkt|point|punto)"
_AT = re.compile(rf"\s*[(\[{{<]\s*(?:{_AT_WORD}|@)\s*[)\]}}>]\s*|[ \t]+{_AT_WORD}[ \t]+|_{_AT_WORD}_|[ \t]*@[ \t]*",
                 re.IGNORECASE)
_HIDDEN_DOT = rf"(?:\s*[(\[{{<]\s*(?:{_DOT_WORD}|\.)\s*[)\]}}>]\s*|[ \t]+{_DOT_WORD}[ \t]+|_{_DOT_WORD}_)"
_HOST = re.compile(rf"[A-Za-z0-9-]+(?:(?:{_HIDDEN_DOT}|\.)[A-Za-z0-9-]+)*(?:{_HIDDEN_DOT}|\.)[A-Za-z]{{2,24}}(?![A-Za-z0-9])",
                   re.IGNORECASE)
_A_HIDDEN_DOT = re.compile(_HIDDEN_DOT, re.IGNORECASE)

# What a text with a disguised identifier must hold; Arrow scans for it in linear time.
_HINT = "(?i)" + "|".join((
    _HAS_GLYPH.pattern, _INVISIBLE.pattern, _ENTITY.pattern,
    rf"{_NAME}{_JOINT}(?:{_NAME}|[0-9])|[0-9]{_JOINT}{_NAME}",
    r"[0-9(][ -]?[OIl|]+[ -]?[0-9]",
    rf"[0-9]\s*(?:[(\[{{]\s*)?(?:{_DOT_WORD}|[(\[{{]\s*\.|\s\.|\.\s)\s*[)\]}}]?\s*[0-9]",
    r"\b(?:plus|más)\s+[0-9(]",
    rf"(?:[(\[{{<]\s*(?:{_AT_WORD}|@)\s*[)\]}}>]\s*|[ \t]{_AT_WORD}[ \t]+|_{_AT_WORD}_|[ \t]@[ \t]*|@[ \t]+)"
    rf"[A-Z0-9-]+(?:{_HIDDEN_DOT}|\.)",
    rf"@[A-Z0-9.-]+{_HIDDEN_DOT}",
))


def may_hide(texts: pa.Array) -> pa.Array:
    """Whether each text holds anything that the rewriting rules would change."""
    return pc.match_substring_regex(texts, _HINT)


def _local_start(text: str, at: int, least: int) -> int:
    start = at
    while start > least and text[start - 1] in _LOCAL:
        start -= 1
    return start


def plain_emails(text: str) -> list[Span]:
    """``[A-Za-z0-9._%+-]+@`` and a dotted host, leftmost first; linear in the text's length."""
    spans: list[Span] = []
    for match in _DOMAIN.finditer(text):
        start = _local_start(text, match.start(), spans[-1][1] if spans else 0)
        if start < match.start():
            spans.append((start, match.end()))
    return spans


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn_valid(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def plain_numbers(text: str) -> dict[str, list[Span]]:
    """IP addresses, card numbers (13 to 19 digits that pass Luhn) and phone numbers (+ and 9 to 15 digits)."""
    found: dict[str, list[Span]] = {"ip": [], "card": [], "phone": []}
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            found["ip"].append(match.span())
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _digits(match.group())
            if 13 <= len(digits) <= 19 and luhn_valid(digits):
                found["card"].append(match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            found["phone"].append(match.span())
    return found


class Rewritten:
    """A text and, for each of its characters, the source characters [start, end) it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text))
        self.end = self.start + 1

    def apply(self, rule: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        """Replace every match; the new characters stand for all that it covered."""
        texts, starts, ends, at = [], [], [], 0
        for match in rule.finditer(self.text):
            low, high, new = *match.span(), replace(match)
            texts += [self.text[at:low], new]
            starts += [self.start[at:low], np.full(len(new), self.start[low])]
            ends += [self.end[at:low], np.full(len(new), self.end[high - 1])]
            at = high
        if texts:
            self.text = "".join([*texts, self.text[at:]])
            self.start = np.concatenate([*starts, self.start[at:]])
            self.end = np.concatenate([*ends, self.end[at:]])

    def source(self, low: int, high: int) -> Span:
        return int(self.start[low]), int(self.end[high - 1])


def _hidden_emails(text: Rewritten) -> Iterator[Span]:
    """Addresses whose @ or dots are written in another way.

    A plain "at" is too common a word: it needs a hidden dot after it, or a
    name that holds a digit or punctuation before it.
    """
    least = 0
    for match in _AT.finditer(text.text):
        host = _HOST.match(text.text, match.end())
        if host is None or match.start() < least:
            continue
        start = _local_start(text.text, match.start(), least)
        local = text.text[start:match.start()].lstrip(".-")
        start = match.start() - len(local)
        plain_word = match.group().strip(" \t").isalpha()
        if local and (not plain_word or _A_HIDDEN_DOT.search(host.group()) or not local.isalpha()
                      and any(c.isalpha() for c in local)):
            yield text.source(start, host.end())
            least = host.end()


def _spell(match: re.Match) -> str:
    return "".join(_DIGITS[name] for name in re.split("[ -]+", match.group().lower()))


def disguised(text: str) -> dict[str, list[Span]]:
    """Identifiers found once look-alike characters, spelled digits and hidden signs are undone."""
    rewritten = Rewritten(text)
    if not text.isascii():
        if _HAS_GLYPH.search(text):
            rewritten.text = text.translate(_GLYPHS)
        rewritten.apply(_INVISIBLE, lambda match: "")
    if "&" in text:
        rewritten.apply(_ENTITY, lambda match: _ENTITY_TEXT[match.group().lower().strip("&;").lstrip("#x0")])
    found = {"email": [*map(lambda span: rewritten.source(*span), plain_emails(rewritten.text)),
                       *_hidden_emails(rewritten)]}
    changed = rewritten.text != text
    if _SPELLED_NUMBER.search(rewritten.text):
        rewritten.apply(_SPELLED, _spell)
        changed = True
    if _LETTER_DIGITS.search(rewritten.text):
        rewritten.apply(_LETTER_DIGITS, lambda match: match.group().translate(_LETTER_VALUES))
        changed = True
    if changed or _A_HIDDEN_DOT.search(rewritten.text) or _PLUS.search(rewritten.text):
        rewritten.apply(_NUMBER_DOT, lambda match: ".")
        rewritten.apply(_PLUS, lambda match: "+")
        for kind, spans in plain_numbers(rewritten.text).items():
            found[kind] = [rewritten.source(*span) for span in spans]
    return found


def find_personal_data(text: str, look_behind: bool = True) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans and further, disguised ones, by kind; the latter never touch a plain span of their kind."""
    plain = {"email": plain_emails(text), **plain_numbers(text)}
    extra: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    for kind, spans in (disguised(text) if look_behind else {}).items():
        taken = sorted(plain[kind])
        for low, high in sorted(set(spans)):
            if all(high <= start or low >= end for start, end in taken):
                extra[kind].append((low, high))
                taken.append((low, high))
    return plain, extra


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text: (doc_id, spans).

    ``spans`` lists kind (email, ip, card or phone), start and end in
    characters, end exclusive, and whether the identifier was disguised, by
    kind, then start.  Null and empty texts have none.  Rows are judged one by
    one, so repeated rows give repeated results, and an empty table gives an
    empty one.  Columns other than doc_id and text are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                                ("disguised", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: long, stop: long, disguised: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text, hides in zip(texts, may_hide(texts.fill_null("")).to_pylist()):
            plain, extra = find_personal_data(text.as_py() or "", hides)
            rows.append([{"kind": kind, "start": low, "stop": high, "disguised": hidden} for kind in KINDS
                         for low, high, hidden in sorted([(*span, False) for span in plain[kind]]
                                                         + [(*span, True) for span in extra[kind]])])
        return pa.array(rows, spans)

    return in_small_batches(docs).select("doc_id", find("text").alias("spans"))


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their places, and the places of all."""
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return personal_data(docs).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return span_report(read_source(spark, folder, "documents"))
