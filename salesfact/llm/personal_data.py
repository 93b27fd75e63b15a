"""Find and mask personal data, also where it is disguised.

Four kinds are found in plain text: e-mail addresses, IP addresses, card numbers and phone
numbers.  Then transducers rewrite disguises (look-alike letters, spelled-out digits, "at"
and "dot") while keeping, for every character, the span of the text it came from; what is
found in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like these Latin ones, and other signs for "." and "@".
_LOOKALIKES = dict(zip("аеорсхуіјѕԁһԛԝАВЕКМНОРСТХУІЈЅαονρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․。｡﹫",
                       "aeopcxyijsdhqwABEKMHOPCTXYIJSaovpikABEZHIKMNOPTYX...@"))
_INVISIBLE = "­​‌‍⁠﻿"
# Digits from zero in English, German, French and Spanish.
_DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())}
_AT, _DOT = "at|arroba|chez", "dot|punto|punkt|point"

_ODD = re.compile("[" + "".join(_LOOKALIKES) + _INVISIBLE + "！-～"
                  "٠-٩۰-۹०-९]")
_DIGITS = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
_SPELLED = re.compile(rf"(?i)(?:\bplus[ -]+)?\b(?:{_DIGITS})(?:[ -]+(?:{_DIGITS}|[0-9]))+\b")
_SPELLED_PART = re.compile(r"(?i)[^\W\d_]+|[0-9]")
_BRACKETED = re.compile(rf"(?i)[\[({{<]\s*(?:({_AT}|@)|({_DOT}|\.))\s*[\])}}>]\s*")
# Each sign may be plain, a word or in brackets, whatever the others are.
_DOT_SIGN = rf"\.|\s+(?:{_DOT})\s+|\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*"
_SPOKEN = re.compile(
    rf"(?i)(?<=[a-z0-9])(@|\s+(?:{_AT}|@)\s+|\s*[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*)"
    rf"([a-z0-9-]+(?:(?:{_DOT_SIGN})[a-z0-9-]+)+)")
_DOT_SIGNS = re.compile(f"(?i){_DOT_SIGN}")
_LAST_WORD = re.compile(r"[^\W_]+\Z")
# "at" before a host with plain dots is an address only if the host ends like one and the word
# before does not lead to a web site, as in "see us at example.com".
_TOP_LEVEL = frozenset(
    "com org net edu gov mil int info biz name io dev app eu uk de fr es it nl be ch at pt br ar mx cl co us "
    "ca au nz in jp cn kr ru ua pl cz hu ro gr tr se no dk fi ie za example test".split())
_BEFORE_SITE = frozenset(
    "a about access again all also and apply are article articles available back be better blog book bought "
    "browse buy by check click code come data details directly download downloads easily editor event "
    "everything find first for form found free friends from game games go guide had help her here him home "
    "hosted images in info information is it items job join jobs later learn link links list listed live located "
    "log login look looked looking me more music new news now of off on one online only or order originally "
    "out over page pages people photos play post posted posts prices products published purchase read "
    "register registered report review reviews sale seen see shop shopping sign site sites sold start store "
    "stories story that the them there these this tickets time today up us use video videos view visit was "
    "watch web website websites were work working works writer you".split())


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of undisguised identifiers, by start and then kind as listed."""
    found, taken, at = [], 0, text.find("@")
    while at >= 0:
        # The local part is the run of allowed characters since the last "@" or address.
        run = text[taken:at]
        start = taken + len(run.rstrip(_LOCAL))
        taken = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            taken = domain.end()
            found.append((start, taken, 0))
        at = text.find("@", taken)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), 3))
    found.sort(key=lambda s: (s[0], s[2]))
    return [(start, end, KINDS[kind]) for start, end, kind in found]


class Rewritten:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] = []
        self.ends: list[int] = []

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put each replacement in place of a span; all its characters get that span's source."""
        if not edits:
            return
        if not self.starts:
            self.starts = list(range(len(self.text)))
            self.ends = list(range(1, len(self.text) + 1))
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends


def _look_alikes(text: str) -> list[tuple[int, int, str]]:
    """Look-alike letters, full-width signs and other scripts' digits as ASCII; invisible ones go."""
    return [(*m.span(), "" if m[0] in _INVISIBLE else
             _LOOKALIKES.get(m[0]) or unicodedata.normalize("NFKC", m[0])
             if not m[0].isdigit() else str(unicodedata.digit(m[0]))) for m in _ODD.finditer(text)]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Runs of digit words, each word as its digit, without the spaces between."""
    words = text.lower().replace("-", " ").split()
    if _DIGIT_WORDS.keys().isdisjoint(words) or not any(
            a in _DIGIT_WORDS and (b in _DIGIT_WORDS or b[0].isdigit()) for a, b in pairwise(words)):
        return []
    edits = []
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(run[0]))
        for n, part in enumerate(parts):
            word = part[0].lower()
            end = parts[n + 1].start() if n + 1 < len(parts) else part.end()
            edits.append((run.start() + part.start(), run.start() + end,
                          "+" if word == "plus" else _DIGIT_WORDS.get(word, word)))
    return edits


def _is_address(text: str, at: re.Match, dots: list[re.Match]) -> bool:
    """Whether the words for signs in a match of ``_SPOKEN`` stand for an address."""
    if dots[0][0] != ".":
        return True
    last = at[2][dots[-1].end():]
    if (last.lower() if last.isupper() else last) not in _TOP_LEVEL:
        return False
    if any(dot[0] != "." for dot in dots) or "@" in at[1]:
        return True
    before = _LAST_WORD.search(text, max(0, at.start() - 30), at.start())
    return ("\n" not in at[1] and not at[2].lower().startswith("www.")
            and not (before and before[0].lower() in _BEFORE_SITE))


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    """"name [at] host (dot) org", "name at host dot org" and mixtures of these as an address."""
    edits = []
    if any(bracket in text for bracket in "[({<"):
        for m in _BRACKETED.finditer(text):
            start = m.start()
            while start and text[start - 1].isspace():
                start -= 1
            edits.append((start, m.end(), "@" if m[1] else "."))
    lower = text.lower()
    if "@" in text or any(word in lower for word in _AT.split("|")):
        for m in _SPOKEN.finditer(text):
            dots = list(_DOT_SIGNS.finditer(m[2]))
            if _is_address(text, m, dots):
                signs = [(*m.span(1), "@"), *((m.start(2) + d.start(), m.start(2) + d.end(), ".")
                                              for d in dots)]
                edits += [sign for sign in signs if text[sign[0]:sign[1]] != sign[2]]
    edits.sort()
    return [e for n, e in enumerate(edits) if not n or e[0] >= edits[n - 1][1]]


def find_spans(text: str | None) -> list[dict]:
    """All identifiers of a text in characters: plain ones, and disguised ones not inside them."""
    if not text:
        return []
    plain = plain_spans(text)
    found = [(start, end, kind, False) for start, end, kind in plain]
    rewritten = Rewritten(text)
    for rule in (_look_alikes, _spelled_digits, _at_and_dot):
        rewritten.replace(rule(rewritten.text))
    if rewritten.starts:
        for start, end, kind in plain_spans(rewritten.text):
            start, end = rewritten.starts[start], rewritten.ends[end - 1]
            if not any(k == kind and s <= start and end <= e for s, e, k in plain):
                found.append((start, end, kind, True))
        found.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return [dict(zip(("start", "end", "kind", "disguised"), span)) for span in found]


def mask(text: str | None, spans: list[dict]) -> str | None:
    """The text with each identifier, or group of overlapping ones, as its kind: ``<email>``."""
    if not spans:
        return text
    out, at, end = [], 0, 0
    for span in spans:
        if span["start"] >= end:
            out += [text[at if not out else end:span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*out, text[end:]])


def find_personal_data(documents: DataFrame, masked: bool = False) -> DataFrame:
    """Add ``spans`` to documents of (text, ...): kind, start, end (exclusive) and disguised.

    Offsets count characters of the whole text; spans go by start and then kind.  With ``masked``
    the text is replaced by one where each identifier is named by its kind.  A null or empty text
    has no spans and stays as it is.  An input column named spans is replaced.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                columns = dict(zip(part.schema.names, part.columns))
                texts = columns["text"].to_pylist()
                spans = [find_spans(text) for text in texts]
                if masked:
                    columns["text"] = pa.array(list(map(mask, texts, spans)), pa.string())
                columns["spans"] = pa.array(spans, part.schema.field("spans").type)
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.drop("spans").selectExpr("*", f"cast(array() as {SPANS}) as spans")
    return rows.mapInArrow(search, rows.schema)
