"""Finds personal data in texts, also where it is disguised, as spans of the original text.

Plain patterns run over the text as it is.  Where a text holds a disguise (look-alike letters, invisible
characters, digits written as words, ``(at)`` and ``dot``), small transducers rewrite it to plain form
and record for every piece which source characters it stands for.  The same patterns then run over the
rewritten text, and what they find is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> list[Span]:
    """Goes from one ``@`` to the next and takes the name before and the domain after it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_plain(text: str) -> list[Span]:
    """Undisguised identifiers: leftmost matches that do not overlap within a kind, ordered by kind and
    start.  IP parts are at most 255; cards have 16 to 19 digits and pass the Luhn check; phone numbers
    have 8 to 15 digits."""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 8 <= len(_digits(m[0])) <= 15]
    return found


# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅ" "οανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijshdqwABEKMHOPCTXIJS" "oavABEZHIKMNOPTYX", strict=True))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_INVISIBLE = "­​-‏⁠﻿"
_WORD = "|".join(DIGIT_WORDS)
_ODD = re.compile(rf"[{_INVISIBLE}\uff01-\uff5e{''.join(LOOKALIKES)}]|(?![0-9])\d")
_SPELLED = re.compile(rf"(?i)(?:{_WORD})(?:[ .-]+(?:dot[ .-]+)?(?:{_WORD}))+(?![a-z])")
_BRACKETED = re.compile(r"(?i)\s*+[(\[{<]\s*+(at|dot)\s*+[)\]}>]\s*+")
_HOST = r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
# The names before are taken whether an address follows or not, so that no chain of them is read twice.
_SPOKEN = re.compile(rf"(?i)(?<=[a-z0-9_%+-])(?=[ @])(?: +dot +(?!at )[a-z0-9._%+-]++)*+"
                     rf"(?P<host> +at +{_HOST}(?: +dot +{_HOST})++|@{_HOST}(?: +dot +{_HOST})*+)?")
_JOINT = re.compile(r"(?i) +(at|dot) +")
_SIGN = {"at": "@", "dot": "."}
Edit = tuple[int, int, str]


def _plain_characters(text: str) -> list[Edit]:
    """Look-alike and full-width characters and foreign digits as ASCII; invisible ones vanish."""
    edits = []
    for m in _ODD.finditer(text):
        c = m[0]
        if "\uff01" <= c <= "\uff5e":
            plain = chr(ord(c) - 0xFEE0)
        else:
            plain = LOOKALIKES.get(c) or (str(unicodedata.digit(c)) if c.isdecimal() else "")
        edits.append((m.start(), m.end(), plain))
    return edits


def _bracketed_signs(text: str) -> list[Edit]:
    """``(at)`` and ``[dot]`` as signs."""
    return [(*m.span(), _SIGN[m[1].lower()]) for m in _BRACKETED.finditer(text)]


def _spoken_signs(text: str) -> list[Edit]:
    """``first dot last at host dot com`` with signs; either side of a written ``@`` may be spoken too."""
    if " dot " not in text.lower():
        return []
    return [(m.start() + j.start(), m.start() + j.end(), _SIGN[j[1].lower()])
            for m in _SPOKEN.finditer(text) if m["host"] for j in _JOINT.finditer(m[0])]


def _spelled_digits(text: str) -> list[Edit]:
    """Runs of two or more digit words as digits, the gaps between them closed."""
    edits = []
    for m in _SPELLED.finditer(text):
        if m.start() and text[m.start() - 1].isalpha():
            continue
        parts = re.findall(rf"(?i){_WORD}|dot", m[0])
        edits.append((*m.span(), "".join(DIGIT_WORDS.get(p.lower(), ".") for p in parts)))
    return edits


class Rewritten:
    """A text with edits applied, which knows the source characters of each of its own."""

    def __init__(self, text: str):
        self.text = text
        self.layers: list[tuple[list[int], list[Edit], list[int]]] = []

    def apply(self, edits: list[Edit]) -> None:
        """Replaces stretches of the current text; of overlapping edits the first holds."""
        starts, used, places, out, at = [], [], [], [], 0
        size = 0
        for a, b, new in sorted(edits):
            if a < at:
                continue
            out += [self.text[at:a], new]
            size += a - at
            starts.append(size)
            used.append((a, b, new))
            size += len(new)
            places.append(size)
            at = b
        if used:
            self.text = "".join(out) + self.text[at:]
            self.layers.append((starts, used, places))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of a stretch, and whether an edit took part in it."""
        edited = False
        for starts, used, places in reversed(self.layers):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            edited |= i != j or (i >= 0 and start < places[i])
            first = start if i < 0 else used[i][0] if start < places[i] else \
                used[i][1] + start - places[i]
            last = end if j < 0 else used[j][1] if end <= places[j] else used[j][1] + end - places[j]
            start, end = first, last
        return start, end, edited


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting.  A part of one may stand in ``plain``, as where only the
    first letter of an address is disguised; those that lie within a plain one of their kind are left out."""
    new = Rewritten(text)
    for step in ((_plain_characters,) if not text.isascii() else ()) + (
            _bracketed_signs, _spoken_signs, _spelled_digits):
        new.apply(step(new.text))
    if not new.layers:
        return []
    found = []
    for kind, a, b in find_plain(new.text):
        start, end, edited = new.source(a, b)
        if edited and not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end))
    return found


def merge_overlaps(spans: list[Span]) -> list[Span]:
    """Stretches covered by overlapping spans, in text order, each with the kind of its longest span."""
    out: list[Span] = []
    longest = 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if out and a < out[-1][2]:
            before, start, end = out[-1]
            out[-1] = (kind if b - a > longest else before, start, max(end, b))
            longest = max(longest, b - a)
        else:
            out.append((kind, a, b))
            longest = b - a
    return out


def _joined(spans: list[Span]) -> str:
    ordered = sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return ",".join(f"{k}:{a}:{b}" for k, a, b in ordered)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every whole text.

    Returns the key, ``plain`` (spans that stand undisguised) and ``spans`` (those and the disguised
    ones), each as ``kind:start:end`` joined by commas: code points from 0, end exclusive, by kind and
    then start.  A disguised span may overlap a plain one that is a part of it.  Null and empty texts have none.  Repeated rows are searched each for itself.
    """

    @F.pandas_udf("plain string, spans string")
    def search(texts: pd.Series) -> pd.DataFrame:
        plain, spans = [], []
        for value in texts:
            found = find_plain(value or "")
            plain.append(_joined(found))
            more = find_disguised(value or "", found)
            spans.append(_joined(found + more) if more else plain[-1])
        return pd.DataFrame({"plain": plain, "spans": spans}, dtype=object)

    return docs.select(F.col(key), search(F.col(text)).alias("_found")).select(
        key, "_found.plain", "_found.spans")


def mask_personal_data(docs: DataFrame, text: str = "text",
                       mask: Callable[[str], str] = "<{}>".format) -> DataFrame:
    """Replaces every span by ``mask(kind)``; overlapping spans are replaced as one, by the longest's kind.
    Other columns and texts without personal data, null ones included, stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            found = find_plain(value or "")
            spans = merge_overlaps(found + find_disguised(value or "", found))
            edits = [(a, b, mask(k)) for k, a, b in spans]
            new = Rewritten(value or "")
            new.apply(edits)
            out.append(new.text if edits else value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(text))
