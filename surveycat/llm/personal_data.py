"""Personal data in documents: proposed by patterns, confirmed by checks, scored by context.

Base kinds are ``email``, ``ip`` (four numbers up to 255), ``card`` (14 to 19
digits whose Luhn sum is right) and ``phone`` (international, 10 to 15
digits).  They are always reported.  Further kinds are reported from a score of
``LEAST_SCORE``: ``iban`` (as long as its country's are, and right modulo 97) and
``ssn`` (a US number, which has no check digit and so needs a word such as "ssn"
near it).  Matches of one kind never overlap; a match that fails its check is dropped.

Every span has a score: what its kind starts with, plus ``CONTEXT_SCORE`` when
one of the kind's words stands within ``NEAR`` characters.  A null or empty
text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveycat.llm.columns import add_text_columns

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
NEAR = 40
CONTEXT = {
    "email": r"e-?mail|mail|contact", "ip": r"ip|address|host|server", "card": r"card|visa|mastercard|credit|payment",
    "phone": r"phone|tel|call|mobile|fax", "iban": r"iban|account|bank|konto", "ssn": r"ssn|social security",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# A digit run that fails from its first digit fails from all, so only the first is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Characters of an IBAN by country, spaces left out.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_WHOLE_IBAN = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length}}}\b")
               for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the Luhn sum of the digits is right: every second one from the right doubled."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an IBAN's check digits are right."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from each @ so that long runs of letters cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at - _LOCAL.match(text[done:at][::-1]).end()
        done = at + 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of IBANs.  Words and numbers after one can look like more of it, so its country's length ends it.

    Codes of other countries are taken as far as they go.  After a code that fails, the search goes on within it.
    """
    at = 0
    while m := _IBAN.search(text, at):
        whole = _WHOLE_IBAN[m[0][:2]].match(text, *m.span()) if m[0][:2] in _WHOLE_IBAN else m
        at = m.start() + 1
        if whole and mod97(whole[0].replace(" ", "")):
            yield whole.span()
            at = whole.end()


def find_spans(text: str) -> list[tuple[int, int, int, float]]:
    """``start, end, kind's place in KINDS, score`` of all spans, in this order; ends are exclusive."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
        found += [("iban", *span) for span in ibans(text)]
        found += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    spans = []
    for kind, start, end in found:
        near = _CONTEXT[kind].search(text[max(0, start - NEAR):start]) or _CONTEXT[kind].search(text[end:end + NEAR])
        score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * bool(near))
        if score >= LEAST_SCORE:
            spans.append((start, end, KINDS.index(kind), score))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal``: an array of ``kind, start, end, score`` sorted by start, in code points."""
    def columns(texts: pa.Array) -> list[pa.Array]:
        spans = [find_spans(text) for text in texts.to_pylist()]
        start, end, kind, score = zip(*flat, strict=True) if (flat := [s for row in spans for s in row]) else ((),) * 4
        items = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
             pa.array(score, pa.float64())], ["kind", "start", "end", "score"])
        ends = np.concatenate([[0], np.cumsum([len(row) for row in spans])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), items)]

    return add_text_columns(docs, text_col, "personal array<struct<kind:string,start:bigint,end:bigint,score:double>>",
                            columns)
