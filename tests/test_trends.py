"""Jobs over both cycles against brute-force versions, on the stored tables and on made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from surveycat.operators.similar import near_spellings, similar_sets
from surveycat.plans import  trends

from helpers import distance, respondents, table

regex = pytest.importorskip("regex")


def word_set(text):
    return {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text or "")}


def test_trend_candidates(spark, folder):
    linked = {(r["var_c1"].upper(), r["var_c2"].upper()) for r in table(spark, folder, "trend_map") if r["var_c1"] and r["var_c2"]}
    catalog = table(spark, folder, "var_catalog")
    want = {}
    for a in catalog:
        for b in catalog:
            x, y = word_set(a["question_text_en"]), word_set(b["question_text_en"])
            if (a["cycle"], b["cycle"]) == ("Cycle 1", "Cycle 2") and x and y and len(x & y) / len(x | y) >= 0.8 \
                    and (a["variable"].upper(), b["variable"].upper()) not in linked:
                want[a["row_ord"], b["row_ord"], a["variable"], b["variable"]] = len(x & y) / len(x | y)
    got = trends.trend_candidates(spark, folder).collect()
    assert {tuple(r)[:4]: r["similarity"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_similar_sets(spark, least):
    letters = "abcdefghij"
    sets = [(i, [c for k, c in enumerate(letters) if (i * 7919 + i // 3) >> k & 1]) for i in range(120)] + [(500, None), (501, ["a"]), (502, ["a"])]
    frame = spark.createDataFrame(sets, "id long, items array<string>")
    want = {(i, j): len({*a} & {*b}) / len({*a} | {*b}) for i, a in sets for j, b in sets if a and b}
    got = {(r[0], r[1]): r[2] for r in similar_sets(frame, frame, least).collect()}
    assert got == {pair: s for pair, s in want.items() if s >= least}


def test_trend_comparison(spark, folder):
    lines, headers = respondents(spark, folder)
    numbers = defaultdict(list)
    for cycle, _, _, country, cells in lines:
        for name, value in cells.items():
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) and name.upper() not in ("CNTRYID", "SEQID"):
                numbers[cycle, country, name.upper()].append(float(value))
    pairs = {(r["var_c1"].upper(), r["var_c2"].upper()) for r in table(spark, folder, "trend_map") if r["var_c1"] and r["var_c2"]}
    pairs |= {(n, n) for n in {h.upper() for h in headers[1]} & {h.upper() for h in headers[2]}}
    want = {}
    for a, b in pairs:
        for country in {c for _, c, _ in numbers}:
            x, y = numbers.get((1, country, a)), numbers.get((2, country, b))
            if x and y:
                want[a, b, country] = (len(x), pytest.approx(sum(x) / len(x)), len(y), pytest.approx(sum(y) / len(y)))
    got = trends.trend_comparison(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0


def plain(code):
    return (code.lstrip("0") or "0") if re.fullmatch("[0-9]+", code) else code


def test_near_spellings(spark):
    known = ["", "a", "ab", "abc", "häuser", "haus", "maus", "question", "questions", "quest", "abcabcabc"]
    asked = ["", "b", "cab", "haeuser", "hauser", "uas", "qestion", "quesstionss", "tsequion", "bcabcab", "xxabcabcabc"]
    got = near_spellings(spark.createDataFrame([(t,) for t in asked], "text string"), spark.createDataFrame([(w,) for w in known], "word string"))
    assert {tuple(r) for r in got.collect()} == {(t, w, distance(t, w)) for t in asked for w in known if distance(t, w) <= 2}
