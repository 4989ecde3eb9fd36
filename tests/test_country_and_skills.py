"""Country catalogs, common names and skill averages against brute-force versions."""

from __future__ import annotations

import re
from collections import defaultdict
from statistics import fmean, variance

import pytest

from pyspark.sql import functions as F

from surveycat.operators.codebook import plain_code

from helpers import table


def plain(code):
    return (code.lstrip("0") or "0") if re.fullmatch("[0-9]+", code) else code


def averages(lines, options):
    """Every column's numbers per answer and skill, and the averages and errors from them."""
    groups = defaultdict(list)
    for cycle, _, _, country, cells in lines:
        for skill in ("LIT", "NUM", "APS"):
            scores = {i: float(v) for i in range(1, 11) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v := cells.get(f"PV{skill}{i}", ""))}
            if scores:
                for variable, code in {(name.upper(), plain(value)) for name, value in cells.items()}:
                    if (cycle, variable, code) in options:
                        groups[cycle, country, variable, code, skill].append(scores)
    out = {}
    for key, found in groups.items():
        columns = [c for i in range(1, 11) if (c := [s[i] for s in found if i in s])]
        means, m = [fmean(c) for c in columns], len(columns)
        error = None
        if all(len(c) > 1 for c in columns):
            error = (fmean(variance(c) / len(c) for c in columns) + (1 + 1 / m) * (variance(means) if m > 1 else 0)) ** 0.5
        out[key] = (len(found), pytest.approx(fmean(means)), error if error is None else pytest.approx(error))
    return out


def test_codes_lose_leading_zeros_only_if_they_are_numbers(spark):
    codes = {"0": "0", "00": "0", "007": "7", "10": "10", "0a": "0a", "0.5": "0.5", "01\n": "01\n", "": "", "٠1": "٠1"}
    rows = spark.createDataFrame([(c,) for c in codes], "code string").select("code", plain_code(F.col("code")).alias("plain")).collect()
    assert {r["code"]: r["plain"] for r in rows} == codes
