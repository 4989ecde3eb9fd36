"""Fill-in-the-middle against a plain cut of the unit list, and its exact round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveycat.llm import fill_middle as fim


@pytest.mark.parametrize("n", [0, 1, 31, 32, 33, 1024, 1025, 40_000])
def test_skip_list_equals_running_sums(n):
    widths = np.random.default_rng(n).integers(1, 9, n)
    sums, units = np.concatenate([[0], np.cumsum(widths)]), fim.WidthSkipList(widths)
    for rank in {0, 1, n // 3, n // 2, n - 1, n} & set(range(n + 1)):
        assert units.code_points_before(rank) == sums[rank]


def plainly(doc_id, text):
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts(spark):
    texts = ["", " ", " \n", "one", " two  words ", "Ünï cöde 😀 text\x0b!\t", "a <P> b", "<<S> P>", "<S", "<S>", None,
             "word " * 50_000, "<P <S <M ><", ">S> <"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(400)] + [(None, "no id at all", "x"), (None, None, None), (7, "same id", "x")]
    out = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    got = out.withColumn("restored", fim.restore(F.col("arranged"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert r["restored"] == (r["text"] or "")
        key = "" if r["doc_id"] is None else r["doc_id"]
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["arranged"]) == plainly(key, r["text"] or "")
    assert fim.fill_in_middle(out.limit(0)).columns == out.columns
