"""Jobs over the search log against brute-force versions, on the stored tables and on made-up searches."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import datetime, timedelta

from surveycat.columns import SEARCH_COLUMNS
from surveycat.operators import search_history as history

from helpers import distance


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_snapshots_hold_until_the_next(spark):
    at = datetime(2025, 3, 1, 12)
    hours = [(1, 0), (2, 5), (3, 5), (4, 5 + 24 * 70)]
    snapshots = spark.createDataFrame([(s, at + timedelta(hours=h)) for s, h in hours], "snapshot_id long, saved_at timestamp")
    asked = {-1: None, 0: 1, 4: 1, 5: 3, 100: 3, 24 * 70 + 4: 3, 24 * 70 + 5: 4, 9999: 4}
    requests = spark.createDataFrame([(h, at + timedelta(hours=h)) for h in asked], "hour long, requested_at timestamp")
    assert {r["hour"]: r["snapshot_id"] for r in history.with_current_snapshot(requests, snapshots).collect()} == asked
    before = history.with_current_snapshot(requests.filter("hour < 0"), snapshots.filter("snapshot_id > 3")).collect()
    assert [r["snapshot_id"] for r in before] == [None]


def test_snapshots_without_changes_add_nothing(spark):
    """Made-up snapshots: a name in all of them, one that goes and returns, and one that holds data for a while."""
    rows = [(s, "A", "YES") for s in range(1, 61)] + [(s, "B", "NO") for s in range(1, 61) if not 20 <= s < 30]
    rows += [(s, "C", "YES" if 5 <= s < 9 else None) for s in range(1, 61) for _ in range(2)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, variable string, none string")
    got = sorted(tuple(r) for r in history.name_changes(snapshots).select("variable", "available_only", "snapshot_id", "change").collect())
    assert got == [("A", False, 1, 1), ("A", True, 1, 1), ("B", False, 1, 1), ("B", False, 20, -1), ("B", False, 30, 1),
                   ("C", False, 1, 1), ("C", True, 5, 1), ("C", True, 9, -1)]


def test_search_suggestions(spark, folder):
    # Misspelled terms made up for this test, next to the logged ones.
    typos = ["educaton", "Skils", "WRITNG", "hwo oftn", "xq", "[", "abcdefgh", "colleages?"]
    log = table(spark, folder, "search_log").select("request_id", "term").unionByName(
        spark.createDataFrame([(-i - 1, t) for i, t in enumerate(typos * 2)], "request_id long, term string"))
    catalog = table(spark, folder, "var_catalog")
    rows = [[r[c] or "" for c in SEARCH_COLUMNS] for r in catalog.collect()]
    words = [{w.lower() for text in row for w in re.findall(r"\w+", text)} for row in rows]
    searches, want = defaultdict(set), set()
    for r in log.collect():
        if r["term"]:
            searches[r["term"]].add(r["request_id"])
    for term, ids in searches.items():
        try:
            pattern = re.compile(term, re.IGNORECASE)
        except re.error:
            pattern = None
        if pattern and any(pattern.search(text) for row in rows for text in row):
            continue
        close = {(w, distance(term.lower(), w)) for w in set().union(*words) if abs(len(w) - len(term)) < 3}
        close = {(w, d) for w, d in close if d <= 2 and 2 * d < len(term)}
        want |= {(term, w, d, sum(w in held for held in words), len(ids)) for w, d in close} or {(term, None, None, None, len(ids))}
    got = history.search_suggestions(log, catalog).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r["word"] for r in got) and any(r["word"] is None for r in got)
