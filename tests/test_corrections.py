"""Rule-table corrections against a rule-by-rule Python model of the same rules."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from surveycat.columns import EDITABLE_COLUMNS
from surveycat.plans import catalog as jobs


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _rules(folder, kind):
    rules = [r for r in _table(folder, "fix_rules") if r["kind"] == kind]
    return sorted(rules, key=lambda r: (r["stage"], r["rule_id"]))


def model_rename(catalog, rules):
    names = {r["row_ord"]: r["variable"] for r in catalog}
    for rule in rules:
        if rule["variable"] is None or rule["value"] is None:
            continue
        for k, v in names.items():
            if v == rule["variable"]:
                names[k] = rule["value"]
    return names


def model_copy(catalog, rules):
    rows = {r["row_ord"]: dict(r) for r in catalog}
    for rule in rules:
        col = rule["target_col"]
        if col not in EDITABLE_COLUMNS:
            continue
        sources = sorted((r for r in rows.values() if r["variable"] == rule["value"]), key=lambda r: r["row_ord"])
        value = sources[0][col] if sources else None
        for r in rows.values():
            if r["variable"] == rule["variable"]:
                r[col] = value
    return rows


def model_link(catalog, rules):
    rows = {r["row_ord"]: dict(r) for r in catalog}
    for rule in rules:
        a, b, col, status = rule["variable"], rule["value"], rule["target_col"], rule["status"]
        if a is None or b is None or col not in EDITABLE_COLUMNS:
            continue
        for r in rows.values():
            if r["variable"] == a:
                r[col] = b
            elif r["variable"] == b:
                r[col] = a
            if col == "trend_var" and r["variable"] in (a, b):
                r["trend"] = status
    return rows


def model_override_where(catalog, rules):
    rows = {r["row_ord"]: dict(r) for r in catalog}
    for rule in rules:
        try:
            pat = re.compile(rule["variable"])
        except (re.error, TypeError):
            continue
        if rule["target_col"] not in EDITABLE_COLUMNS:
            continue
        for r in rows.values():
            if pat.search(r["variable"]):
                r[rule["target_col"]] = rule["value"]
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rename_chains(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = model_rename(_table(folder, "var_catalog"), _rules(folder, "rename"))
    got = {r["row_ord"]: r["variable"] for r in jobs.rename_keys(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_copy_rules_see_earlier_copies(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = model_copy(_table(folder, "var_catalog"), _rules(folder, "copy"))
    cols = ["generic_label_en", "generic_label_de", "question_text_en"]
    got = {r["row_ord"]: r.asDict() for r in jobs.copy_from_row(spark, folder).collect()}
    assert {k: tuple(v[c] for c in cols) for k, v in got.items()} == {k: tuple(v[c] for c in cols) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_link_pairs(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = model_link(_table(folder, "var_catalog"), _rules(folder, "link"))
    cols = ["trend_var", "ref_variables", "trend"]
    got = {r["row_ord"]: r.asDict() for r in jobs.link_pairs(spark, folder).collect()}
    assert {k: tuple(v[c] for c in cols) for k, v in got.items()} == {k: tuple(v[c] for c in cols) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_override_where(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = model_override_where(_table(folder, "var_catalog"), _rules(folder, "override_where"))
    cols = ["cycle", "trend", "trend_var", "soft_trend_explanation"]
    got = {r["row_ord"]: r.asDict() for r in jobs.override_where(spark, folder).collect()}
    assert {k: tuple(v[c] for c in cols) for k, v in got.items()} == {k: tuple(v[c] for c in cols) for k, v in want.items()}
