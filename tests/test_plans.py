"""Plan checks: where Python runs, what the scans read, and order independence."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from surveycat.plans import catalog
from surveycat.sources.respondent import parse_respondent_lines, respondent_cells


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    
    
    catalog.find_mentions, catalog.trend_table, catalog.override_cells,
])
def test_no_python_outside_html(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_respondent_scan_prunes_and_pushes(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "response_lines.parquet"))
    text = plan_text(respondent_cells(parse_respondent_lines(lines)))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in text
    assert "GreaterThan(line_no,1)" in text
    assert "modified" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text


def test_country_is_looked_up_few_times_per_line(spark, sf001):
    """Each mention of the header in the plan is a search through its names, for every line."""
    lines = spark.read.parquet(os.path.join(sf001, "response_lines.parquet"))
    text = plan_text(parse_respondent_lines(lines).select("country"))
    assert 0 < text.count("CNTRYID") <= 12
