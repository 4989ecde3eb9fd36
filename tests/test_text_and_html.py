"""Unit cases for field splitting, text cleanup and HTML item extraction."""

from __future__ import annotations

import tracemalloc

from pyspark.sql import functions as F

from surveycat.functions.text import (
    clean_value_labels,
    combine_references,
    expand_abbreviation,
    fallback_if_blank,
    split_delimited,
)

# Questionnaire snippets made up for these tests.
LAYOUT_1 = """
<div class="itemGroup">
  <span class="questionCode"> [T_Q1] </span>
  <p class="questionText">Do you <b>cycle</b> to work?</p>
  <table class="responseTable">
    <tr><td class="label_answer">01</td><td>Yes</td><td>skip</td></tr>
    <tr><td class="label_answer">02</td><td>No</td></tr>
    <tr><td class="label_answer">01</td><td>Always</td></tr>
    <tr><td class="label_answer">03</td><td> </td></tr>
  </table>
  <span class="routingID">R1</span><span class="routing">if T_Q10 = 1</span>
</div>
<div class="itemGroup"><p class="questionText">No name, so dropped</p></div>
"""

LAYOUT_2 = """
<div class="itemGroup" id="T2_Q1a">
  <table><tr><td>Question</td><td>F&auml;hrst du Rad?</td></tr></table>
  <table class="responseTable">
    <tr><td class="label_answer">01</td><td>x</td><td>Ja</td></tr>
  </table>
  <span class="routingID">R9</span>
</div>
"""


def test_split_keeps_quotes_empties_and_separators(spark):
    rows = [('a,"b, c",,"say ""hi""",',), (';x;"y;z"',)]
    df = spark.createDataFrame(rows, "line string")
    out = df.select(split_delimited(F.col("line"), ",").alias("c"),
                    split_delimited(F.col("line"), ";").alias("s")).collect()
    assert out[0]["c"] == ["a", "b, c", "", 'say "hi"', ""]
    assert out[1]["s"] == ["", "x", "y;z"]


def test_value_label_cleanup(spark):
    df = spark.createDataFrame([("c(Yes = 1, No = 2)",), ("c(A = 1, B = 6)",), ("numeric(0)",), (None,)], "v string")
    got = [r[0] for r in df.select(clean_value_labels(F.col("v"))).collect()]
    assert got == ["Yes = 1, No =2", "A = 1, B = 6)", "Numeric", None]


def test_abbreviation_whole_words_only(spark):
    df = spark.createDataFrame([("CBA route, not CBAX or xCBA",)], "v string")
    got = df.select(expand_abbreviation(F.col("v"), "CBA", "Computer-based assessment")).first()[0]
    assert got == "CBA (Computer-based assessment) route, not CBAX or xCBA"


def test_references_single_space(spark):
    df = spark.createDataFrame([(None, None), ("a", "X")], "r string, c string")
    out = df.select(combine_references(F.col("r"), F.col("c")).alias("x")).withColumn(
        "y", fallback_if_blank(F.col("x"), F.lit("X"))).collect()
    assert [(r["x"], r["y"]) for r in out] == [(" ", " "), ("a X", "a X")]
