"""Review lists and graph steps on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveycat.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    """A chain whose smallest name is at one end while the others fall away from it."""
    order = [0, *range(300, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(302).withColumnRenamed("id", "node")
    got = connected_components(nodes, edges)
    assert got.filter("node <= 300").agg(F.max("component")).first()[0] == 0
    assert got.filter("node = 301").first()["component"] == 301
