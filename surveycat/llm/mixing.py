"""Mixing sources to target weights.

A document's size is its number of words (runs of characters other than ASCII
white space; a null text has none).  Sources, sorted by code point with null
last, get the weights 5, 2, 1 in turn and share the total size in that
proportion, but no source is repeated more than ``MOST_REPEATS`` times: what
exceeds that is shared among the others by weight.  A source's target over
its size is its repetition rate.  A document is emitted floor(rate) times,
plus once more with a probability equal to the fraction; the draw comes from a
hash of its id and text, so reruns agree.

Sizes are summed per source before anything is shuffled, and only that small
table is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveycat.llm.columns import drop_names, free_name
from surveycat.session import checkpointed
from surveycat.sources.sizing import bounded_broadcast

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Draws are whole numbers below this.
DRAWS = 1 << 12
PLAN = ["size", "source_size", "target", "copies", "taken"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from a table ``source, size``.

    Filling all sources at one level per weight, a source stops at ``most``
    times its size.  Sorted by the level at which they stop, those that stop
    below the final level come first, so running sums find that level.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("stop", F.col("source_size") * float(most)))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    filled = (F.coalesce(F.sum("stop").over(before), F.lit(0.0))
              + F.col("stop") / F.col("weight")
              * (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    stopped = sources.withColumn("full", filled <= F.sum("source_size").over(everything))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("stop")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(F.col("full"), F.col("stop")).otherwise(F.least(F.col("stop"), F.col("weight") * rest / open_weight))
    return stopped.select("source", "source_size", share.alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 7, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies, taken`` (words the mix takes from the document).

    Columns of ``docs`` with these names are replaced.
    """
    words = F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(DRAWS)).cast("int")
    sized = drop_names(docs, PLAN).withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))
    drawn = checkpointed(sized.select(F.col(source_col).alias("source"), draw.alias("draw"), "size")
                         .groupBy("source", "draw").agg(F.sum("size").alias("size")))
    name = free_name(sized, "rate")
    rate = F.col(name)
    rates = checkpointed(repetition_rates(drawn, seed, weights, most)).select(F.struct("*").alias(name))
    rates = bounded_broadcast(rates, F.lit(64) + F.coalesce(F.length(rate["source"]), F.lit(0)))
    return (sized.join(rates, F.col(source_col).eqNullSafe(rate["source"]), "left")
            .withColumns({"source_size": rate["source_size"], "target": rate["target"], "copies": rate["whole"] + (draw < rate["drawn"]).cast("long")})
            .withColumn("taken", F.col("copies") * F.col("size")).drop(name))


def repetition_rates(drawn: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often each source is taken, from ``source, draw, size``: ``source, source_size, target, whole, drawn``.

    All its documents are taken ``whole`` times, and those with a draw below ``drawn`` once more.
    """
    targets = checkpointed(source_targets(drawn.select("source", "size"), weights, most))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    parts = drawn.withColumnRenamed("source", "_of").join(
        bounded_broadcast(targets.withColumn("whole", F.floor(rate))), F.col("_of").eqNullSafe(F.col("source")))
    in_order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / float(1 << 53)
    taken = (F.col("missing") > 0) & (F.col("missing") > chance * F.col("size"))
    return (parts.withColumn("missing", missing).groupBy("source", "source_size", "target", "whole")
            .agg(F.max(F.when(taken, F.col("draw") + 1).otherwise(0)).alias("drawn")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 7, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_mix`` says, columns unchanged."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    plan = plan_mix(whole, "id", "text", "source", seed, weights, most)
    return (plan.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
