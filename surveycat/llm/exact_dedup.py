"""Exact duplicates: which documents carry the same text.

Texts are equal when they are identical after each run of ASCII white space
is replaced by one space; a null text counts as empty.  Of equal texts the
row with the smallest id stays (null ids come last; of rows that share that
id, one stays).

A few texts can make up a large part of a corpus, and a shuffle would bring
all rows of such a text to one task.  So a frequent-items sketch (the
Misra-Gries counters of ``approx_top_k``) first names the digests that may be
frequent.  Their rows are counted exactly, and the winners, at most
``FREQUENT`` rows, are broadcast: copies of frequent texts are settled where
they are read.  Every other digest is rare by the sketch's guarantee, so an
ordinary shuffle on the digest stays even.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveycat.session import checkpointed

#: Counters of the sketch: a text with more than about 1/TRACKED of all rows is sure to be found.
TRACKED = 8192
#: The most texts whose winners are broadcast.
FREQUENT = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of ASCII white space as one space."""
    plain = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def frequent_winners(rows: DataFrame) -> DataFrame:
    """``_digest, _first, _size`` of the frequent texts that really repeat, at most ``FREQUENT`` rows.

    ``rows`` has ``_digest`` and ``_rank``, a struct that sorts the rows of a text.
    """
    sketch = rows.agg(F.expr(f"approx_top_k(hex(_digest), {FREQUENT}, {TRACKED})").alias("_top"))
    named = sketch.select(F.explode("_top").alias("_top")).select(F.unhex("_top.item").alias("_digest"))
    exact = (rows.join(F.broadcast(named), "_digest", "left_semi").groupBy("_digest")
             .agg(F.min("_rank").alias("_first"), F.count("*").alias("_size")))
    return checkpointed(exact.filter("_size > 1"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_sha256`` (hex), ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the id of the row that stays for this text and
    ``group_size`` the number of rows with it.  An empty table gives no rows.
    """
    rows = checkpointed(docs.select(
        text_digest(F.col(text_col)).alias("_digest"),
        F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                 F.monotonically_increasing_id().alias("row")).alias("_rank")))
    winners = frequent_winners(rows)
    frequent = rows.join(F.broadcast(winners), "_digest")
    same = Window.partitionBy("_digest")
    rare = (rows.join(F.broadcast(winners.select("_digest")), "_digest", "left_anti")
            .withColumns({"_first": F.min("_rank").over(same), "_size": F.count("*").over(same)}))
    return frequent.unionByName(rare).select(
        F.col("_rank.id").alias(id_col), F.lower(F.hex("_digest")).alias("text_sha256"),
        F.col("_first.id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_rank.row") == F.col("_first.row")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged.

    Copies of frequent texts go before any shuffle; only what is left is
    shuffled, once.
    """
    rows = docs.select(
        F.struct(*[f"`{c}`" for c in docs.columns]).alias("_doc"), text_digest(F.col(text_col)).alias("_digest"),
        F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("_rank"))
    winners = frequent_winners(checkpointed(rows.select("_digest", "_rank")))
    left = (rows.join(F.broadcast(winners), "_digest", "left")
            .filter(F.col("_first").isNull() | (F.col("_rank") == F.col("_first"))))
    place = F.row_number().over(Window.partitionBy("_digest").orderBy("_rank"))
    return left.withColumn("_place", place).filter("_place = 1").select("_doc.*")
