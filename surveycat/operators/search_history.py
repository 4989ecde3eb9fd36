"""What past searches tell: variables that are new since, and corrections for terms without hits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveycat.columns import SEARCH_COLUMNS
from surveycat.operators import search as sr
from surveycat.operators.similar import near_spellings, words
from surveycat.session import checkpointed

WORD = r"[\p{L}\p{Nd}_]+"


def with_current_snapshot(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the ``snapshot_id`` that was current at ``requested_at``; null if none had been saved yet.

    A snapshot is saved when its last row is, and holds until the next one.  Snapshots meet
    requests on the days they hold, so each request is compared only with the snapshots of its day.
    """
    saved = (snapshots.groupBy("snapshot_id").agg(F.max("saved_at").alias("saved_at"))
             .groupBy("saved_at").agg(F.max("snapshot_id").alias("snapshot_id")))
    until = F.lead("saved_at").over(Window.orderBy("saved_at"))  # one row per build
    last = requests.agg(F.max("requested_at").alias("last_request"))
    days = F.sequence(F.to_date("saved_at"), F.to_date(F.greatest("saved_at", F.coalesce("until", "last_request"))))
    held = (saved.withColumn("until", until).join(F.broadcast(last))  # one row
            .select("snapshot_id", "saved_at", "until", F.explode(days).alias("day")))
    current = ((F.to_date("requested_at") == F.col("day")) & (F.col("saved_at") <= F.col("requested_at"))
               & (F.col("until").isNull() | (F.col("requested_at") < F.col("until"))))
    return requests.join(held, current, "left").drop("saved_at", "until", "day")


def name_changes(snapshots: DataFrame) -> DataFrame:
    """Where names come and go: ``variable, available_only, snapshot_id, change``.

    Snapshots are taken by id; ``change`` is 1 for the first snapshot of a run that shows the name and -1
    for the first one after it, so a snapshot shows a name if the changes up to it add up to 1.
    """
    builds = Window.orderBy("snapshot_id")  # one row per build
    numbered = checkpointed(snapshots.select("snapshot_id").distinct().withColumn("build", F.row_number().over(builds)))
    shown = (snapshots.join(F.broadcast(numbered), "snapshot_id").groupBy("variable")
             .agg(F.collect_set("build").alias("all"), F.collect_set(F.when(sr.available_ok(), F.col("build"))).alias("available")))
    runs = shown.select("variable", F.inline(F.array(F.struct(F.lit(False).alias("available_only"), F.col("all").alias("builds")),
                                                     F.struct(F.lit(True).alias("available_only"), F.col("available").alias("builds")))))
    after = F.transform("builds", lambda b: b + 1)
    moves = F.concat(F.transform(F.array_except("builds", after), lambda b: F.struct(b.alias("build"), F.lit(1).alias("change"))),
                     F.transform(F.array_except(after, "builds"), lambda b: F.struct(b.alias("build"), F.lit(-1).alias("change"))))
    # What follows the last snapshot has no number and goes.
    return runs.select("variable", "available_only", F.inline(moves)).join(F.broadcast(numbered), "build").drop("build")


def new_hits_since_search(log: DataFrame, catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per valid request: variables it finds today (``hits``), and those its catalog couldn't show (``new_hits``).

    A snapshot shows a name that one of its rows has; with the availability switch on, one of
    these rows must hold data.  Requests before the first snapshot have null ``new_hits``.

    Searches meet only the changes between snapshots, whose running total says how many of
    a search's names each snapshot shows.
    """
    positioned = sr.with_display_positions(catalog)
    requests = sr.normalize_requests(sr.dedupe_requests(log)).select("request_id", "requested_at", *sr.PARAMS)
    dated = checkpointed(with_current_snapshot(requests, snapshots).drop("requested_at"))
    searches = checkpointed(sr.resolve_requests(dated.select(*sr.PARAMS).distinct(), positioned).filter("valid")
                            .withColumn("search", F.monotonically_increasing_id()))
    finding = checkpointed(searches.select("search", "available_only", F.explode("rows").alias("cat_pos"))
                           .join(positioned.select("cat_pos", "variable"), "cat_pos")
                           .groupBy("variable", "available_only").agg(F.collect_set("search").alias("searches")))
    hits = finding.select(F.explode("searches").alias("search")).groupBy("search").agg(F.count("*").alias("hits"))
    # Stored snapshots are far larger than their files, so neither side is sent whole to every task.
    changes = (finding.hint("merge").join(name_changes(snapshots), ["variable", "available_only"])
               .select(F.explode("searches").alias("search"), "snapshot_id", "change")
               .groupBy("search", "snapshot_id").agg(F.sum("change").alias("change")))
    made = dated.join(searches.select("search", *sr.PARAMS), sr.PARAMS).select("request_id", "search", "snapshot_id")
    asked = made.filter("snapshot_id IS NOT NULL").select("search", "snapshot_id", F.lit(0).cast("long").alias("change")).distinct()
    so_far = Window.partitionBy("search").orderBy("snapshot_id")  # at most one row per build
    known = (changes.unionByName(asked).groupBy("search", "snapshot_id").agg(F.sum("change").alias("change"))
             .select("search", "snapshot_id", F.sum("change").over(so_far).alias("known")))
    found = F.coalesce("hits", F.lit(0))
    return (made.join(hits, "search", "left").join(known, ["search", "snapshot_id"], "left")
            .select("request_id", "snapshot_id", found.alias("hits"),
                    F.when(F.col("snapshot_id").isNotNull(), found - F.coalesce("known", F.lit(0))).alias("new_hits")))


def catalog_words(catalog: DataFrame) -> DataFrame:
    """The lower-cased words of all searched columns with the number of catalog rows that hold each."""
    each = [F.coalesce(words(F.col(c), WORD), F.array().cast("array<string>")) for c in SEARCH_COLUMNS]
    return (catalog.select(F.explode(reduce(F.array_union, each)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("catalog_rows")))


def search_suggestions(log: DataFrame, catalog: DataFrame, most: int = 2) -> DataFrame:
    """Logged terms that find nothing, with the catalog words at most ``most`` edits away.

    Fewer than half of a term's characters may change.  A term without such words has one
    row with null ``word``.  ``searches`` counts the term's requests.
    """
    terms = log.filter("term != ''").groupBy("term").agg(F.count_distinct("request_id").alias("searches"))
    hits = sr.pattern_hits(terms.select(F.col("term").alias("pattern")), sr.with_display_positions(catalog))
    failed = checkpointed(terms.join(hits.filter("NOT valid OR size(hits) = 0").select(F.col("pattern").alias("term")), "term"))
    known = checkpointed(catalog_words(catalog))
    spelled = near_spellings(failed.select(F.lower("term").alias("text")).distinct(), known.select("word"), most)
    close = (F.lower("term") == F.col("text")) & (2 * F.col("distance") < F.length("term"))
    return (failed.join(spelled, close, "left").join(known, "word", "left")
            .select("term", "word", "distance", "catalog_rows", "searches"))
