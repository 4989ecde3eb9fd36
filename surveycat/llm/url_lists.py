"""URL filters with dated lists: was this page on a list when it was fetched?

A list changes over time.  Its dated changes become intervals in which an
entry is valid, and every capture is joined as of its fetch time to the entries
valid then.  An entry is a domain, which covers its subdomains, or a host with a
path, which covers what lies below it.

A capture asks for the domains and paths its URL stands under, so the join is
on equal keys; captures of one host that make up much of the crawl are split by
adaptive execution.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveycat.llm.columns import drop_names, free_name


def url_keys(url: Column) -> Column:
    """The domains and host-with-path prefixes a URL stands under; none if it has no host."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^?#]*)", 1)
    names = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda f: f != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    below = F.transform(F.filter(F.sequence(F.lit(0), F.size(folders)), lambda k: k > 0),
                        lambda k: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, k), "/")))
    return F.when(F.length(host) > 0, F.concat(domains, below)).otherwise(F.array().cast("array<string>"))


def valid_intervals(changes: DataFrame) -> DataFrame:
    """``list, entry, valid_from, valid_to`` from dated changes ``list, entry, action, changed_at``.

    ``action`` is ``add`` or ``remove``; of changes at one time the removal
    counts.  ``valid_to`` is exclusive, and null while the entry stands.
    Changes without entry or time are left out.  Hosts are read in lower case;
    paths keep theirs, as they do in ``url_keys``.
    """
    host = F.substring_index("entry", "/", 1)
    entry = F.concat(F.lower(host), F.rtrim(F.substr("entry", F.length(host) + 1), F.lit("/")))
    dated = changes.filter("entry IS NOT NULL AND changed_at IS NOT NULL").withColumn("entry", entry)
    later = Window.partitionBy("list", "entry").orderBy("changed_at", "action")
    return (dated.withColumn("valid_to", F.lead("changed_at").over(later)).filter("action = 'add'")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
            .filter("valid_to IS NULL OR valid_from < valid_to"))


def check_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed``, the sorted ``list, entry`` pairs valid at fetch time, and ``blocked``.

    A capture without URL or time is on no list.  Columns with the new names
    are replaced.
    """
    asked = (captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("time"))
             .filter("url IS NOT NULL AND time IS NOT NULL").distinct())
    entries = valid_intervals(changes)
    wanted = asked.select("url", "time", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = (F.col("time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    hits = (wanted.alias("w").join(entries.alias("e"), (F.col("w.entry") == F.col("e.entry")) & active)
            .groupBy("url", "time").agg(F.sort_array(F.collect_set(F.struct("e.list", "e.entry"))).alias("listed")))
    nothing = F.array().cast("array<struct<list:string,entry:string>>")
    rest = drop_names(captures, ["listed", "blocked"])
    url, time = free_name(rest, "asked_url"), free_name(rest, "asked_time")
    return (rest.join(hits.withColumnsRenamed({"url": url, "time": time}), (F.col(url_col) == F.col(url)) & (F.col(time_col) == F.col(time)), "left")
            .drop(url, time).withColumn("listed", F.coalesce("listed", nothing)).withColumn("blocked", F.size("listed") > 0))
