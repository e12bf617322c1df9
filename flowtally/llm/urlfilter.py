"""Filtering web captures by dated URL lists.

A list changes over time: an entry names a domain or the beginning of a URL
and says from which day on it is listed or no longer listed.  Entries become
validity intervals, and every capture is judged by the entries in force on the
day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DATE = "9999-12-31"


def clean_url(url: Column) -> Column:
    """Host and path in one form: no scheme, user, port, query or fragment, host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    bare = F.regexp_extract(bare, r"^[^?#]*", 0)
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@|:\d*$", "")
    path = F.regexp_extract(bare, r"/.*$", 0)
    return F.concat(F.lower(F.rtrim(host, F.lit("."))), F.regexp_replace(path, r"/+$", ""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to): when each pattern is listed.

    ``entries`` has ``pattern``, ``listed`` and ``day``.  An entry holds until
    the pattern's next one; of several on one day, one that lists it wins.  The
    interval includes its first day but not its last.  Entries with a null or
    without a pattern are ignored.
    """
    days = (entries.select(clean_url(F.col("pattern")).alias("pattern"), F.col("day").cast("date").alias("valid_from"),
                           "listed")
            .where(F.col("listed").isNotNull() & F.col("valid_from").isNotNull() & (F.col("pattern") != ""))
            .groupBy("pattern", "valid_from").agg(F.max("listed").alias("listed")))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return (days.withColumn("valid_to", F.coalesce(following, F.lit(MAX_DATE).cast("date")))
            .where("listed").select("pattern", "valid_from", "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a cleaned URL: its domains, and its paths from the host on."""
    host = F.regexp_extract(url, r"^[^/]*", 0)
    labels, steps = F.split(host, r"\."), F.split(url, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   day_col: str = "fetched") -> DataFrame:
    """Every capture with the list entry in force when it was fetched.

    Returns (id, url, fetched, blocked, pattern, listed_since).  A domain
    covers its subdomains, a path covers what lies below it, and the longest
    covering pattern is named.  Captures without URL or day are not blocked;
    repeated rows are judged each.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                           F.col(day_col).cast("date").alias("fetched"))
    # Captures of one URL and day share their verdict, so a busy page is looked up once.
    asked = (rows.where(F.col("url").isNotNull() & F.col("fetched").isNotNull()).select("url", "fetched").distinct()
             .withColumn("pattern", F.explode(url_patterns(clean_url(F.col("url"))))))
    active = list_intervals(entries)
    in_force = (F.col("fetched") >= F.col("valid_from")) & (F.col("fetched") < F.col("valid_to"))
    found = (asked.join(active, "pattern").where(in_force).groupBy("url", "fetched")
             .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "valid_from")).alias("hit")))
    return rows.join(found, ["url", "fetched"], "left").select(
        "id", "url", "fetched", F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.pattern").alias("pattern"), F.col("hit.valid_from").alias("listed_since"))
