"""Judges page captures by dated URL lists, as the lists stood at fetch time.

A list changes over the years: a domain is added, taken off, added again.  Each
dated entry holds until the next entry for the same domain in the same list, so
the entries become validity intervals.  An as-of join then finds, for every
capture, the entries that held when it was fetched, for its host and for every
domain above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most dots that a host name can have (253 characters).
MAX_LABELS = 127


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    host = F.rtrim(F.lower(host), F.lit("."))
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it: a.b.com gives a.b.com, b.com and com."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(MAX_LABELS))),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list, domain, listed, since) into (list, domain, since, until).

    Only intervals in which the domain is listed remain; the last is open
    (``until`` is null).  ``until`` itself lies outside.  Of several entries
    at one instant, one that takes the domain off wins.  Entries with a null
    in any of these columns are void.
    """
    dated = (entries.select("list", F.lower("domain").alias("domain"), "listed", "since").dropna()
             .groupBy("list", "domain", "since").agg(F.min("listed").alias("listed")))
    later = Window.partitionBy("list", "domain").orderBy("since")
    return dated.withColumn("until", F.lead("since").over(later)).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """One row per capture with the most specific listing that held at its fetch time.

    Returns the id, ``host``, ``blocked``, ``list``, ``domain``, ``since``, and
    ``n_listings`` (all that held, on any list and domain level).  On the same
    domain the list that comes first by name is reported.  A capture with a
    null URL or time, or without a host, is not blocked.  Repeated captures
    each keep their row, also where ids repeat.

    Hosts are judged once per distinct fetch time, so a host with a third of
    all captures reaches the join in merged form.
    """
    seen = captures.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), F.col(time_col).alias("_at"))
    moments = (seen.where(F.col("host").isNotNull() & F.col("_at").isNotNull()).groupBy("host", "_at").agg(F.count(F.lit(1)))
               .select("host", "_at", F.explode(parent_domains(F.col("host"))).alias("domain")))
    held = moments.join(validity_intervals(entries), "domain").where(
        (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until"))))
    best = F.min(F.struct((-F.length("domain")).alias("depth"), "list", "domain", "since"))
    verdicts = held.groupBy("host", "_at").agg(best.alias("_best"), F.count(F.lit(1)).alias("n_listings"))
    return (seen.join(verdicts, ["host", "_at"], "left")
            .select(id_col, "host", F.col("_best").isNotNull().alias("blocked"), "_best.list", "_best.domain", "_best.since",
                    F.coalesce("n_listings", F.lit(0)).cast("long").alias("n_listings")))
