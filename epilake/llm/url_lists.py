"""Judge captured URLs by the block lists that were in force when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY = "__entry_in_force"


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none.

    The user ends at the last ``@`` before the path, as browsers have it.
    """
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#]*@)?([^/?#:]*[^/?#:.])", 1)
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals: each holds from ``listed_at`` until the domain's next entry.

    ``entries`` has ``domain``, ``action`` (``block``, ``allow`` or ``remove``)
    and ``listed_at``. Of entries for one domain at one time, ``block`` wins over
    ``allow`` and ``allow`` over ``remove``. Entries with a null in any of the
    three are ignored, and a removal only ends the interval before it.
    """
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    one = (
        entries.select(F.lower("domain").alias("domain"), "action", "listed_at", rank.alias("rank")).dropna()
        .groupBy("domain", "listed_at").agg(F.max_by("action", "rank").alias("action"))
    )
    later = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return one.select("domain", "action", F.col("listed_at").alias("since"), later.alias("until")).where("action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``listed_domain``, ``listed_since`` and ``blocked`` to every capture.

    ``captures`` has ``url`` and ``fetched_at``. An entry covers its domain and
    all subdomains; the longest listed domain decides. Captures without an
    entry in force, without a host or with a null time are not blocked. Other
    columns stay, those with the added names are replaced, and repeated rows
    are kept.

    Hosts are first joined to the domains that cover them, each host once, and
    only then captures by host. So a common ending such as ``com`` costs as many rows
    as it has hosts, and a host without an entry takes no further part.
    """
    added = ["host", "listed_domain", "listed_since", "blocked"]
    hosted = captures.drop(*added).withColumn("host", host_of("url"))
    asked = hosted.select("host", "fetched_at").dropna().distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = validity(entries)
    in_force = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hosts = asked.select("host").distinct().withColumn("domain", F.explode(parents))
    covered = hosts.join(listed.select("domain").distinct(), "domain")
    verdicts = (
        asked.join(covered, "host").join(listed, "domain").where(in_force)
        .groupBy("host", "fetched_at").agg(F.max_by(F.struct("domain", "since", "action"), F.length("domain")).alias(ENTRY))
    )
    return (
        hosted.join(verdicts, ["host", "fetched_at"], "left")
        .withColumn("listed_domain", F.col(f"{ENTRY}.domain")).withColumn("listed_since", F.col(f"{ENTRY}.since"))
        .withColumn("blocked", F.coalesce(F.col(f"{ENTRY}.action") == "block", F.lit(False)))
        .select(*[c for c in captures.columns if c not in added], *added)
    )
