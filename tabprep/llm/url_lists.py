"""Judges web captures by allow and block lists as they stood when the page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEVER = "timestamp'9999-12-31 00:00:00'"


def valid_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries as intervals: an entry holds until the next one of its list for the same pattern.

    ``entries``: ``list_name``, ``pattern``, ``listed_at`` and ``verdict`` (``block``, ``allow``, or ``remove``, which
    only ends the one before). Of entries with one date the last by verdict holds. Rows with a null are left out.
    """
    rows = entries.select("list_name", F.lower(F.trim("pattern")).alias("pattern"), "listed_at", "verdict").dropna()
    latest = rows.groupBy("list_name", "pattern", "listed_at").agg(F.max("verdict").alias("verdict"))
    after = F.lead("listed_at").over(Window.partitionBy("list_name", "pattern").orderBy("listed_at"))
    intervals = latest.withColumn("until", F.coalesce(after, F.expr(NEVER))).where("verdict <> 'remove'")
    return intervals.select("list_name", "pattern", "verdict", F.col("listed_at").alias("since"), "until")


def patterns_of(url: str) -> F.Column:
    """Every pattern that covers a URL: its host, the domains above it, and the host with each leading part of the path."""
    plain = f"regexp_replace(lower(trim({url})), '^[a-z][a-z0-9+.-]*://|[?#].*$', '')"
    host = f"regexp_replace(regexp_extract({plain}, '^([^/]*)', 1), '^.*@|:[0-9]*$|[.]$', '')"
    path = f"filter(split(regexp_extract({plain}, '^[^/]*/(.*)$', 1), '/'), x -> x <> '')"
    domains = "transform(sequence(1, size(split(host, '[.]'))), n -> array_join(slice(split(host, '[.]'), n, 999), '.'))"
    pages = "transform(filter(sequence(0, size(path)), n -> n > 0), n -> concat(host, '/', array_join(slice(path, 1, n), '/')))"
    return F.expr(f"transform(array({host}), host -> transform(array({path}), path -> array_distinct(concat({domains}, {pages})))[0])[0]")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per capture: ``id_col``, ``blocked``, ``n_active`` (entries that covered it) and ``pattern``, ``list_name``, ``since`` of the one that decided.

    ``captures`` has ``id_col``, ``url`` and ``fetched_at``. The longest active pattern decides; of equals, ``block``
    does. Without an active entry, and with a null URL or time, a capture isn't blocked. Rows that repeat id, URL and
    time come out once. Other columns are ignored.

    Captures meet intervals in an equi-join on the pattern, which Spark splits where a host has very many captures.
    """
    capture = [F.col(id_col).alias("id"), "url", "fetched_at"]
    keyed = captures.select(*capture, F.explode_outer(patterns_of("url")).alias("key")).distinct()
    active = (F.col("key") == F.col("pattern")) & (F.col("fetched_at") >= F.col("since")) & (F.col("fetched_at") < F.col("until"))
    met = keyed.join(valid_intervals(entries), active, "left")
    best = F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("size"), "verdict", "pattern", "list_name", "since"))
    out = met.groupBy("id", "url", "fetched_at").agg(F.max(best).alias("best"), F.count("pattern").alias("n_active"))
    return out.select(F.col("id").alias(id_col), F.coalesce(F.col("best.verdict") == "block", F.lit(False)).alias("blocked"), "n_active", "best.pattern", "best.list_name", "best.since")
