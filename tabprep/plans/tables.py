"""Set operations, joins and reports across the quote, outcome and agency tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import utc_date
from tabprep.operators.metrics import latest_labels
from tabprep.sources.io import list_folders, new_folder, path_exists, qualified, read_table, table_path, work_root, write_marker, write_table


def union_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without the label stacked on the scoring rows by column name, with an origin column."""
    train = read_table(spark, tables_dir, "quote_train").drop("converted").withColumn("origin", F.lit("train"))
    score = read_table(spark, tables_dir, "quote_score").withColumn("origin", F.lit("score"))
    stacked = train.unionByName(score)
    path = write_table(stacked, new_folder(spark, "union_tables"))
    return spark.read.parquet(path).select("origin", "quote_id")


def rows_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome events whose quote is among the scoring quotes: a semi join, never multiplied by repeats."""
    outcomes = read_table(spark, tables_dir, "quote_outcomes")
    ids = read_table(spark, tables_dir, "quote_score").select("quote_id")
    return outcomes.join(ids, "quote_id", "left_semi").select(outcomes.columns)


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring quotes joined to the label of their latest decisive outcome; the labelled table is written."""
    score = read_table(spark, tables_dir, "quote_score")
    labels = latest_labels(read_table(spark, tables_dir, "quote_outcomes")).withColumnRenamed("label", "converted")
    labelled = score.join(labels, "quote_id", "inner")
    path = write_table(labelled, new_folder(spark, "attach_labels"))
    return spark.read.parquet(path).select("quote_id", "converted")


def clean_status(column: str) -> Column:
    """A status without white space around it, in small letters."""
    return F.lower(F.btrim(F.col(column), F.lit(" \t\n\r\x0b\x0c")))


def current_outcomes(events: DataFrame) -> DataFrame:
    """Per quote, its current outcome from a set of events; order-free and idempotent.

    The current event is the latest (recorded_at, then outcome_id) among those
    with a decisive converted, else the latest pending one. Status is trimmed
    and lower-cased; events counts distinct outcome ids.
    """
    decisive = F.col("converted").isNotNull()
    rank = F.struct(decisive.alias("d"), F.col("recorded_at").alias("t"), F.col("outcome_id").alias("o"))
    best = F.max_by(F.struct("outcome_id", "converted", "status", "recorded_at"), rank)
    return events.groupBy("quote_id").agg(best.alias("b"), F.count_distinct("outcome_id").alias("events")).select(
        "quote_id", "b.outcome_id", "b.converted", clean_status("b.status").alias("status"), "b.recorded_at", "events"
    )


def merge_outcomes(current: DataFrame, merged: DataFrame, events: DataFrame) -> DataFrame:
    """The next version of a current-outcome table: new quotes are added, older outcomes replaced by newer ones.

    ``merged`` holds the ``outcome_id`` of every event already in ``current``; those are left out, so merging events
    again changes nothing. Only the new events are aggregated; each quote then has two rows at most.
    """
    fresh = current_outcomes(events.join(merged.select("outcome_id"), "outcome_id", "left_anti"))
    rank = F.struct(F.col("converted").isNotNull(), "recorded_at", "outcome_id")
    best = F.max_by(F.struct("outcome_id", "converted", "status", "recorded_at"), rank)
    both = current.unionByName(fresh).groupBy("quote_id").agg(best.alias("b"), F.sum("events").alias("events"))
    return both.select("quote_id", "b.*", "events")


class OutcomeVersions:
    """The current-outcome table as numbered versions under one folder.

    Each version has the whole table, the ids of the events that it took in, and a marker that is written last. A run that is
    cut off leaves a version without a marker, which nobody reads.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home

    def complete(self) -> list[int]:
        numbers = [int(f.rpartition("/")[2]) for f in list_folders(self.spark, self.home)]
        return sorted(n for n in numbers if path_exists(self.spark, f"{self.home}/{n}/complete"))

    def current(self) -> DataFrame | None:
        done = self.complete()
        return self.spark.read.parquet(f"{self.home}/{done[-1]}/outcomes") if done else None

    def merge(self, events: DataFrame) -> DataFrame:
        """The current table after these events; only those that no version has seen are merged."""
        done = self.complete()
        empty = self.spark.createDataFrame([], current_outcomes(events).schema)
        merged = self.spark.read.parquet(*(f"{self.home}/{n}/events" for n in done)) if done else empty
        new = events.join(merged.select("outcome_id"), "outcome_id", "left_anti")
        if done and new.isEmpty():
            return self.current()
        every = [int(f.rpartition("/")[2]) for f in list_folders(self.spark, self.home)]
        path = f"{self.home}/{max(every, default=0) + 1}"
        write_table(merge_outcomes(self.current() if done else empty, merged, events), f"{path}/outcomes")
        write_table(new.select("outcome_id").distinct(), f"{path}/events")
        write_marker(self.spark, f"{path}/complete")
        return self.current()


def upsert_quote_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current outcome of every quote, after merging the events that have arrived since the last call for these tables."""
    source = qualified(spark, table_path(tables_dir, "quote_outcomes"))
    home = os.path.join(work_root(spark), "tabprep", "outcomes", hashlib.sha1(source.encode()).hexdigest()[:16])
    return OutcomeVersions(spark, home).merge(read_table(spark, tables_dir, "quote_outcomes"))


def agency_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled quotes, conversions and rate per agency region and channel (NULLs as values)."""
    quotes = (
        read_table(spark, tables_dir, "quote_train").select("quote_id", "agency_id", "converted")
        .where(F.col("converted").isNotNull()).dropDuplicates(["quote_id"])
    )
    # agencies is a fixed lookup of a few hundred rows
    agencies = read_table(spark, tables_dir, "agencies").select("agency_id", "region", "channel")
    j = quotes.join(agencies, "agency_id", "left")
    return j.groupBy("region", "channel").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("converted") == 1).alias("conversions")
    ).withColumn("rate", F.col("conversions") / F.col("quotes"))


def top_agencies_by_quotes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k agencies with the most distinct quotes, with conversion rate over labelled quotes."""
    quotes = (
        read_table(spark, tables_dir, "quote_train").select("quote_id", "agency_id", "converted")
        .where(F.col("agency_id").isNotNull()).dropDuplicates(["quote_id"])
    )
    per = quotes.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.col("converted") == 1).alias("conversions"),
        F.count(F.col("converted")).alias("_labelled"),
    )
    top = per.orderBy(F.col("quotes").desc(), F.col("agency_id").asc()).limit(k)
    # at most k rows: a bounded global window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("quotes").desc(), F.col("agency_id").asc())).cast("int"))
    names = read_table(spark, tables_dir, "agencies").select("agency_id", "agency_name")
    return ranked.join(names, "agency_id", "left").select(
        "rank", "agency_id", "agency_name", "quotes", "conversions",
        F.try_divide(F.col("conversions").cast("double"), F.col("_labelled").cast("double")).alias("rate"),
    )


def agency_record_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring quote with its agency's decided quotes and conversions, as known when the day of the quote began.

    An outcome counts from the day after it was recorded, until a later one replaces it. What changes on a day is summed by
    agency first, so running totals have one row for each agency and day. The feature table is written.
    """
    quotes = read_table(spark, tables_dir, "quote_score").select("quote_id", "agency_id", "quote_date").dropDuplicates(["quote_id"])
    events = read_table(spark, tables_dir, "quote_outcomes").where(F.col("converted").isNotNull())
    daily = events.groupBy("quote_id", F.date_add(utc_date(F.col("recorded_at")), 1).alias("day")).agg(F.max_by("converted", F.struct("recorded_at", "outcome_id")).alias("converted"))
    before = F.lag("converted").over(Window.partitionBy("quote_id").orderBy("day"))
    changes = daily.select("quote_id", "day", F.when(before.isNull(), 1).otherwise(0).alias("decided"), (F.col("converted") - F.coalesce(before, F.lit(0))).alias("conversions"))
    by_agency = changes.join(quotes.select("quote_id", "agency_id"), "quote_id").select("agency_id", "day", "decided", "conversions")
    asked = quotes.select("agency_id", F.col("quote_date").alias("day"), F.lit(0).alias("decided"), F.lit(0).alias("conversions"))
    days = by_agency.union(asked).where(F.col("agency_id").isNotNull()).groupBy("agency_id", "day").agg(F.sum("decided").alias("d"), F.sum("conversions").alias("c"))
    so_far = Window.partitionBy("agency_id").orderBy("day")
    record = days.select("agency_id", F.col("day").alias("quote_date"), F.sum("d").over(so_far).alias("decided"), F.sum("c").over(so_far).alias("conversions"))
    known = quotes.join(record, ["agency_id", "quote_date"], "left").select(
        "quote_id", "agency_id", F.coalesce("decided", F.lit(0)).alias("decided"), F.coalesce("conversions", F.lit(0)).alias("conversions")
    )
    rate = F.try_divide(F.col("conversions").cast("double"), F.col("decided").cast("double"))
    return spark.read.parquet(write_table(known.withColumn("rate", rate), new_folder(spark, "agency_record_as_known")))


def follow_up_list(spark: SparkSession, tables_dir: str, model: str = "lr_champion", k: int = 20) -> DataFrame:
    """For each active agency, its k undecided quotes that are most likely to be bought, best first.

    A quote counts with the model's latest score. The list is written with a folder for each agency.
    """
    decided = read_table(spark, tables_dir, "quote_outcomes").where(F.col("converted").isNotNull()).select("quote_id")
    agencies = read_table(spark, tables_dir, "agencies").where("active").select("agency_id", "agency_name")
    quotes = read_table(spark, tables_dir, "quote_score").select("quote_id", "agency_id", "quote_date").dropDuplicates(["quote_id"])
    log = read_table(spark, tables_dir, "score_log").where((F.col("model_name") == model) & F.col("p1").isNotNull())
    scores = log.groupBy("quote_id").agg(F.max_by("p1", F.struct("scored_at", "run_id")).alias("p1"))
    open_quotes = quotes.join(decided, "quote_id", "left_anti").join(scores, "quote_id").join(agencies, "agency_id")
    # a limit on the row number lets each task drop all but its own best k of an agency before the shuffle
    best = Window.partitionBy("agency_id").orderBy(F.desc("p1"), F.desc("quote_date"), "quote_id")
    ranked = open_quotes.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ranked = ranked.select("agency_id", "rank", "agency_name", "quote_id", "quote_date", "p1")
    path = new_folder(spark, "follow_up_list")
    ranked.write.partitionBy("agency_id").parquet(path)
    return spark.read.schema(ranked.schema).parquet(path).select(ranked.columns)


# --------------------------------------------------------------------------- reference SQL

UNION_TABLES_SQL = """
SELECT 'train' AS origin, quote_id FROM quote_train UNION ALL SELECT 'score' AS origin, quote_id FROM quote_score"""

ROWS_BY_ID_SQL = """
SELECT * FROM quote_outcomes WHERE quote_id IN (SELECT quote_id FROM quote_score)"""

_LABELS = """lab AS (
  SELECT quote_id, converted FROM (
    SELECT quote_id, converted,
           row_number() OVER (PARTITION BY quote_id ORDER BY recorded_at DESC, outcome_id DESC) AS rn
    FROM quote_outcomes WHERE converted IS NOT NULL) WHERE rn = 1)"""

ATTACH_LABELS_SQL = f"WITH {_LABELS} SELECT s.quote_id, lab.converted FROM quote_score s JOIN lab USING (quote_id)"

UPSERT_QUOTE_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT * FROM quote_outcomes),
r AS (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY converted IS NOT NULL DESC, recorded_at DESC, outcome_id DESC) AS rn,
             count(DISTINCT outcome_id) OVER (PARTITION BY quote_id) AS events FROM e)
SELECT quote_id, outcome_id, converted, lower(trim(status)) AS status, recorded_at, events FROM r WHERE rn = 1"""

AGENCY_CONVERSION_REPORT_SQL = """
WITH q AS (SELECT DISTINCT quote_id, agency_id, converted FROM quote_train WHERE converted IS NOT NULL)
SELECT a.region, a.channel, count(*) AS quotes, count(*) FILTER (WHERE converted = 1) AS conversions,
       count(*) FILTER (WHERE converted = 1) / count(*) AS rate
FROM q LEFT JOIN agencies a USING (agency_id) GROUP BY a.region, a.channel"""

TOP_AGENCIES_BY_QUOTES_SQL = """
WITH q AS (SELECT DISTINCT quote_id, agency_id, converted FROM quote_train WHERE agency_id IS NOT NULL),
p AS (SELECT agency_id, count(*) AS quotes, count(*) FILTER (WHERE converted = 1) AS conversions, count(converted) AS labelled
      FROM q GROUP BY agency_id),
r AS (SELECT *, row_number() OVER (ORDER BY quotes DESC, agency_id ASC) AS rk FROM p)
SELECT CAST(rk AS INTEGER) AS rank, r.agency_id, a.agency_name, quotes, conversions,
       CASE WHEN labelled > 0 THEN conversions / labelled END AS rate
FROM r LEFT JOIN agencies a USING (agency_id) WHERE rk <= 10"""


AGENCY_RECORD_AS_KNOWN_SQL = """
WITH q AS (SELECT DISTINCT quote_id, agency_id, quote_date FROM quote_score),
e AS (SELECT DISTINCT o.quote_id, agency_id, outcome_id, converted, recorded_at FROM quote_outcomes o JOIN q USING (quote_id) WHERE converted IS NOT NULL),
k AS (SELECT q.quote_id, e.quote_id AS other, arg_max(converted, (recorded_at, outcome_id)) AS outcome
      FROM q JOIN e ON e.agency_id = q.agency_id AND (recorded_at AT TIME ZONE 'UTC') < q.quote_date GROUP BY q.quote_id, e.quote_id),
s AS (SELECT quote_id, count(*) AS decided, count(*) FILTER (WHERE outcome = 1) AS conversions FROM k GROUP BY quote_id)
SELECT quote_id, agency_id, coalesce(decided, 0) AS decided, coalesce(conversions, 0) AS conversions, conversions / decided AS rate FROM q LEFT JOIN s USING (quote_id)"""

FOLLOW_UP_LIST_SQL = """
WITH s AS (SELECT quote_id, p1 FROM score_log WHERE model_name = 'lr_champion' AND p1 IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY scored_at DESC, run_id DESC) = 1),
q AS (SELECT DISTINCT quote_id, agency_id, quote_date FROM quote_score
      WHERE quote_id NOT IN (SELECT quote_id FROM quote_outcomes WHERE converted IS NOT NULL))
SELECT agency_id, CAST(row_number() OVER (PARTITION BY agency_id ORDER BY p1 DESC, quote_date DESC, quote_id) AS INTEGER) AS rank,
       agency_name, quote_id, quote_date, p1
FROM q JOIN s USING (quote_id) JOIN agencies USING (agency_id) WHERE active QUALIFY rank <= 20"""
