"""Structured Streaming jobs: scoring, outcome upserts and feed monitors.

Every job reads its table as a file stream with a declared schema and keeps its
progress and state in a checkpoint folder, so a stopped query restarts where
it left off. Aggregating jobs run in update mode; each micro-batch's updated
rows go to an *update log*, and the current table is the latest logged row per
key. A batch that runs again after a stop counts once, and snapshots keep the
log short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabprep.functions.columns import long_strings, q, utc_date
from tabprep.functions.roles import QUOTE_ID, STD_ID, ColumnRoles
from tabprep.operators import metrics as M
from tabprep.plans.tables import clean_status
from tabprep.plans.workflow import saved_bundle
from tabprep.sources.io import new_folder, path_exists, read_table, stream_path, table_path
from tabprep.sources.schemas import QUOTE_OUTCOMES, SCORE_LOG, quote_schema
from tabprep.streaming.update_log import BATCH, UpdateLog

def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(spark, path))


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_update_log(agg: DataFrame, log: UpdateLog, checkpoint: str, once: bool = True) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.append)
    return (w.trigger(availableNow=True) if once else w).start()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_folder(spark, "streams", name)
    return f"{base}/checkpoint", f"{base}/table"


# --------------------------------------------------------------------------- outcome upserts

def outcome_updates(events: DataFrame) -> DataFrame:
    """Streaming per-quote state: the current event and the set of outcome ids seen (bounded per quote)."""
    decisive = F.col("converted").isNotNull()
    rank = F.struct(decisive.alias("d"), F.col("recorded_at").alias("t"), F.col("outcome_id").alias("o"))
    best = F.max_by(F.struct("outcome_id", "converted", "status", "recorded_at"), rank)
    return events.groupBy("quote_id").agg(best.alias("b"), F.collect_set("outcome_id").alias("ids")).select(
        "quote_id", "b.outcome_id", "b.converted", clean_status("b.status").alias("status"), "b.recorded_at",
        F.size("ids").cast("long").alias("events"),
    )


OUTCOME_TABLE = T.StructType([
    T.StructField("quote_id", T.LongType()), T.StructField("outcome_id", T.LongType()), T.StructField("converted", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("recorded_at", T.TimestampType()), T.StructField("events", T.LongType()),
])


def upsert_outcomes_stream(spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None) -> StreamingQuery:
    events = read_stream(spark, source, QUOTE_OUTCOMES, max_files)
    return start_update_log(outcome_updates(events), UpdateLog(table, ["quote_id"]), checkpoint)


def stream_upsert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, table = _folders(spark, "upsert_outcomes")
    run_available(upsert_outcomes_stream(spark, table_path(tables_dir, "quote_outcomes"), checkpoint, table))
    return UpdateLog(table, ["quote_id"]).current(spark, OUTCOME_TABLE)


# --------------------------------------------------------------------------- daily outcome counts

DAILY_TABLE = T.StructType([T.StructField("day", T.DateType()), T.StructField("status", T.StringType()), T.StructField("events", T.LongType())])


def daily_outcomes_stream(spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None) -> StreamingQuery:
    """Distinct events per UTC day and normalised status; no watermark, so late events always count."""
    events = read_stream(spark, source, QUOTE_OUTCOMES, max_files).dropDuplicates(["outcome_id"])
    agg = events.groupBy(utc_date(F.col("recorded_at")).alias("day"), clean_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return start_update_log(agg, UpdateLog(table, ["day", "status"]), checkpoint)


def stream_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, table = _folders(spark, "daily_outcomes")
    run_available(daily_outcomes_stream(spark, table_path(tables_dir, "quote_outcomes"), checkpoint, table))
    return UpdateLog(table, ["day", "status"]).current(spark, DAILY_TABLE)


# --------------------------------------------------------------------------- null monitor

def null_monitor_stream(spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None) -> StreamingQuery:
    """Running NULL counts of every column of the scoring feed, one wide row of state."""
    schema = quote_schema(labelled=False)
    rows = read_stream(spark, source, schema, max_files)
    agg = rows.agg(*[F.count_if(q(f.name).isNull()).alias(f.name) for f in schema.fields])
    return start_update_log(agg, UpdateLog(table, []), checkpoint)


def stream_null_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, table = _folders(spark, "null_monitor")
    run_available(null_monitor_stream(spark, table_path(tables_dir, "quote_score"), checkpoint, table))
    schema = quote_schema(labelled=False)
    wide = UpdateLog(table, []).current(spark, T.StructType([T.StructField(f.name, T.LongType()) for f in schema.fields]))
    args = ", ".join(f"'{f.name}', `{f.name}`" for f in schema.fields)
    long = wide.selectExpr(f"stack({len(schema.fields)}, {args}) AS (column_name, null_count)")
    return long.where(F.col("null_count") > 0)


# --------------------------------------------------------------------------- unseen levels

UNSEEN_TABLE = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("first_quote_date", T.DateType()),
])


def unseen_levels_stream(
    spark: SparkSession, source: str, train: DataFrame, checkpoint: str, table: str, max_files: int | None = None
) -> StreamingQuery:
    """Scoring levels absent from training: a stream-static anti join, then running counts per level."""
    roles = ColumnRoles.of(train)
    schema = quote_schema(labelled=False)
    cols = [c for c in roles.categorical if c in schema.fieldNames()]
    known = long_strings(train, cols).where(F.col("value").isNotNull()).distinct()
    rows = read_stream(spark, source, schema, max_files)
    levels = long_strings(rows, cols, keep=["quote_date"]).where(F.col("value").isNotNull())
    unseen = levels.join(known, ["column_name", "value"], "left_anti")
    agg = unseen.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"), F.min("quote_date").alias("first_quote_date"))
    return start_update_log(agg, UpdateLog(table, ["column_name", "value"]), checkpoint)


def stream_unseen_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, table = _folders(spark, "unseen_levels")
    train = read_table(spark, tables_dir, "quote_train")
    run_available(unseen_levels_stream(spark, table_path(tables_dir, "quote_score"), train, checkpoint, table))
    return UpdateLog(table, ["column_name", "value"]).current(spark, UNSEEN_TABLE)


# --------------------------------------------------------------------------- production scorecard

SCORECARD_EVENTS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("quote_id", T.LongType()), T.StructField("model_name", T.StringType()),
    T.StructField("p1", T.DoubleType()), T.StructField("scored_at", T.TimestampType()), T.StructField("run_id", T.LongType()),
    T.StructField("outcome_id", T.LongType()), T.StructField("converted", T.IntegerType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for f in SCORECARD_EVENTS.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


#: A quote that has an outcome: its label, and its class-1 probability from each run and model.
SCORED_QUOTE = "quote_id bigint, label int, scores array<struct<run_id: bigint, model_name: string, p1: double>>"


def scored_quotes(events: DataFrame) -> DataFrame:
    """Streaming per-quote state, as ``SCORED_QUOTE``, of the quotes that have both scores and an outcome.

    Scores wait without expiry for an outcome. The label is the latest decisive outcome, whatever the order of arrival.
    """
    outcome = F.when(F.col("converted").isNotNull(), F.struct("recorded_at", "outcome_id", "converted"))
    score = F.when((F.col("kind") == "score") & F.col("p1").isNotNull(), F.struct("run_id", "model_name", "p1"))
    state = events.groupBy("quote_id").agg(F.max(outcome).alias("outcome"), F.array_sort(F.collect_set(score)).alias("s"))
    # one score for each run and model
    first = "i = 0 OR NOT (x.run_id <=> get(s, i - 1).run_id AND x.model_name <=> get(s, i - 1).model_name)"
    return state.where("outcome IS NOT NULL AND size(s) > 0").selectExpr("quote_id", "outcome.converted AS label", f"filter(s, (x, i) -> {first}) AS scores")


def scorecard_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The production scorecard from the logged quotes."""
    quotes = UpdateLog(log_path, ["quote_id"]).current(spark, SCORED_QUOTE)
    return M.scorecard(M.score_histogram(quotes.selectExpr("label", "inline(scores)"), ["model_name"]), ["model_name"])


def model_metrics_stream(
    spark: SparkSession, scores_src: str, outcomes_src: str, checkpoint: str, log_path: str, card_root: str, max_files: int | None = None
) -> StreamingQuery:
    """Both feeds as one stream keyed by quote. Each micro-batch logs the quotes that it changed and writes the scorecard anew."""
    scores = _as_events(read_stream(spark, scores_src, SCORE_LOG, max_files), "score")
    outcomes = _as_events(read_stream(spark, outcomes_src, QUOTE_OUTCOMES, max_files), "outcome")
    log = UpdateLog(log_path, ["quote_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        scorecard_from_log(batch.sparkSession, log_path).write.mode("errorifexists").parquet(f"{card_root}/batch={batch_id}-{id(batch)}")

    quotes = scored_quotes(scores.unionByName(outcomes))
    return quotes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start()


def stream_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, log_path = _folders(spark, "model_metrics")
    card_root = new_folder(spark, "streams", "model_metrics_cards")
    q_ = model_metrics_stream(
        spark, table_path(tables_dir, "score_log"), table_path(tables_dir, "quote_outcomes"), checkpoint, log_path, card_root
    )
    run_available(q_)
    return scorecard_from_log(spark, log_path)


# --------------------------------------------------------------------------- scoring

def score_stream(spark: SparkSession, source: str, bundle, checkpoint: str, table: str, max_files: int | None = None) -> StreamingQuery:
    """Score arriving quotes with a saved bundle; repeated deliveries of a quote are dropped by streaming state."""
    rows = read_stream(spark, source, quote_schema(labelled=False), max_files).dropDuplicates([QUOTE_ID])

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = batch.withColumnRenamed(QUOTE_ID, STD_ID).drop("quote_date")
        bundle.score(loaded).withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start()


def scored_table(spark: SparkSession, table: str) -> DataFrame:
    """The scoring output: one row per quote (a retried batch writes the same scores again)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "id bigint, prediction double, p1 double")
    out = spark.read.parquet(table)
    return out.groupBy(STD_ID).agg(F.min_by(F.struct("prediction", "p1"), F.col(BATCH)).alias("s")).select(STD_ID, "s.prediction", "s.p1")


def stream_score_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = saved_bundle(spark, tables_dir)
    checkpoint, table = _folders(spark, "score_quotes")
    run_available(score_stream(spark, table_path(tables_dir, "quote_score"), bundle, checkpoint, table))
    return scored_table(spark, table)


__all__ = [
    "UpdateLog", "stream_daily_outcomes", "stream_model_metrics", "stream_null_monitor",
    "stream_score_quotes", "stream_unseen_levels", "stream_upsert_outcomes",
]


# --------------------------------------------------------------------------- reference SQL
# What the final tables of the streams above hold once every row has arrived, over views named after the tables.

STREAM_DAILY_OUTCOMES_SQL = """
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(status)) AS status, count(DISTINCT outcome_id) AS events
FROM quote_outcomes GROUP BY ALL"""

STREAM_NULL_MONITOR_SQL = (
    "WITH m AS (SELECT u.column_name AS column_name, u.missing AS missing FROM ("
    + "SELECT unnest(["
    + ", ".join(f"{{'column_name': '{f.name}', 'missing': {f.name} IS NULL}}" for f in quote_schema(labelled=False).fields)
    + "]) AS u FROM quote_score)) "
    + "SELECT column_name, count(*) FILTER (WHERE missing) AS null_count FROM m GROUP BY column_name HAVING count(*) FILTER (WHERE missing) > 0"
)

_CATEGORICAL = [f.name for f in quote_schema(labelled=False).fields if f.dataType.simpleString() == "string" and f.name != "sales_14"]


def _levels(table: str, extra: str = "") -> str:
    items = ", ".join(f"{{'column_name': '{c}', 'value': {c}}}" for c in _CATEGORICAL)
    return f"SELECT {extra}unnest([{items}]) AS u FROM {table}"


STREAM_UNSEEN_LEVELS_SQL = f"""
WITH t AS (SELECT DISTINCT u.column_name AS column_name, u.value AS value FROM ({_levels('quote_train')}) WHERE u.value IS NOT NULL),
s AS (SELECT u.column_name AS column_name, u.value AS value, quote_date FROM ({_levels('quote_score', 'quote_date, ')}) WHERE u.value IS NOT NULL)
SELECT s.column_name, s.value, count(*) AS rows, min(quote_date) AS first_quote_date
FROM s LEFT JOIN t ON s.column_name = t.column_name AND s.value = t.value WHERE t.value IS NULL
GROUP BY s.column_name, s.value"""
