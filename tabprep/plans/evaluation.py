"""Evaluation jobs: production model scores judged against the outcomes that arrived.

All of them start from the same score histogram (model, p1, pos, neg), so each
job reads score_log and quote_outcomes once and shuffles the pairs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import unit_hash, utc_date
from tabprep.operators import metrics as M
from tabprep.plans import quote_sql as S
from tabprep.sources.io import new_folder, read_table, stage, write_table

MODEL = ["model_name"]


def production_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.scored_pairs(read_table(spark, tables_dir, "score_log"), read_table(spark, tables_dir, "quote_outcomes"))


def production_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.score_histogram(production_pairs(spark, tables_dir), MODEL)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_rates(production_histogram(spark, tables_dir), MODEL).select("model_name", "accuracy")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.auc_from_histogram(production_histogram(spark, tables_dir), MODEL)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_points(production_histogram(spark, tables_dir), MODEL).select("model_name", "threshold", "fpr", "tpr")


def curve_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.curve_area(M.roc_points(production_histogram(spark, tables_dir), MODEL), MODEL)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_cells(production_histogram(spark, tables_dir), MODEL)


def confusion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = M.confusion_rates(production_histogram(spark, tables_dir), MODEL)
    return r.select("model_name", "tp", "fp", "tn", "fn", "accuracy", "sensitivity", "specificity", "precision")


def negative_predictive_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_rates(production_histogram(spark, tables_dir), MODEL).select("model_name", "npv")


def gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    auc = M.auc_from_histogram(production_histogram(spark, tables_dir), MODEL)
    return auc.select("model_name", (2.0 * F.col("auc") - 1.0).alias("gini"))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.summary_from_histogram(production_histogram(spark, tables_dir), MODEL).select("model_name", "log_loss")


def binned_roc_auc(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    return M.binned_auc(production_histogram(spark, tables_dir), MODEL, bins=bins)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    card = M.scorecard(production_histogram(spark, tables_dir), MODEL)
    return M.rank_models(card, "model_name").select("model_name", "auc", "log_loss", "rank", "best_two")


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pairs, positives, auc, accuracy, log_loss, gini per model; the scorecard table is written."""
    card = M.scorecard(production_histogram(spark, tables_dir), MODEL)
    path = write_table(card, new_folder(spark, "model_scorecard"))
    return spark.read.parquet(path)


def monthly_model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = production_pairs(spark, tables_dir).withColumn("month", F.trunc(utc_date(F.col("scored_at")), "month"))
    hist = M.score_histogram(pairs, ["model_name", "month"])
    card = M.scorecard(hist, ["model_name", "month"])
    return card.select("model_name", "month", "pairs", "positives", "auc", "log_loss")


def metrics_by_region(spark: SparkSession, tables_dir: str, model: str = "lr_champion") -> DataFrame:
    """Champion AUC per agency region; quotes with no known agency or region fall in region NULL."""
    pairs = production_pairs(spark, tables_dir).where(F.col("model_name") == model)
    quotes = read_table(spark, tables_dir, "quote_score").select("quote_id", "agency_id").dropDuplicates(["quote_id"])
    agencies = read_table(spark, tables_dir, "agencies").select("agency_id", "region")
    regional = pairs.join(quotes, "quote_id", "left").join(agencies, "agency_id", "left")
    hist = M.score_histogram(regional, ["region"])
    return M.scorecard(hist, ["region"]).select("region", "pairs", "positives", "auc")


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production model and score decile (0 = highest scores): pairs, mean p1 and observed conversion rate."""
    cal = M.calibration_table(production_histogram(spark, tables_dir), MODEL, bins=10)
    return cal.select("model_name", F.col("bin").alias("decile"), "pairs", "mean_p1", "conversion_rate")


def recalibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observed conversion rate behind each score of each production model, never falling as scores rise.

    The table is written, for looking up new scores.
    """
    rates = M.isotonic_rates(production_histogram(spark, tables_dir), "model_name")
    return spark.read.parquet(write_table(rates, new_folder(spark, "recalibrate_scores")))


def challenger_test(spark: SparkSession, tables_dir: str, champion: str = "lr_champion") -> DataFrame:
    """Per challenger, both AUCs on the quotes that it and the champion scored, and how sure their difference is."""
    log = read_table(spark, tables_dir, "score_log").where(F.col("p1").isNotNull())
    latest = log.groupBy("quote_id", "model_name").agg(F.max_by("p1", F.struct("scored_at", "run_id")).alias("p1"))
    current = latest.where(F.col("model_name") == champion).select("quote_id", F.col("p1").alias("champion"))
    rivals = latest.where(F.col("model_name") != champion).withColumnRenamed("p1", "rival")
    labels = M.latest_labels(read_table(spark, tables_dir, "quote_outcomes"))
    scores = stage(rivals.join(current, "quote_id").join(labels, "quote_id"), "challenger_test")
    return M.paired_auc_test(scores)


def compare_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model release, its AUC against that of the release it replaced, and how sure the difference is.

    How many pairs of each model have no known release is written beside it.
    """
    runs = read_table(spark, tables_dir, "scoring_runs").select("run_id", "release")
    pairs = stage(production_pairs(spark, tables_dir).join(runs, "run_id", "left"), "compare_releases", "pairs")
    write_table(pairs.where("release is null").groupBy("model_name").agg(F.count(F.lit(1)).alias("pairs")), new_folder(spark, "compare_releases", "unknown"))
    known, group = pairs.where("release is not null"), ["model_name", "release"]
    first = known.groupBy(*group).agg(F.min("scored_at").alias("first_scored"))
    card = first.join(M.auc_with_error(M.score_histogram(known, group), group), group)
    # one row for each release of a model
    before = lambda c: F.lag(c).over(Window.partitionBy("model_name").orderBy("first_scored", "release"))
    spread = F.sqrt(F.col("std_error") ** 2 + F.col("_error") ** 2)
    both = card.select("*", before("release").alias("previous"), before("auc").alias("_auc"), before("std_error").alias("_error"))
    return both.select(*group, "first_scored", "pairs", "auc", "std_error", "previous", F.when(spread > 0, (F.col("auc") - F.col("_auc")) / spread).alias("z"))


def choose_cutoffs(spark: SparkSession, tables_dir: str, seed: int = 24, share: float = 0.7) -> DataFrame:
    """Per production model, the cutoff that serves both classes best, and its rates on other quotes beside those of 0.5.

    A share of the quotes chooses the cutoff, the rest tests it. The table is written, for use on new scores.
    """
    pairs = production_pairs(spark, tables_dir).withColumn("chooses", unit_hash(seed, "quote_id") < share)
    hist = stage(M.score_histogram(pairs, ["model_name", "chooses"]), "choose_cutoffs", "histogram")
    cutoffs = M.best_cutoffs(hist.where("chooses").drop("chooses"), MODEL)
    # one row for each model
    tested = hist.select("model_name").distinct().join(cutoffs, "model_name", "left").join(hist.where("NOT chooses"), "model_name", "left")
    rate = lambda hit, n: F.try_divide(F.sum(F.when(hit, F.col(n)).when(~hit, 0)).cast("double"), F.sum(F.when(hit.isNotNull(), F.col(n))).cast("double"))
    above, above_half = F.col("p1") >= F.col("cutoff"), F.col("p1") > 0.5
    rates = tested.groupBy("model_name", "cutoff").agg(
        rate(above, "pos").alias("sensitivity"), rate(~above, "neg").alias("specificity"),
        rate(above_half, "pos").alias("sensitivity_half"), rate(~above_half, "neg").alias("specificity_half"),
    )
    return spark.read.parquet(write_table(rates, new_folder(spark, "choose_cutoffs")))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL restating what each job above returns, over views named after the tables.

_HIST = f"""WITH {S.PAIRS_CTE},
h AS (SELECT model_name, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM pairs GROUP BY model_name, p1),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY p1 DESC) AS pos_ge,
             sum(neg) OVER (PARTITION BY model_name ORDER BY p1 DESC) AS neg_ge,
             sum(pos) OVER (PARTITION BY model_name) AS tp_all, sum(neg) OVER (PARTITION BY model_name) AS tn_all FROM h),
auc AS (SELECT model_name, CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0
               THEN sum(neg * (pos_ge - pos / 2.0)) / (max(tp_all) * max(tn_all)) END AS auc FROM c GROUP BY model_name),
cm AS (SELECT model_name, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
              count(*) FILTER (WHERE p1 > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p1 > 0.5 AND label = 0) AS fp,
              count(*) FILTER (WHERE p1 <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE p1 <= 0.5 AND label = 1) AS fn,
              avg(-ln(CASE WHEN label = 1 THEN greatest(least(p1, 1 - 1e-15), 1e-15)
                          ELSE 1 - greatest(least(p1, 1 - 1e-15), 1e-15) END)) AS log_loss
       FROM pairs GROUP BY model_name)"""

ACCURACY_SQL = f"{_HIST} SELECT model_name, (tp + tn) / pairs AS accuracy FROM cm"

ROC_AUC_SQL = f"{_HIST} SELECT model_name, auc FROM auc"

GINI_SQL = f"{_HIST} SELECT model_name, 2 * auc - 1 AS gini FROM auc"

LOG_LOSS_SQL = f"{_HIST} SELECT model_name, log_loss FROM cm"

ROC_CURVE_SQL = f"""{_HIST}
SELECT model_name, p1 AS threshold, neg_ge / tn_all AS fpr, pos_ge / tp_all AS tpr FROM c WHERE tp_all > 0 AND tn_all > 0
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM c WHERE tp_all > 0 AND tn_all > 0"""

CURVE_AREA_SQL = f"""{_HIST},
pts AS (SELECT model_name, neg_ge / tn_all AS fpr, pos_ge / tp_all AS tpr FROM c WHERE tp_all > 0 AND tn_all > 0
        UNION ALL SELECT DISTINCT model_name, 0.0, 0.0 FROM c WHERE tp_all > 0 AND tn_all > 0),
seg AS (SELECT model_name, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS a FROM pts
        WINDOW w AS (PARTITION BY model_name ORDER BY fpr, tpr))
SELECT model_name, sum(a) AS area FROM seg GROUP BY model_name"""

CONFUSION_MATRIX_SQL = f"""{_HIST},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(predicted, label))
SELECT cm.model_name, CAST(cells.predicted AS INTEGER) AS predicted, CAST(cells.label AS INTEGER) AS label,
       CASE WHEN predicted = 1 AND label = 1 THEN tp WHEN predicted = 1 THEN fp WHEN label = 0 THEN tn ELSE fn END AS count
FROM cm CROSS JOIN cells"""

CONFUSION_RATES_SQL = f"""{_HIST}
SELECT model_name, tp, fp, tn, fn, (tp + tn) / pairs AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
FROM cm"""

NEGATIVE_PREDICTIVE_VALUE_SQL = f"{_HIST} SELECT model_name, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv FROM cm"

COMPARE_MODELS_SQL = f"""{_HIST}
SELECT model_name, auc, log_loss,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, log_loss ASC, model_name ASC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, log_loss ASC, model_name ASC) <= 2 AS best_two
FROM cm JOIN auc USING (model_name)"""

MODEL_SCORECARD_SQL = f"""{_HIST}
SELECT model_name, pairs, positives, auc, (tp + tn) / pairs AS accuracy, log_loss, 2 * auc - 1 AS gini
FROM cm JOIN auc USING (model_name)"""

MONTHLY_MODEL_PERFORMANCE_SQL = f"""WITH {S.PAIRS_CTE},
m AS (SELECT *, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month FROM pairs),
h AS (SELECT model_name, month, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM m GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_name, month ORDER BY p1 DESC) AS pos_ge,
             sum(pos) OVER (PARTITION BY model_name, month) AS tp_all, sum(neg) OVER (PARTITION BY model_name, month) AS tn_all FROM h),
auc AS (SELECT model_name, month, CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0
               THEN sum(neg * (pos_ge - pos / 2.0)) / (max(tp_all) * max(tn_all)) END AS auc FROM c GROUP BY ALL),
cm AS (SELECT model_name, month, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
              avg(-ln(CASE WHEN label = 1 THEN greatest(least(p1, 1 - 1e-15), 1e-15)
                          ELSE 1 - greatest(least(p1, 1 - 1e-15), 1e-15) END)) AS log_loss FROM m GROUP BY ALL)
SELECT model_name, month, pairs, positives, auc, log_loss FROM cm JOIN auc USING (model_name, month)"""

METRICS_BY_REGION_SQL = f"""WITH {S.PAIRS_CTE},
q AS (SELECT DISTINCT quote_id, agency_id FROM quote_score),
r AS (SELECT p.*, a.region FROM pairs p LEFT JOIN q USING (quote_id) LEFT JOIN agencies a ON a.agency_id = q.agency_id
      WHERE p.model_name = 'lr_champion'),
h AS (SELECT region, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY region ORDER BY p1 DESC) AS pos_ge,
             sum(pos) OVER (PARTITION BY region) AS tp_all, sum(neg) OVER (PARTITION BY region) AS tn_all FROM h)
SELECT region, CAST(sum(pos) + sum(neg) AS BIGINT) AS pairs, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0 THEN sum(neg * (pos_ge - pos / 2.0)) / (max(tp_all) * max(tn_all)) END AS auc
FROM c GROUP BY region"""

CALIBRATION_BY_DECILE_SQL = f"""WITH {S.PAIRS_CTE},
h AS (SELECT model_name, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM pairs GROUP BY model_name, p1),
c AS (SELECT *, coalesce(sum(pos + neg) OVER (PARTITION BY model_name ORDER BY p1 DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
             sum(pos + neg) OVER (PARTITION BY model_name) AS total FROM h)
SELECT model_name, CAST(floor(above * 10 / total) AS INTEGER) AS decile, CAST(sum(pos + neg) AS BIGINT) AS pairs,
       sum(p1 * (pos + neg)) / sum(pos + neg) AS mean_p1, sum(pos) / sum(pos + neg) AS conversion_rate
FROM c GROUP BY model_name, CAST(floor(above * 10 / total) AS INTEGER)"""

CHALLENGER_TEST_SQL = """
WITH lab AS (SELECT quote_id, arg_max(converted, (recorded_at, outcome_id)) AS label FROM quote_outcomes WHERE converted IS NOT NULL GROUP BY quote_id),
one AS (SELECT quote_id, model_name, arg_max(p1, (scored_at, run_id)) AS p1 FROM score_log WHERE p1 IS NOT NULL GROUP BY quote_id, model_name),
s AS (SELECT r.model_name, r.quote_id, label, c.p1 AS pc, r.p1 AS pr FROM one r JOIN one c USING (quote_id) JOIN lab USING (quote_id)
      WHERE c.model_name = 'lr_champion' AND r.model_name <> 'lr_champion'),
u AS (SELECT *, sum(label) OVER m AS p, sum(1 - label) OVER m AS n,
             coalesce(sum(1 - label) OVER (PARTITION BY model_name ORDER BY pc RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS nc,
             coalesce(sum(1 - label) OVER (PARTITION BY model_name ORDER BY pr RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS nr,
             coalesce(sum(label) OVER (PARTITION BY model_name ORDER BY pc DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS hc,
             coalesce(sum(label) OVER (PARTITION BY model_name ORDER BY pr DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS hr,
             sum(label) OVER (PARTITION BY model_name, pc) AS tpc, sum(label) OVER (PARTITION BY model_name, pr) AS tpr,
             sum(1 - label) OVER (PARTITION BY model_name, pc) AS tnc, sum(1 - label) OVER (PARTITION BY model_name, pr) AS tnr
      FROM s WINDOW m AS (PARTITION BY model_name)),
v AS (SELECT *, CASE WHEN label = 1 THEN (nc + tnc / 2) / nullif(n, 0) ELSE (hc + tpc / 2) / nullif(p, 0) END AS vc,
             CASE WHEN label = 1 THEN (nr + tnr / 2) / nullif(n, 0) ELSE (hr + tpr / 2) / nullif(p, 0) END AS vr FROM u),
a AS (SELECT model_name, count(*) AS quotes, avg(vc) FILTER (WHERE label = 1) AS champion_auc, avg(vr) FILTER (WHERE label = 1) AS challenger_auc,
             CASE WHEN max(p) > 1 AND max(n) > 1 THEN sqrt(var_samp(vr - vc) FILTER (WHERE label = 1) / max(p) + var_samp(vr - vc) FILTER (WHERE label = 0) / max(n)) END AS std_error
      FROM v GROUP BY model_name)
SELECT *, CASE WHEN std_error > 0 THEN (challenger_auc - champion_auc) / std_error END AS z FROM a"""

COMPARE_RELEASES_SQL = f"""WITH {S.PAIRS_CTE},
r AS (SELECT p.model_name, release, p1, label, scored_at FROM pairs p JOIN scoring_runs USING (run_id) WHERE release IS NOT NULL),
v AS (SELECT a.model_name, a.release, a.label, a.scored_at, avg(CASE WHEN b.label IS NULL THEN NULL WHEN a.p1 = b.p1 THEN 0.5 WHEN (a.p1 > b.p1) = (a.label = 1) THEN 1 ELSE 0 END) AS share
      FROM (SELECT *, row_number() OVER () AS i FROM r) a LEFT JOIN r b ON a.model_name = b.model_name AND a.release = b.release AND a.label <> b.label
      GROUP BY a.model_name, a.release, a.label, a.scored_at, i),
c AS (SELECT model_name, release, min(scored_at) AS first_scored, count(*) AS pairs, avg(share) FILTER (WHERE label = 1) AS auc,
             sqrt(var_samp(share) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1) + var_samp(share) FILTER (WHERE label = 0) / nullif(count(*) FILTER (WHERE label = 0), 0)) AS std_error
      FROM v GROUP BY model_name, release),
l AS (SELECT *, lag(release) OVER w AS previous, lag(auc) OVER w AS a0, lag(std_error) OVER w AS e0 FROM c WINDOW w AS (PARTITION BY model_name ORDER BY first_scored, release))
SELECT model_name, release, first_scored, pairs, auc, std_error, previous, (auc - a0) / nullif(sqrt(std_error ** 2 + e0 ** 2), 0) AS z FROM l"""

CHOOSE_CUTOFFS_SQL = f"""WITH {S.PAIRS_CTE},
c AS (SELECT *, {S.unit_hash(24, 'quote_id')} < 0.7 AS chooses FROM pairs),
n AS (SELECT model_name, count(*) FILTER (WHERE label = 1)::HUGEINT AS p, count(*) FILTER (WHERE label = 0)::HUGEINT AS n FROM c WHERE chooses GROUP BY model_name),
t AS (SELECT DISTINCT model_name, p1, count(*) FILTER (WHERE label = 1) OVER w AS tp, count(*) FILTER (WHERE label = 0) OVER w AS fp
      FROM c WHERE chooses WINDOW w AS (PARTITION BY model_name ORDER BY p1 DESC)),
b AS (SELECT model_name, p1 AS cutoff FROM t JOIN n USING (model_name) WHERE p > 0 AND n > 0
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * n + (n - fp) * p DESC, p1 DESC) = 1)
SELECT m.model_name, cutoff, avg((p1 >= cutoff)::INT) FILTER (WHERE label = 1) AS sensitivity, avg((p1 < cutoff)::INT) FILTER (WHERE label = 0) AS specificity,
       avg((p1 > 0.5)::INT) FILTER (WHERE label = 1) AS sensitivity_half, avg((p1 <= 0.5)::INT) FILTER (WHERE label = 0) AS specificity_half
FROM (SELECT DISTINCT model_name FROM c) m LEFT JOIN b USING (model_name) LEFT JOIN (SELECT * FROM c WHERE NOT chooses) x USING (model_name)
GROUP BY m.model_name, cutoff"""
