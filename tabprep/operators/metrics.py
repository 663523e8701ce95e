"""Binary-classification metrics as DataFrames, computed on Spark.

Every metric here depends on a pair only through its score and its label, so
all of them are derived from one *score histogram*: per group and distinct
score, the count of positive and negative pairs. That histogram is one
partially aggregated shuffle; its size is bounded by the distinct scores, not
by the pairs. AUC, the ROC points, the confusion cells, log loss and the
binned AUC are then aggregates or bucketed running sums over it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.prefix import running_totals_desc
from tabprep.sources.io import stage

CLIP = 1e-15


def latest_labels(outcomes: DataFrame, key: str = "quote_id", label: str = "converted") -> DataFrame:
    """Per quote, the label of its latest decisive event (converted not NULL).

    The latest event is the one with the greatest recorded_at, ties to the
    larger outcome_id. Exact redelivered copies agree, so they need no dedup.
    """
    return (
        outcomes.where(F.col(label).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(label), F.struct("recorded_at", "outcome_id")).alias("label"))
    )


def scored_pairs(score_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct production scores with p1 joined to the quote's latest decisive label.

    score_log is partitioned by quote_id once; the dedup and the join with the
    labels (also clustered by quote_id) reuse that partitioning.
    """
    scores = (
        score_log.where(F.col("p1").isNotNull())
        .select("quote_id", "model_name", "p1", "scored_at", "run_id")
        .repartition("quote_id")
        .dropDuplicates(["quote_id", "model_name", "run_id"])
    )
    labels = latest_labels(outcomes)
    return scores.join(labels, "quote_id", "inner")


def score_histogram(pairs: DataFrame, group_cols: Sequence[str], score: str = "p1", label: str = "label") -> DataFrame:
    """(group..., score, pos, neg): counts of positive and negative pairs per distinct score."""
    return pairs.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _with_cumulative(hist: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    """Add pos_ge, neg_ge (pairs scoring at or above) and the group totals P, N."""
    cum = running_totals_desc(hist, group_cols, score, ["pos", "neg"], lo=0.0, hi=1.0)
    totals = hist.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    t = totals.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "P", "N")
    cond = [cum[c].eqNullSafe(t[f"_g_{c}"]) for c in group_cols]
    joined = cum.join(t, cond, "inner") if group_cols else cum.crossJoin(t)
    return joined.drop(*[f"_g_{c}" for c in group_cols])


def roc_points(hist: DataFrame, group_cols: Sequence[str], score: str = "p1") -> DataFrame:
    """ROC points per group: (group..., threshold, fpr, tpr, pos, neg), plus the (NULL, 0, 0) start.

    A group whose pairs hold one class only gives no rows.
    """
    c = _with_cumulative(hist, group_cols, score).where((F.col("P") > 0) & (F.col("N") > 0))
    pts = c.select(
        *group_cols,
        F.col(score).cast("double").alias("threshold"),
        (F.col("neg_ge") / F.col("N")).alias("fpr"),
        (F.col("pos_ge") / F.col("P")).alias("tpr"),
        # the previous point on the curve, known from this point's own counts
        ((F.col("neg_ge") - F.col("neg")) / F.col("N")).alias("fpr_prev"),
        ((F.col("pos_ge") - F.col("pos")) / F.col("P")).alias("tpr_prev"),
    )
    starts = (
        c.select(*group_cols).distinct()
        .select(*group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
                F.lit(None).cast("double").alias("fpr_prev"), F.lit(None).cast("double").alias("tpr_prev"))
    )
    return pts.unionByName(starts)


def curve_area(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Trapezoid area under ROC points: sum of (fpr - fpr_prev)(tpr + tpr_prev)/2."""
    return (
        points.where(F.col("fpr_prev").isNotNull())
        .groupBy(*group_cols)
        .agg(F.sum((F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2.0).alias("area"))
    )


def auc_from_histogram(hist: DataFrame, group_cols: Sequence[str], score: str = "p1") -> DataFrame:
    """Exact AUC per group: sum of neg(t)(pos_ge(t) - pos(t)/2) / (P N); ties get half credit.

    NULL when a group holds one class only.
    """
    c = _with_cumulative(hist, group_cols, score)
    return c.groupBy(*group_cols).agg(
        (F.sum(F.col("neg").cast("double") * (F.col("pos_ge") - F.col("pos") / 2.0)) / (F.first("P").cast("double") * F.first("N")))
        .alias("_auc"),
        F.first("P").alias("_P"),
        F.first("N").alias("_N"),
    ).select(*group_cols, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc")).alias("auc"))


def binned_auc(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", bins: int = 1000) -> DataFrame:
    """AUC from at most ``bins`` equal-frequency score bins per group.

    A distinct score goes to bin floor((pairs scoring above it) * bins / pairs),
    taken from the same bucketed running totals as the exact AUC, so each bin
    holds about 1/bins of the pairs whatever the score spread. Pairs sharing a
    bin count as ties. The per-bin table is bounded by ``bins`` rows per group.
    """
    c = _with_cumulative(hist, group_cols, score)
    above = F.col("pos_ge") + F.col("neg_ge") - F.col("pos") - F.col("neg")
    binned = (
        c.withColumn("_bin", F.floor(above * F.lit(bins) / (F.col("P") + F.col("N"))).cast("int"))
        .groupBy(*group_cols, "_bin")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.first("P").alias("P"), F.first("N").alias("N"))
    )
    # bins are numbered from the top score down, so a running sum in bin order counts pairs at or above
    w = Window.partitionBy(*group_cols).orderBy(F.col("_bin").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cb = binned.withColumn("pos_ge", F.sum("pos").over(w))
    return cb.groupBy(*group_cols).agg(
        (F.sum(F.col("neg").cast("double") * (F.col("pos_ge") - F.col("pos") / 2.0)) / (F.first("P").cast("double") * F.first("N"))).alias("_auc"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
    ).select(*group_cols, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc")).alias("auc"))


def best_cutoffs(hist: DataFrame, group_cols: Sequence[str], score: str = "p1") -> DataFrame:
    """(group..., cutoff): the score from which on predicting 1 gives the highest sensitivity and specificity together.

    Ties go to the larger score. NULL when a group holds one class only.
    """
    c = _with_cumulative(hist, group_cols, score)
    # the sum of both rates, times all positives and negatives: whole numbers, so that ties are exact
    wide = lambda x: x.cast("decimal(19,0)")
    merit = wide(F.col("pos_ge")) * wide(F.col("N")) + wide(F.col("N") - F.col("neg_ge")) * wide(F.col("P"))
    best = c.where((F.col("P") > 0) & (F.col("N") > 0)).groupBy(*group_cols).agg(F.max_by(score, F.struct(merit, score)).alias("cutoff"))
    return c.select(*group_cols).distinct().join(best, list(group_cols), "left")


def _clip(x):
    return F.least(F.greatest(x, F.lit(CLIP)), F.lit(1.0 - CLIP))


def summary_from_histogram(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", threshold: float = 0.5) -> DataFrame:
    """Per group: pairs, positives, tp, fp, tn, fn and the summed log loss terms.

    The predicted class is 1 when score > threshold. Log loss clips the score
    to [1e-15, 1 - 1e-15] and uses the natural logarithm.
    """
    s = F.col(score)
    pred1 = s > F.lit(threshold)
    p = _clip(s)
    return hist.groupBy(*group_cols).agg(
        (F.sum("pos") + F.sum("neg")).alias("pairs"),
        F.sum("pos").alias("positives"),
        F.sum(F.when(pred1, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(pred1, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred1, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~pred1, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(-F.col("pos") * F.log(p) - F.col("neg") * F.log(1.0 - p)).alias("_ll_sum"),
    ).withColumn("log_loss", F.col("_ll_sum") / F.col("pairs")).drop("_ll_sum")


def confusion_cells(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", threshold: float = 0.5) -> DataFrame:
    """All four (predicted, label) cells per group, empty cells with count 0."""
    s = summary_from_histogram(hist, group_cols, score, threshold)
    cells = F.explode(F.array(
        F.struct(F.lit(0).alias("predicted"), F.lit(0).alias("label"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("predicted"), F.lit(1).alias("label"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("predicted"), F.lit(0).alias("label"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("predicted"), F.lit(1).alias("label"), F.col("tp").alias("count")),
    ))
    return s.select(*group_cols, cells.alias("_c")).select(*group_cols, "_c.predicted", "_c.label", "_c.count")


def confusion_rates(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn with accuracy, sensitivity, specificity, precision and npv; zero denominators give NULL."""
    s = summary_from_histogram(hist, group_cols, score, threshold)
    def d(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    return s.select(
        *group_cols, "pairs", "positives", "tp", "fp", "tn", "fn",
        d(tp + tn, F.col("pairs")).alias("accuracy"),
        d(tp, tp + fn).alias("sensitivity"),
        d(tn, tn + fp).alias("specificity"),
        d(tp, tp + fp).alias("precision"),
        d(tn, tn + fn).alias("npv"),
        "log_loss",
    )


def scorecard(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", threshold: float = 0.5) -> DataFrame:
    """pairs, positives, auc, accuracy, log_loss and gini per group."""
    rates = confusion_rates(hist, group_cols, score, threshold)
    auc = auc_from_histogram(hist, group_cols, score)
    a = auc.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "auc")
    cond = [rates[c].eqNullSafe(a[f"_g_{c}"]) for c in group_cols]
    j = rates.join(a, cond, "left") if group_cols else rates.crossJoin(a)
    return j.select(
        *[rates[c] for c in group_cols], "pairs", "positives", "auc", "accuracy", "log_loss",
        (2.0 * F.col("auc") - 1.0).alias("gini"),
    )


def rank_models(card: DataFrame, name_col: str, k_best: int = 2) -> DataFrame:
    """Rank by AUC descending (NULL last), then log loss ascending, then name; flag the best k.

    The scorecard has one row per model, so the global window is bounded.
    """
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("log_loss").asc_nulls_last(), F.col(name_col).asc())
    return card.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best_two", F.col("rank") <= k_best)


def calibration_table(hist: DataFrame, group_cols: Sequence[str], score: str = "p1", bins: int = 10) -> DataFrame:
    """Mean score against the observed positive rate in equal-frequency score bins, bin 0 holding the top scores.

    A distinct score goes to bin floor((pairs scoring above it) * bins / pairs),
    from the same bucketed running totals as the AUC, so equal scores share a bin.
    """
    c = _with_cumulative(hist, group_cols, score)
    above = F.col("pos_ge") + F.col("neg_ge") - F.col("pos") - F.col("neg")
    n = F.col("pos") + F.col("neg")
    return (
        c.withColumn("bin", F.floor(above * F.lit(bins) / (F.col("P") + F.col("N"))).cast("int"))
        .groupBy(*group_cols, "bin")
        .agg(F.sum(n).alias("pairs"), (F.sum(F.col(score) * n) / F.sum(n)).alias("mean_p1"), (F.sum("pos") / F.sum(n)).alias("conversion_rate"))
    )


def pool_adjacent(positives: Sequence[int], pairs: Sequence[int]) -> list[int]:
    """The pool of each score, in rising order: neighbours are joined until the share of positives never falls from pool to pool."""
    pools: list[tuple[int, int, int]] = []
    for p, n in zip(positives, pairs, strict=True):
        size = 1
        while pools and pools[-1][0] * n >= p * pools[-1][1]:
            before = pools.pop()
            p, n, size = p + before[0], n + before[1], size + before[2]
        pools.append((p, n, size))
    return [k for k, (_, _, size) in enumerate(pools) for _ in range(size)]


def isotonic_rates(hist: DataFrame, model: str, score: str = "p1", ranges: int = 200) -> DataFrame:
    """(model, score, pairs, calibrated): the non-decreasing function of the score that fits the labels of each model best.

    Scores are pooled inside ranges that hold about equally many pairs, and then the pools of all ranges are pooled. That
    gives the same function as pooling all at once, and the last step only sees pools.
    """
    c = _with_cumulative(hist, [model], score)
    above = F.col("pos_ge") + F.col("neg_ge") - F.col("pos") - F.col("neg")
    part = F.floor(above * F.lit(ranges) / (F.col("P") + F.col("N"))).cast("int")
    scores = c.select(F.col(model).alias("model"), F.col(score).alias("score"), F.col("pos").cast("long"), (F.col("pos") + F.col("neg")).cast("long").alias("pairs"), part.alias("part"))

    def inside(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        return rows.assign(pool=pool_adjacent(rows["pos"].tolist(), rows["pairs"].tolist()))

    def across(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("least")
        pools["whole"] = pool_adjacent(pools["pos"].tolist(), pools["pairs"].tolist())
        sums = pools.groupby("whole")[["pos", "pairs"]].transform("sum")
        return pools.assign(calibrated=sums["pos"] / sums["pairs"])[["model", "part", "pool", "calibrated"]]

    schema = "model string, score double, pos long, pairs long, part int"
    pooled = stage(scores.groupBy("model", "part").applyInPandas(inside, f"{schema}, pool long"), "pools")
    pools = pooled.groupBy("model", "part", "pool").agg(F.min("score").alias("least"), F.sum("pos").alias("pos"), F.sum("pairs").alias("pairs"))
    rates = pools.groupBy("model").applyInPandas(across, "model string, part int, pool long, calibrated double")
    joined = pooled.join(rates, ["model", "part", "pool"])
    return joined.select(F.col("model").alias(model), F.col("score").alias(score), "pairs", "calibrated")


def auc_with_error(hist: DataFrame, group_cols: Sequence[str], score: str = "p1") -> DataFrame:
    """(group..., pairs, auc, std_error) from a score histogram, the error from how the rank shares of both classes vary."""
    c = _with_cumulative(hist, group_cols, score)
    below = (F.col("N") - F.col("neg_ge") + F.col("neg") / 2) / F.nullif(F.col("N"), F.lit(0))
    above = (F.col("pos_ge") - F.col("pos") / 2) / F.nullif(F.col("P"), F.lit(0))
    sums = c.groupBy(*group_cols).agg(
        F.first("P").alias("p"), F.first("N").alias("n"), F.sum(F.col("pos") * below).alias("v"), F.sum(F.col("pos") * below * below).alias("v2"),
        F.sum(F.col("neg") * above).alias("w"), F.sum(F.col("neg") * above * above).alias("w2"),
    )
    variance = lambda n, x, x2: F.greatest((F.col(x2) - F.col(x) * F.col(x) / F.col(n)) / (F.col(n) - 1), F.lit(0.0)) / F.col(n)
    both = (F.col("p") > 0) & (F.col("n") > 0)
    error = F.when((F.col("p") > 1) & (F.col("n") > 1), F.sqrt(variance("p", "v", "v2") + variance("n", "w", "w2")))
    return sums.select(*group_cols, (F.col("p") + F.col("n")).alias("pairs"), F.when(both, F.col("v") / F.col("p")).alias("auc"), error.alias("std_error"))


def paired_auc_test(scores: DataFrame, challenger: str = "model_name") -> DataFrame:
    """Whether a challenger ranks quotes better than the champion, on the same quotes.

    ``scores`` has a row for each challenger and quote with ``label``, ``champion`` and ``rival`` (the two scores). A
    quote's rank share under a model is the share of quotes of the other class that it is on the right side of, with half credit
    for ties. Its mean is the model's AUC, and how the difference of both shares varies gives the standard error.
    """
    shares = scores
    for side in ("champion", "rival"):
        hist = _with_cumulative(score_histogram(scores, [challenger], side).withColumnRenamed(side, "s"), [challenger], "s")
        below = (F.col("N") - F.col("neg_ge") + F.col("neg") / 2) / F.col("N")
        above = (F.col("pos_ge") - F.col("pos") / 2) / F.col("P")
        known = hist.select(F.col(challenger).alias("_m"), F.col("s").alias("_s"), F.when(F.col("N") > 0, below).alias("_below"), F.when(F.col("P") > 0, above).alias("_above"))
        shares = shares.join(known, (F.col(challenger) == F.col("_m")) & (F.col(side) == F.col("_s")))
        shares = shares.withColumn(f"{side}_share", F.when(F.col("label") == 1, F.col("_below")).otherwise(F.col("_above"))).drop("_m", "_s", "_below", "_above")
    positive, more = F.col("label") == 1, F.col("rival_share") - F.col("champion_share")
    summed = shares.groupBy(challenger).agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"),
        F.avg(F.when(positive, F.col("champion_share"))).alias("champion_auc"), F.avg(F.when(positive, F.col("rival_share"))).alias("challenger_auc"),
        F.var_samp(F.when(positive, more)).alias("vp"), F.var_samp(F.when(~positive, more)).alias("vn"),
    )
    error = F.when((F.col("p") > 1) & (F.col("n") > 1), F.sqrt(F.col("vp") / F.col("p") + F.col("vn") / F.col("n")))
    return summed.withColumn("std_error", error).select(
        challenger, "quotes", "champion_auc", "challenger_auc", "std_error",
        F.when(F.col("std_error") > 0, (F.col("challenger_auc") - F.col("champion_auc")) / F.col("std_error")).alias("z"),
    )
