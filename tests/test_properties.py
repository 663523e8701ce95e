"""Laws the jobs promise: partition independence, idempotence, error bounds, monotone curves."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabprep.functions.columns import unit_hash
from tabprep.functions.roles import ColumnRoles
from tabprep.operators import clean as C
from tabprep.operators import metrics as M
from tabprep.plans import evaluation, profiling
from tabprep.sources.io import read_table, stage


def test_split_is_disjoint_complete_and_layout_free(spark, sf001):
    df = read_table(spark, sf001, "quote_train")
    a = profiling.split_train_validation(spark, sf001)
    b = df.repartition(7).select("quote_id", F.when(unit_hash(24, "quote_id") < 0.7, "train").otherwise("validation").alias("part"))
    assert a.count() == df.count()
    assert sorted(a.collect()) == sorted(b.collect())
    parts = {r["quote_id"]: r["part"] for r in a.collect()}
    assert set(parts.values()) <= {"train", "validation"}


def test_sample_keeps_copies_together_and_about_ten_percent(spark, sf01):
    df = read_table(spark, sf01, "quote_train")
    kept = profiling.sample_rows(spark, sf01)
    n, k = df.count(), kept.count()
    assert 0.07 * n < k < 0.13 * n
    ids = {r["quote_id"] for r in kept.collect()}
    copies = df.groupBy("quote_id").count().where("count > 1").collect()
    for r in copies:
        hits = kept.where(F.col("quote_id") == r["quote_id"]).count()
        assert hits in (0, r["count"]) and (hits > 0) == (r["quote_id"] in ids)


def test_cleaning_steps_are_idempotent(spark, odd):
    df = read_table(spark, odd, "quote_train")
    roles = ColumnRoles.of(df)
    text, number = C.fit_fills(df, roles)
    once = C.fill_missing(df, {**text, **number})
    assert once.exceptAll(C.fill_missing(once, {**text, **number})).count() == 0
    rules = stage(C.rules_as_mapping(C.rare_rules(once, roles.categorical)), "mapping")
    folded = C.apply_mapping(once, rules)
    assert folded.exceptAll(C.apply_mapping(folded, rules)).count() == 0
    fences = C.fences_dict(C.fit_fences(df, roles.numeric, "quote_id"))
    capped = C.cap_outliers(df, fences)
    assert capped.exceptAll(C.cap_outliers(capped, fences)).count() == 0
    assert capped.count() == df.count()


def test_no_eligible_column_keeps_a_rare_level(spark, sf01):
    df = read_table(spark, sf01, "quote_train")
    roles = ColumnRoles.of(df)
    text, _ = C.fit_fills(df, roles)
    filled = C.fill_missing(df, text)
    rules = C.rare_rules(filled, roles.categorical)
    folded = C.apply_mapping(filled, stage(C.rules_as_mapping(rules), "mapping"))
    ruled = [r["column_name"] for r in rules.collect()]
    again = C.rare_rules(folded, ruled).collect()
    assert all(r["category"] == [] for r in again)


def test_approx_quartiles_within_rank_error(spark, sf01):
    approx = {r["column_name"]: r for r in profiling.approx_quartiles(spark, sf01).collect()}
    df = read_table(spark, sf01, "quote_train")
    for col in ["field_07", "property_05", "geo_01", "field_11"]:
        vals = sorted(v[0] for v in df.select(col).collect() if v[0] is not None and not (isinstance(v[0], float) and math.isnan(v[0])))
        n = len(vals)
        for p, key in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            v, r = approx[col][key], math.ceil(p * n)
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= r - 1 + 0.01 * n and at_or_below >= r - 0.01 * n


def test_approx_level_counts_within_five_percent(spark, sf01):
    df = read_table(spark, sf01, "quote_train")
    got = {r["column_name"]: r["levels"] for r in profiling.approx_level_counts(spark, sf01).collect()}
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            exact = df.select(f.name).where(F.col(f.name).isNotNull()).distinct().count()
            if exact <= 100:
                assert got[f.name] == exact
            else:
                assert abs(got[f.name] - exact) <= 0.05 * exact


def test_binned_auc_close_to_exact_and_curve_monotone(spark, sf01):
    exact = {r["model_name"]: r["auc"] for r in evaluation.roc_auc(spark, sf01).collect()}
    binned = {r["model_name"]: r["auc"] for r in evaluation.binned_roc_auc(spark, sf01).collect()}
    assert exact.keys() == binned.keys()
    for m in exact:
        assert abs(exact[m] - binned[m]) <= 0.005
    pts = evaluation.roc_curve(spark, sf01).collect()
    for m in exact:
        mine = [r for r in pts if r["model_name"] == m]
        curve = [r for r in mine if r["threshold"] is None] + sorted((r for r in mine if r["threshold"] is not None), key=lambda r: -r["threshold"])
        for a, b in zip(curve, curve[1:]):
            assert a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"]


def test_metrics_do_not_depend_on_partitioning(spark, sf01):
    pairs = evaluation.production_pairs(spark, sf01)
    a = M.scorecard(M.score_histogram(pairs, ["model_name"]), ["model_name"]).collect()
    b = M.scorecard(M.score_histogram(pairs.repartition(13), ["model_name"]), ["model_name"]).collect()
    def key(r):
        return r["model_name"]

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        for f in ("pairs", "positives"):
            assert x[f] == y[f]
        for f in ("auc", "accuracy", "log_loss", "gini"):
            assert math.isclose(x[f], y[f], rel_tol=1e-12)
