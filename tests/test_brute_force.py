"""Jobs without reference SQL checked against plain-Python versions over the same small tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators.profile import level_table
from tabprep.plans import cleaning, profiling, tables
from tabprep.sources.io import read_table, stage

IGNORED = {"quote_date", "agency_id", "sales_14"}


def _frame(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _roles(pdf):
    cats = [c for c in pdf.columns if pdf[c].dtype == object and c not in IGNORED]
    nums = [c for c in pdf.columns if c not in IGNORED | {"quote_id", "converted"} and c not in cats]
    return cats, nums


def _mode(series):
    counts = series.dropna().value_counts()
    if counts.empty:
        return None
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]


def _fills(pdf):
    cats, nums = _roles(pdf)
    checked = [c for c in ["quote_id", "converted"] + cats + nums if pdf[c].notna().any()]
    complete = pdf[checked].notna().all(axis=1)
    fills = {}
    for c in cats:
        m = _mode(pdf.loc[complete, c])
        fills[c] = m if m is not None else _mode(pdf[c])
    return fills


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_impute_mode_matches_plain_python(spark, folder):
    pdf = _frame(folder, "quote_train")
    fills = _fills(pdf)
    want = set()
    for c, v in fills.items():
        if v is not None:
            want |= {(int(q), c, v) for q in pdf.loc[pdf[c].isna(), "quote_id"]}
    got = {(r["quote_id"], r["column_name"], r["value"]) for r in cleaning.impute_mode(spark, folder).collect()}
    assert got == want


def _rules(pdf):
    fills = _fills(pdf)
    cats, _ = _roles(pdf)
    n = len(pdf)
    rules = {}
    for c in cats:
        col = pdf[c].fillna(fills[c]) if fills[c] is not None else pdf[c]
        counts = col.dropna().value_counts()
        if counts.empty:
            continue
        pct = {v: k * 100.0 / n for v, k in counts.items()}
        if len(counts) > 2 and max(pct.values()) <= 98:
            rare = sorted((v for v, p in pct.items() if p < 0.7), key=lambda v: v.encode("utf-8"))
            rules[c] = (_mode(col), rare)
    return rules, fills


def test_rare_rules_match_plain_python(spark, folder):
    pdf = _frame(folder, "quote_train")
    want, _ = _rules(pdf)
    got = {r["column_name"]: (r["replacing"], list(r["category"])) for r in cleaning.rare_category_rules(spark, folder).collect()}
    assert got == want


def test_fold_and_apply_match_plain_python(spark, folder):
    pdf = _frame(folder, "quote_train")
    rules, fills = _rules(pdf)
    want = set()
    for c, (rep, rare) in rules.items():
        col = pdf[c].fillna(fills[c])
        hit = col.isin(rare)
        want |= {(int(q), c, v, rep) for q, v in zip(pdf.loc[hit, "quote_id"], col[hit])}
    got = {tuple(r) for r in cleaning.fold_rare_categories(spark, folder).collect()}
    assert got == want
    score = _frame(folder, "quote_score")
    want_score = set()
    for c, (rep, rare) in rules.items():
        hit = score[c].isin(rare)
        want_score |= {(int(q), c, v, rep) for q, v in zip(score.loc[hit, "quote_id"], score.loc[hit, c])}
    assert {tuple(r) for r in cleaning.apply_category_rules(spark, folder).collect()} == want_score


def test_alignment_matches_plain_python(spark, folder):
    train, score = _frame(folder, "quote_train"), _frame(folder, "quote_score")
    cats, _ = _roles(train)
    want = set()
    for c in cats:
        a_set, b_set = set(train[c].dropna()), set(score[c].dropna())
        only_a = sorted(a_set - b_set, key=lambda v: v.encode("utf-8"))
        only_b = sorted(b_set - a_set, key=lambda v: v.encode("utf-8"))
        if not only_b:
            continue
        mapping = dict(zip(only_b, only_a)) if len(only_a) == len(only_b) else {b: _mode(train[c]) for b in only_b}
        hit = score[c].isin(only_b)
        want |= {(int(q), c, v, mapping[v]) for q, v in zip(score.loc[hit, "quote_id"], score.loc[hit, c])}
    assert {tuple(r) for r in cleaning.align_categories(spark, folder).collect()} == want


def test_cleaning_reruns_change_nothing_and_scoring_levels_are_known(spark, sf001):
    model, loaded, _ = cleaning.fitted_cleaning(spark, sf001)
    once = model.transform_training(loaded)
    twice = model.transform_training(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    scored = model.transform_scoring(cleaning.loaded_scoring(spark, sf001))
    cats = list(model.roles.categorical)
    unknown = level_table(scored, cats).where(F.col("value").isNotNull()).join(
        level_table(once, cats).select("column_name", "value"), ["column_name", "value"], "left_anti"
    )
    assert unknown.count() == 0


def test_cleaning_changes_list_exactly_the_changed_cells(spark, sf001):
    model, loaded, _ = cleaning.fitted_cleaning(spark, sf001)
    cleaned = model.transform_training(loaded).toPandas().set_index("id")
    before = loaded.toPandas().set_index("id")
    got = {(r["id"], r["column_name"]) for r in cleaning.training_changes(model, loaded).collect()}
    want = set()
    for c in model.roles.categorical + model.roles.numeric:
        for i in cleaned.index:
            a, b = before.at[i, c], cleaned.at[i, c]
            same = (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and (a == b if isinstance(a, str) else math.isclose(float(a), float(b))))
            if not same:
                want.add((int(i), c))
    assert got == want


def test_merging_outcomes_in_parts_equals_one_build(spark, odd):
    events = read_table(spark, odd, "quote_outcomes")
    once = sorted(tables.current_outcomes(events).collect())
    current, merged = spark.createDataFrame([], tables.current_outcomes(events).schema), events.limit(0)
    # late corrections come first, and the last part repeats events merged before
    for part in ("outcome_id % 3 = 2", "outcome_id % 3 = 0", "outcome_id % 3 <> 0"):
        new = events.where(part)
        current = stage(tables.merge_outcomes(current, merged, new), "current")
        merged = merged.union(new)
    assert sorted(current.collect()) == once


def test_complete_rows_match_plain_python(spark, folder):
    pdf = _frame(folder, "quote_train")
    cats, nums = _roles(pdf)
    checked = [c for c in ["quote_id", "converted"] + cats + nums if pdf[c].notna().any()]
    want = sorted(pdf.loc[pdf[checked].notna().all(axis=1), "quote_id"])
    assert sorted(r["quote_id"] for r in profiling.complete_rows(spark, folder).collect()) == want


def test_conversion_after_folding_matches_plain_python(spark, folder):
    pdf = _frame(folder, "quote_train")
    rules, fills = _rules(pdf)
    col = pdf["sales_07"].fillna(fills["sales_07"])
    if "sales_07" in rules:
        mode, rare = rules["sales_07"]
        col = col.where(~col.isin(rare), mode)
    known = pdf["converted"].notna()
    groups = pdf.loc[known, "converted"].groupby(col[known])
    want = {v: (len(g), int(g.sum()), pytest.approx(g.mean())) for v, g in groups}
    got = {r["value"]: (r["quotes"], r["conversions"], r["rate"]) for r in cleaning.conversion_rate_after_folding(spark, folder).collect()}
    assert got == want


def test_cleaning_audit_counts_filled_and_capped_cells(spark, sf001):
    model, loaded, _ = cleaning.fitted_cleaning(spark, sf001)
    pdf = loaded.toPandas()
    audit = {r["column_name"]: r for r in cleaning.cleaning_audit(spark, sf001).collect()}
    assert set(audit) == {*model.roles.categorical, *model.roles.numeric}
    for c, r in audit.items():
        assert r["filled"] == (pdf[c].isna().sum() if pdf[c].notna().any() else 0), c
        if c in model.roles.numeric and model.number_fills.get(c) is not None:
            low, high = model.fences[c]
            values = pdf[c].astype(float).fillna(model.number_fills[c])
            assert (r["capped_low"], r["capped_high"], r["folded"]) == ((values < low).sum(), (values > high).sum(), 0), c
