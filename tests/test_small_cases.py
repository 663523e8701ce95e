"""Hand-checkable cases for the cleaning rules, encoders and metrics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabprep.functions.roles import ColumnRoles
from tabprep.operators import clean as C
from tabprep.operators import encode as E
from tabprep.operators import metrics as M
from tabprep.operators import profile as P


def test_gaps_fill_with_complete_row_mode_and_rounded_mean(spark):
    rows = [(1, "a", 1.0, None), (2, "a", 2.0, None), (3, "a", None, 1), (4, "b", 3.0, 1), (5, "b", 4.0, 1), (6, None, None, 1)]
    df = spark.createDataFrame(rows, "id bigint, cat string, num double, other int")
    roles = ColumnRoles.from_schema(df.schema, "id", None, ())
    nulls = {r["column_name"]: r["null_count"] for r in P.null_counts(df).collect()}
    assert nulls == {"cat": 1, "num": 2, "other": 2}
    text, number = C.fit_fills(df, roles)
    assert text == {"cat": "b"}  # the mode of the complete rows, not of the column
    assert number["num"] == 3.0  # 2.5 rounds half away from zero
    filled = C.fill_missing(df, {**text, **number}).orderBy("id").collect()
    assert [r["cat"] for r in filled] == ["a", "a", "a", "b", "b", "b"]
    assert filled[2]["num"] == 3.0 and filled[0]["other"] == 1


def test_sparse_flag_collapses_when_iqr_is_zero(spark):
    df = spark.createDataFrame([(i, 1 if i == 7 else 0) for i in range(8)], "id bigint, x int")
    f = C.fit_fences(df, ["x"], "id", fraction=1.0).first()
    assert (f["lower"], f["upper"]) == (0.0, 0.0)
    assert {r["x"] for r in C.cap_outliers(df, {"x": (0.0, 0.0)}).collect()} == {0.0}


def _single(spark, counts):
    rows = [(v,) for v, n in counts for _ in range(n)]
    return spark.createDataFrame(rows, "c string")


def test_rare_levels_fold_into_the_mode(spark):
    rules = C.rare_rules(_single(spark, [("a", 600), ("b", 387), ("c", 7), ("d", 6)]), ["c"]).collect()
    assert [(r["replacing"], r["category"]) for r in rules] == [("a", ["d"])]


@pytest.mark.parametrize("counts,expected", [([("a", 980), ("b", 15), ("c", 5)], ["c"]), ([("a", 981), ("b", 14), ("c", 5)], None)])
def test_dominant_level_limit_is_inclusive(spark, counts, expected):
    rules = C.rare_rules(_single(spark, counts), ["c"]).collect()
    assert (rules[0]["category"] if rules else None) == expected


def test_two_level_column_is_not_folded(spark):
    assert C.rare_rules(_single(spark, [("N", 995), ("Y", 5)]), ["c"]).count() == 0


def test_levels_index_and_one_hot(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c")], "id bigint, c string")
    idx = {r["value"]: r["index"] for r in E.index_table(df, ["c"]).collect()}
    assert idx == {"c": 0.0, "a": 1.0, "b": 2.0}
    enc = E.fit_encoder(df, [], ["c"])
    vecs = [r["features"] for r in enc.to_arrays(df.orderBy("id"), ["id"]).collect()]
    assert vecs == [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0]]
    slots = {r["value"]: (r["slot"], r["width"]) for r in E.one_hot_table(E.index_table(df, ["c"])).collect()}
    assert slots == {"c": (0, 2), "a": (1, 2), "b": (None, 2)}


def test_blank_and_odd_levels_encode(spark):
    df = spark.createDataFrame([(1, ""), (2, " N"), (3, "it's"), (4, "")], "id bigint, c string")
    enc = E.fit_encoder(df, [], ["c"])
    assert enc.width == 2 and enc.to_arrays(df, ["id"]).count() == 4


SCORES = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.6), (0, 0.5), (1, 0.4), (0, 0.2), (0, 0.1)]


def test_scores_metrics(spark):
    pairs = spark.createDataFrame([("m", lab, p) for lab, p in SCORES], "model string, label int, p1 double")
    hist = M.score_histogram(pairs, ["model"])
    r = M.confusion_rates(hist, ["model"]).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 2, 3, 1)
    assert r["accuracy"] == pytest.approx(5 / 8) and r["sensitivity"] == pytest.approx(2 / 3)
    assert r["specificity"] == pytest.approx(3 / 5) and r["precision"] == pytest.approx(1 / 2) and r["npv"] == pytest.approx(3 / 4)
    card = M.scorecard(hist, ["model"]).first()
    assert card["auc"] == pytest.approx(0.766667, abs=1e-6)
    assert card["gini"] == pytest.approx(0.533333, abs=1e-6)
    assert card["log_loss"] == pytest.approx(0.599022, abs=1e-6)
    area = M.curve_area(M.roc_points(hist, ["model"]), ["model"]).first()["area"]
    assert area == pytest.approx(card["auc"])


def test_single_class_gives_null_auc_and_no_curve(spark):
    pairs = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.7)], "model string, label int, p1 double")
    hist = M.score_histogram(pairs, ["model"])
    assert M.auc_from_histogram(hist, ["model"]).first()["auc"] is None
    assert M.roc_points(hist, ["model"]).count() == 0


def test_probabilities_of_zero_and_one_are_clipped(spark):
    pairs = spark.createDataFrame([("m", 1, 0.0), ("m", 0, 1.0)], "model string, label int, p1 double")
    ll = M.summary_from_histogram(M.score_histogram(pairs, ["model"]), ["model"]).first()["log_loss"]
    expected = (-math.log(1e-15) - math.log(1.0 - (1.0 - 1e-15))) / 2
    assert math.isfinite(ll) and ll == pytest.approx(expected, rel=1e-12)


def test_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, None)], "id bigint, `a.b c` string, `x y` double")
    assert {r["column_name"] for r in P.null_counts(df).collect()} == {"a.b c", "x y"}
    filled = C.fill_missing(df, {"a.b c": "z", "x y": 0.0}).collect()
    assert sorted((r["a.b c"], r["x y"]) for r in filled) == [("a", 1.0), ("z", 0.0)]


def test_nan_is_missing_for_fills_but_not_a_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 2.0), (3, None)], "id bigint, x double")
    assert {r["column_name"]: r["null_count"] for r in P.null_counts(df).collect()} == {"x": 1}
    assert {r["column_name"]: r["missing"] for r in P.missing_report(df).collect()} == {"x": 2}
    assert C.mean_fills(df, ["x"]) == {"x": 2.0}
    assert sorted(r["x"] for r in C.fill_missing(df, {"x": 2.0}).collect()) == [2.0, 2.0, 2.0]


def test_tied_mode_takes_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "c string")
    assert P.column_modes(P.level_table(df, ["c"]), ["c"]).first()["mode"] == "a"


def test_alignment_cases(spark):
    train = spark.createDataFrame([("x", "p", "k"), ("y", "q", "k"), ("y", "r", "m")], "a string, b string, c string")
    score = spark.createDataFrame([("x", "s", "k"), ("y", "t", "z")], "a string, b string, c string")
    cols = ["a", "b", "c"]
    levels = P.level_table(train, cols)
    mapping = C.alignment_mapping(levels, P.column_modes(levels, cols), F.broadcast(P.level_table(score, cols)))
    m = {(r["column_name"], r["value"]): r["replacement"] for r in mapping.collect()}
    # a: nothing new; b: only-in-train {p, q, r} vs only-in-score {s, t}: sizes differ -> training mode
    # c: only-in-train {m} vs only-in-score {z}: same size -> paired
    assert m == {("b", "s"): "p", ("b", "t"): "p", ("c", "z"): "m"}
