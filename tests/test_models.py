"""Models clear their quality floors on held-out rows; grids and layouts have the promised shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabprep.operators import metrics as M
from tabprep.operators import models as ML
from tabprep.plans import modeling
from tabprep.sources.io import stage


def _auc(scored):
    hist = M.score_histogram(scored.withColumn("m", F.lit("x")), ["m"], label="label")
    return M.auc_from_histogram(hist, ["m"]).first()["auc"]


def test_logistic_clears_the_auc_floor(spark, sf01):
    lr = modeling.train_logistic(spark, sf01)
    assert lr.where("p1 < 0 OR p1 > 1").count() == 0
    assert _auc(lr) >= 0.75


@pytest.mark.parametrize("train", [modeling.train_tree, modeling.train_forest])
def test_trees_clear_the_auc_floor(spark, sf01, train):
    scored = train(spark, sf01)
    assert scored.where("p1 < 0 OR p1 > 1").count() == 0
    assert _auc(scored) >= 0.70


def test_a_deep_tree_scores_like_shallower_ones(spark, sf01):
    """One fit serves all depths of the grid: cut at a depth, a tree predicts what one fitted to that depth does."""
    train = modeling.prepare_split(spark, sf01).train
    est = ML.estimator("tree")
    assert [len(g) for g in ML.points_by_fit("tree", ML.grid("tree", est))] == [2, 2]
    deep, shallow = (est.fit(train, {est.maxDepth: d}) for d in (7, 5))
    cut = ML.scores_of_smaller(deep, train, [(1, 5), (1, 7)])
    for model, column in ((shallow, "p0"), (deep, "p1")):
        expected = model.transform(train).groupBy("prediction").count().orderBy("prediction").collect()
        found = cut.groupBy(column).count().orderBy(column).collect()
        assert [r["count"] for r in found] == [r["count"] for r in expected]
        assert [r[0] for r in found] == pytest.approx([r[0] for r in expected])


def test_one_forest_serves_all_sizes_of_the_grid(spark, sf01):
    """Its first trees are a smaller forest, which predicts the mean of theirs."""
    rows = modeling.prepare_split(spark, sf01).train
    est = ML.estimator("forest")
    assert ML.points_by_fit("forest", ML.grid("forest", est)) == [[0, 1, 2, 3]]
    forest = est.fit(rows, {est.numTrees: 4})
    assert [ML.leaves_of(t, t.depth) for t in forest.trees] == [ML.leaf_values(t._java_obj.rootNode(), t.depth) for t in forest.trees]
    some = stage(rows.limit(200), "some")
    found = sorted((r["p0"], r["p1"]) for r in ML.scores_of_smaller(forest, some, [(2, 5), (4, 5)]).collect())
    vectors = [r["features"] for r in some.collect()]
    expected = sorted((sum(t.predict(v) for t in forest.trees[:2]) / 2, forest.predict(v)) for v in vectors)
    assert found == [pytest.approx(e) for e in expected]


def test_large_tables_are_fitted_one_after_another():
    assert [ML.fits_at_once(n) for n in (0, 1_000, 1_000_000, 50_000_000)] == [4, 4, 2, 1]


def test_area_of_billions_of_pairs(spark):
    """Five billion pairs of each class: their product is beyond a 64-bit integer."""
    n = 5_000_000_000
    hist = spark.createDataFrame([("m", 0.2, n // 5, n), ("m", 0.9, n - n // 5, 0)], "model string, p1 double, pos bigint, neg bigint")
    for area in (M.auc_from_histogram(hist, ["model"]), M.binned_auc(hist, ["model"])):
        assert area.first()["auc"] == pytest.approx(0.9)


def test_tuning_grid_reports_every_point_and_one_choice(spark, sf001):
    grid = modeling.tune_logistic(spark, sf001).collect()
    assert sorted((r["reg_param"], r["elastic_net"]) for r in grid) == [(0.01, 0.7), (0.01, 0.8), (0.1, 0.7), (0.1, 0.8)]
    assert sum(r["chosen"] for r in grid) == 1
    best = max(grid, key=lambda r: r["mean_auc"])
    assert [r for r in grid if r["chosen"]][0]["mean_auc"] == best["mean_auc"]


def test_encoded_tables_share_one_layout(spark, sf001):
    enc = modeling.encode_train_and_scoring(spark, sf001)
    widths = {r[0] for r in enc.select(F.size("features")).distinct().collect()}
    layout = modeling.assemble_features(spark, sf001)
    assert widths == {layout.count()}


def test_encoded_arrays_are_written_compactly(spark, sf001):
    enc = modeling.encode_on_union(spark, sf001)
    assert {f.rpartition("/")[2].split(".", 1)[1] for f in enc.inputFiles()} == {"zstd.parquet"}
    assert enc.select(F.size("features")).distinct().count() == 1
    assert {r["origin"] for r in enc.select("origin").distinct().collect()} == {"train", "score"}
