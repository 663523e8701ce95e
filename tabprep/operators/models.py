"""The four classifier families, their tuning grids, and scoring, on MLlib.

Folds for cross-validation come from the id hash, so they do not depend on
partitioning. Scores are read back as p1 (class-1 probability) with the
prediction p1 > 0.5.

The tree and the forest are regressions on the 0/1 label: variance splits where
the Gini impurity does, a leaf predicts its share of class 1, and neighbouring
leaves that fall on the same side of one half stay apart, which keeps their ranking.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import unit_hash
from tabprep.sources.io import stage

FAMILIES = ("logistic", "tree", "forest", "boosted")
MODEL_SEED = 7
FOLD_SEED = 11
#: Fits run side by side as long as they hold no more rows than this together.
HELD_ROWS = 2_000_000


def estimator(family: str, seed: int = MODEL_SEED, label: str = "label", features: str = "features"):
    """The untuned estimator of a family, with the settings the workflow uses."""
    common = {"labelCol": label, "featuresCol": features}
    if family == "logistic":
        return LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=100, tol=1e-6, fitIntercept=True, **common)
    if family == "tree":
        return DecisionTreeRegressor(maxDepth=3, maxBins=32, impurity="variance", minInstancesPerNode=1, seed=seed, **common)
    if family == "forest":
        return RandomForestRegressor(
            numTrees=20, maxDepth=5, maxBins=32, impurity="variance", bootstrap=True, featureSubsetStrategy="sqrt", seed=seed, **common
        )
    if family == "boosted":
        return GBTClassifier(maxIter=10, maxDepth=5, maxBins=32, stepSize=0.1, lossType="logistic", seed=seed, **common)
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


def grid(family: str, est):
    """The tuning grid of a family, in the order its points are reported."""
    b = ParamGridBuilder()
    if family == "logistic":
        return b.addGrid(est.regParam, [0.1, 0.01]).addGrid(est.elasticNetParam, [0.8, 0.7]).build()
    if family == "tree":
        return b.addGrid(est.maxDepth, [5, 7]).addGrid(est.maxBins, [10, 20]).build()
    if family == "forest":
        return b.addGrid(est.numTrees, [40, 60, 80, 100]).build()
    if family == "boosted":
        return b.addGrid(est.maxIter, [10]).addGrid(est.maxDepth, [6, 7, 10]).build()
    raise ValueError(f"unknown model family {family!r}")


FOLDS = {"logistic": 3, "tree": 5, "forest": 3, "boosted": 3}


def evaluator(family: str, label: str = "label") -> BinaryClassificationEvaluator:
    """Exact area under ROC of the class-1 probability (no down-sampling)."""
    score_col = "prediction" if family in ("tree", "forest") else "probability"
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0)


def with_folds(df: DataFrame, k: int, id_col: str = "id", seed: int = FOLD_SEED) -> DataFrame:
    """Add fold = floor(u(seed, id) * k): equal-probability folds from the id alone."""
    return df.withColumn("fold", F.floor(unit_hash(seed, id_col) * k).cast("int"))


def fit(family: str, train: DataFrame, seed: int = MODEL_SEED):
    return estimator(family, seed).fit(train)


def fits_at_once(rows: int, most: int = 4) -> int:
    """How many fits on so many rows may run side by side. Each keeps its rows in the executors' memory."""
    return max(1, min(most, HELD_ROWS // max(rows, 1)))


#: A fit with the largest value of this setting holds those with smaller values: trees grow level by level, and the trees of
#: a forest don't depend on each other, so its first ones are a smaller forest.
HELD_WITHIN = {"tree": "maxDepth", "forest": "numTrees"}


def points_by_fit(family: str, points: Sequence[dict]) -> list[list[int]]:
    """The places of grid points that one fit serves, in groups. The last of a group is the one to fit."""
    within = HELD_WITHIN.get(family)
    groups: dict[object, list[int]] = {}
    for i, point in enumerate(points):
        key = i if within is None else tuple(sorted((p.name, v) for p, v in point.items() if p.name != within))
        groups.setdefault(key, []).append(i)
    size = {i: next((v for p, v in point.items() if p.name == within), 0) for i, point in enumerate(points)}
    return [sorted(g, key=size.__getitem__) for g in groups.values()]


def size_of(est, point: dict) -> tuple[int, int]:
    """The number of trees and their depth at a grid point of a tree or a forest."""
    return point.get(est.numTrees, est.getNumTrees()) if est.hasParam("numTrees") else 1, point.get(est.maxDepth, est.getMaxDepth())


def leaf_values(node, depth: int) -> list[float]:
    """What the tree under a node predicts for each of its leaves, from left to right, once it is cut at ``depth``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return [node.prediction()]
    leaves = leaf_values(node.leftChild(), depth - 1) + leaf_values(node.rightChild(), depth - 1)
    return leaves if depth > 0 else [node.prediction()] * len(leaves)


def leaves_of(tree, depth: int) -> list[float]:
    """``leaf_values`` of a fitted tree. A whole one is read from its description, without a call for each node."""
    return leaf_values(tree._java_obj.rootNode(), depth) if depth < tree.depth else [float(v) for v in re.findall(r"Predict: (\S+)", tree.toDebugString)]


def _by_leaf(batches: Iterator[pa.RecordBatch], values: list[np.ndarray], label: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf = batch["leaf"].flatten().to_numpy().reshape(len(batch), -1)
        yield pa.RecordBatch.from_pydict({label: batch[label], **{f"p{i}": v[np.arange(len(v)), leaf[:, : len(v)]].mean(axis=1) for i, v in enumerate(values)}})


def scores_of_smaller(model, rows: DataFrame, sizes: Sequence[tuple[int, int]], label: str = "label") -> DataFrame:
    """(label, p0, p1...): what a fitted tree or forest predicts with only so many of its trees, cut at such a depth, for each of ``sizes``."""
    trees = getattr(model, "trees", [model])
    values = []
    for count, depth in sizes:
        leaves = [leaves_of(t, depth) for t in trees[:count]]
        values.append(np.array([v + [0.0] * (max(map(len, leaves)) - len(v)) for v in leaves]))
    found = model.copy().setLeafCol("leaf").transform(rows)
    leaf = vector_to_array("leaf") if len(trees) > 1 else F.array("leaf")
    score = partial(_by_leaf, values=values, label=label)
    columns = f"{label} double, " + ", ".join(f"p{i} double" for i in range(len(values)))
    return found.select(F.col(label).cast("double"), leaf.cast("array<int>").alias("leaf")).mapInArrow(lambda batches: score(batches), columns)


def tune(family: str, train: DataFrame, id_col: str = "id", seed: int = MODEL_SEED, parallelism: int | None = None):
    """Cross-validate the family's grid; returns the model refitted on all of ``train`` and the grid scores.

    Folds are read from ``train`` for each fit, so that only the fits under way hold rows in memory.
    """
    est, judge = estimator(family, seed), evaluator(family)
    points = grid(family, est)
    k = FOLDS[family]
    rows = with_folds(train, k, id_col)

    def areas_of(job: tuple[int, list[int]]) -> dict[int, float]:
        fold, places = job
        model, test = est.fit(rows.where(F.col("fold") != fold), points[places[-1]]), rows.where(F.col("fold") == fold)
        if len(places) == 1:
            return {places[0]: judge.evaluate(model.transform(test))}
        scores = stage(scores_of_smaller(model, test, [size_of(est, points[i]) for i in places]), "tuning")
        return {i: judge.evaluate(scores.withColumnRenamed(f"p{n}", "prediction")) for n, i in enumerate(places)}

    with ThreadPoolExecutor(max_workers=parallelism or fits_at_once(train.count())) as pool:
        areas = list(pool.map(areas_of, product(range(k), points_by_fit(family, points))))
    means = [sum(a[i] for a in areas if i in a) / k for i in range(len(points))]
    best = max(range(len(points)), key=lambda i: (means[i], -i))
    return est.fit(train, points[best]), [({p.name: v for p, v in pm.items()}, m) for pm, m in zip(points, means, strict=True)]


def score(model, df: DataFrame, keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """keep..., prediction (1.0 when p1 > threshold), p1."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1] if "probability" in scored.columns else F.col("prediction")
    out = scored.select(*keep, p1.alias("p1"))
    return out.select(*keep, F.when(F.col("p1") > threshold, 1.0).otherwise(0.0).alias("prediction"), "p1")
