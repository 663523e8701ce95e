"""Learned scores against held-out labels, and odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tabprep.llm.quality_classifier import isotonic, quality_scores, score_quality
from tabprep.llm.toxicity import score_toxicity, toxicity_scores


def area(score: np.ndarray, label: np.ndarray) -> float:
    pairs = score[label == 1][:, None] - score[label == 0][None]
    return float(((pairs > 0) + 0.5 * (pairs == 0)).mean())


@pytest.mark.parametrize(("query", "label", "least_area", "least_right"), [(quality_scores, "quality", 0.95, 0.95), (toxicity_scores, "toxic", 0.95, 0.95)])
def test_held_out_labels(spark, data_root, query, label, least_area, least_right):
    folder = os.path.join(data_root, "sf0.1")
    scores = query(spark, folder)
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").select("score", "predicted", label).toPandas()
    y = rows[label].to_numpy()
    assert rows.score.between(0, 1).all()
    assert area(rows.score.to_numpy(), y) >= least_area
    assert (rows.predicted == y).mean() >= least_right


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_odd_tables(spark, score, label):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "x " * 9000, "c")], "doc_id long, text string, score string")
    nothing = spark.createDataFrame([], f"doc_id long, {label} int")
    assert [r.score for r in score(docs, nothing).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], f"doc_id long, {label} int")
    rows = score(docs, some).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), some).count() == 0


def test_isotonic():
    assert isotonic(np.array([1.0, 0, 2, 1]), np.array([1.0, 3, 1, 1])).tolist() == [0.25, 0.25, 1.5, 1.5]
