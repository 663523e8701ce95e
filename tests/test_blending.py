"""Picking and blending model families."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Row
from tabprep.plans import workflow
from tabprep.plans.cleaning import loaded_scoring
from tabprep.sources.io import read_table


def _loss(pdf, weights):
    mixed = np.clip(pdf[["a", "b", "c"]].to_numpy() @ np.array(weights), 1e-15, 1 - 1e-15)
    return -np.mean(np.where(pdf["label"] == 1, np.log(mixed), np.log(1 - mixed)))


def test_best_two_are_of_different_families():
    card = [Row(model=m, rank=r) for r, m in enumerate(["boosted_tuned", "boosted", "logistic", "forest", "logistic_tuned"], 1)]
    assert workflow.best_of_two_families(card[::-1]) == ["boosted_tuned", "logistic"]


def test_best_two_score_every_quote(spark, sf001):
    out = workflow.predict_with_best_two(spark, sf001).toPandas()
    ids = sorted(r[0] for r in read_table(spark, sf001, "quote_score").select("quote_id").distinct().collect())
    models = [part.model.unique().tolist() for _, part in out.groupby("rank")]
    assert [len(m) for m in models] == [1, 1] and len({m[0].removesuffix("_tuned") for m in models}) == 2
    assert all(sorted(part.id) == ids for _, part in out.groupby("rank")) and out.p1.between(0, 1).all()
