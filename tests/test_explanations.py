"""Which columns move a quote's score, against plain sums over its features."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabprep.operators import encode as E
from tabprep.operators.linear_parts import REST, strongest_columns
from tabprep.plans import modeling
from tabprep.sources.io import read_table, stage


def test_strongest_columns_equal_plain_sums(spark):
    letters = F.element_at(F.array(*map(F.lit, "aabcd")), (F.col("id") % 5 + 1).cast("int"))
    df = stage(spark.range(60).select("id", F.rand(1).alias("x"), F.rand(2).alias("y"), F.lit(2.0).alias("same"), letters.alias("c"), F.reverse(letters).alias("b")), "made_up")
    encoder = E.fit_encoder(df, ["x", "y", "same"], ["c", "b"])
    rows = stage(encoder.transform(df).select("id", "features"), "encoded")
    weights = np.random.default_rng(1).normal(size=encoder.width)
    weights[6:] = weights[3:6]  # columns b and c are equal in all
    owner = ["x", "y", "same", "c", "c", "c", "b", "b", "b"]
    dense = {r.id: r.features.toArray() for r in rows.collect()}
    mean = np.mean(list(dense.values()), axis=0)
    got = defaultdict(dict)
    for r in strongest_columns(rows, rows, encoder, weights, 0.25).collect():
        got[r.id][r["rank"]] = (r.column_name, r.contribution, r.p1)
    assert got.keys() == dense.keys()
    for i, v in dense.items():
        parts = defaultdict(float)
        for name, part in zip(owner, weights * (v - mean), strict=True):
            parts[name] += part
        best = sorted(parts.items(), key=lambda p: (-round(abs(p[1]), 9), p[0]))[:3]
        total = float(weights @ v) + 0.25
        assert [got[i][k][0] for k in (1, 2, 3)] == [c for c, _ in best] and got[i][4][0] == REST
        assert [got[i][k][1] for k in (1, 2, 3)] == pytest.approx([p for _, p in best])
        assert sum(c for _, c, _ in got[i].values()) == pytest.approx(total)
        assert [p for _, _, p in got[i].values()] == pytest.approx([1 / (1 + np.exp(-total))] * 4)


def test_dense_and_sparse_vectors_mix_and_few_columns_are_all_listed(spark):
    df = spark.createDataFrame([(1, 3.0, 0.0), (2, 0.0, 5.0)], "id long, x double, y double")
    encoder = E.fit_encoder(df, ["x", "y"], [])
    rows = spark.createDataFrame([(1, Vectors.dense(3.0, 0.0)), (2, Vectors.sparse(2, {1: 5.0}))], ["id", "features"])
    got = sorted((r.id, r["rank"], r.column_name, round(r.contribution, 9)) for r in strongest_columns(rows, rows, encoder, np.array([1.0, -2.0]), 0.0).collect())
    assert got == [(1, 1, "y", 5.0), (1, 2, "x", 1.5), (1, 4, REST, -3.5), (2, 1, "y", -5.0), (2, 2, "x", -1.5), (2, 4, REST, -3.5)]


def test_every_scoring_quote_is_explained(spark, sf001):
    rows = modeling.explain_scores(spark, sf001).toPandas()
    quotes = read_table(spark, sf001, "quote_score").select("quote_id").distinct().count()
    assert len(rows) == 4 * quotes and not rows.duplicated(["id", "rank"]).any() and not rows.duplicated(["id", "column_name"]).any()
    by_quote = rows.groupby("id").agg(total=("contribution", "sum"), p1=("p1", "first"), different=("p1", "nunique"))
    assert (by_quote.different == 1).all()
    assert np.allclose(1 / (1 + np.exp(-by_quote.total.clip(-700, 700))), by_quote.p1)
