"""Feature importance, tests over time and retraining."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import encode as E
from tabprep.operators import models as ML
from tabprep.operators.importance import permutation_importance
from tabprep.plans.workflow import Bundle
from tabprep.sources.io import  stage


def test_importance_finds_what_the_label_depends_on(spark):
    df = spark.range(4000).select(
        "id", F.rand(1).alias("x"), F.rand(2).alias("noise"), F.lit(3.0).alias("same"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("c"),
    )
    df = stage(df.withColumn("label", ((F.col("x") > 0.5) | ((F.col("c") == "a") & (F.col("noise") > 0.1))).cast("int")), "made_up")
    encoder = E.fit_encoder(df, ["x", "noise", "same"], ["c"])
    rows = stage(encoder.transform(df).select("id", "label", "features"), "encoded")
    model = ML.fit("logistic", rows)
    drop = {r.column_name: r.auc_drop for r in permutation_importance(rows, encoder, model.coefficients.toArray(), model.intercept, ["x", "noise", "same", "c", "unused"]).collect()}
    assert drop["same"] == drop["unused"] == 0 and drop["x"] > drop["c"] > 0.05 > abs(drop["noise"])
    # against scoring one shuffled table again
    pdf = df.toPandas()
    pdf["x"] = np.random.default_rng(3).permutation(pdf["x"])
    again = encoder.transform(spark.createDataFrame(pdf)).select("id", "label", "features")
    area = ML.evaluator("logistic")
    assert drop["x"] == pytest.approx(area.evaluate(model.transform(rows)) - area.evaluate(model.transform(again)), abs=0.03)
