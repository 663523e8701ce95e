"""The short list of columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabprep.operators import encode as E
from tabprep.operators import models as ML
from tabprep.plans import short_list
from tabprep.sources.io import stage


def test_useful_columns_come_first_and_constant_ones_never(spark):
    df = spark.range(3000).select(
        "id", F.rand(1).alias("x"), F.rand(2).alias("noise"), F.lit(3.0).alias("same"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("c"), F.lit("z").alias("one"),
    )
    df = stage(df.withColumn("label", ((F.col("x") > 0.5) | ((F.col("c") == "a") & (F.col("noise") > 0.1))).cast("int")), "made_up")
    encoder = E.fit_encoder(df, ["x", "noise", "same"], ["c", "one"])
    rows = stage(encoder.transform(df).select("id", "label", "features"), "encoded")
    assert short_list.useful_columns(rows, encoder) == ["x", "c", "noise"]
    assert short_list.useful_columns(rows, encoder, longest=1) == ["x"]
    # a model on some columns equals one fitted on a table that has no others
    few = E.fit_encoder(df, ["x"], ["c"])
    alone = ML.fit("logistic", few.transform(df).select("id", "label", "features"))
    part = short_list.model_on(["c", "x"], rows, encoder)
    assert abs(part.stages[1].coefficients.toArray() - alone.coefficients.toArray()).max() < 1e-3
    area = ML.evaluator("logistic").evaluate
    assert abs(area(part.transform(rows)) - area(alone.transform(few.transform(df)))) < 1e-6


def test_models_on_narrowed_vectors_also_take_whole_ones(spark):
    df = stage(spark.range(900).select("id", F.rand(1).alias("x"), F.rand(2).alias("y"), F.rand(3).alias("z")).withColumn("label", (F.col("x") + F.col("z") * F.rand(4) > 0.8).cast("int")), "made_up")
    encoder = E.fit_encoder(df, ["x", "y", "z"], [])
    rows = stage(encoder.transform(df).select("id", "label", "features"), "encoded")
    kept = short_list.slots_of(["z", "y"], encoder)
    assert kept == [1, 2]
    narrow = short_list.slicer(kept).transform(rows).select("id", "label", F.col("chosen").alias("features"))
    part, whole = short_list.model_on(["z"], narrow, encoder, kept), short_list.model_on(["z"], rows, encoder)
    assert abs(part.stages[1].coefficients[0] - whole.stages[1].coefficients[0]) < 1e-6
    saved = PipelineModel(stages=[short_list.slicer(short_list.slots_of(["z"], encoder)), part.stages[1]])
    area = ML.evaluator("logistic").evaluate
    assert abs(area(saved.transform(rows)) - area(whole.transform(rows))) < 1e-9
