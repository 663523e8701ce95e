"""Encoding of columns with very many levels, and of tables that are not cleaned yet."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabprep.operators import encode as E
from tabprep.operators import models as ML
from tabprep.plans import cleaning
from tabprep.sources.io import stage


def test_fifty_thousand_levels_encode_train_and_score(spark):
    df = spark.range(60_000).select("id", (F.col("id") % 2).cast("int").alias("label"), F.concat(F.lit("code "), F.col("id") % 50_000).alias("code"), F.rand(3).alias("x"))
    encoder = E.fit_encoder(df, ["x"], ["code"])
    assert encoder.width == 50_000
    encoded = stage(encoder.transform(df).select("id", "label", "features"), "encoded")
    assert encoded.limit(3).select(F.size(vector_to_array("features"))).distinct().collect() == [(50_000,)]
    scored = ML.score(ML.estimator("logistic").setMaxIter(3).fit(encoded), encoded, ["id", "label"])
    # an even code only stands with an even id
    assert scored.where("prediction <> label").count() < 100


def test_layout_names_every_slot(spark):
    df = spark.createDataFrame([(1, "b", 1.0, "x"), (2, "a", 2.0, "x"), (3, "b", None, "x")], "id bigint, c string, n double, one string")
    encoder = E.fit_encoder(df, ["n"], ["c", "one"])
    assert sorted(tuple(r) for r in encoder.layout_frame(spark).collect()) == [(0, "n", None), (1, "c", "b")]


def test_encoding_filled_tables_equals_cleaning_first(spark, sf001):
    loaded, scoring = cleaning.loaded_training(spark, sf001), cleaning.loaded_scoring(spark, sf001)
    model = cleaning.fit_training_cleaning(loaded).aligned_to(scoring)
    in_one = E.encoder_after(model)
    after = E.fit_encoder(model.transform_training(loaded), model.roles.numeric, model.roles.categorical)
    assert (in_one.numeric, in_one.blocks) == (after.numeric, after.blocks)
    for table, cleaned in ((loaded, model.transform_training(loaded)), (scoring, model.transform_scoring(scoring))):
        a = {r[0]: r[1] for r in in_one.transform_filled(model.transform_numbers(table)).select("id", "features").collect()}
        b = {r[0]: r[1] for r in after.transform(cleaned).select("id", "features").collect()}
        assert a == b


def test_columns_of_few_levels_are_encoded_without_a_join(spark):
    df = spark.range(600).selectExpr("id", "CAST(id % 7 AS STRING) AS few", "CAST(id % 500 AS STRING) AS many")
    plan = lambda out: out._jdf.queryExecution().optimizedPlan().toString()
    few, both = E.fit_encoder(df, [], ["few"]), E.fit_encoder(df, [], ["few", "many"])
    assert "Join" not in plan(few.transform(df)) and "Join" in plan(both.transform(df))
    new = spark.createDataFrame([(1, "0", "3"), (2, "6", "499"), (3, "none", None)], "id long, few string, many string")
    slots = {r["id"]: r["features"].indices.tolist() for r in both.transform(new).collect()}
    place = {(r["column_name"], r["value"]): r["position"] for r in both.layout_frame(spark).collect()}
    assert slots == {1: [place["few", "0"], place["many", "3"]], 2: [], 3: []}


def test_a_task_reads_a_bounded_number_of_encoded_rows(spark):
    rows = E.stage_vectors(spark.range(400_000).coalesce(1), "encoded")
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 32 * E.ROWS_PER_FILE
    assert rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= E.ROWS_PER_FILE
