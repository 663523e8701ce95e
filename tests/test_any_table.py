"""The workflow on files of any layout."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tabprep.plans.workflow import MissingColumns, Settings, classify_files
from tabprep.sources.io import write_csv


def _made_up(spark, rows: int, first: int):
    """Made-up sales: a shop's kind and a price tell whether something is sold."""
    df = spark.range(first, first + rows).select(F.concat(F.lit("k"), "id").alias("key"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("label"), F.round(F.rand(1) * 9, 2).alias("a price"), (F.col("id") % 5 == 0).alias("open"), F.current_date().alias("day"))
    return df.withColumn("sold", ((F.col("a price") > 4) | (F.col("label") == "a")).cast("int"))


@pytest.fixture(scope="module")
def files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train, score = _made_up(spark, 1500, 0), _made_up(spark, 300, 5000)
    train.write.parquet(f"{folder}/train")
    score.drop("sold").write.parquet(f"{folder}/score")
    return folder, score, (write_csv(train, f"{folder}/train_text", "|"), write_csv(score.drop("sold"), f"{folder}/score_text", "|"))


def test_parquet_and_text_with_options(spark, files):
    folder, score, texts = files
    options = Settings(family="tree", keep_flat_columns=True, id_as_feature=False, unseen_to_mode=True)
    runs = [
        classify_files(spark, f"{folder}/train", f"{folder}/score", "key", "sold"),
        classify_files(spark, *texts, "key", "sold", ["day"], "csv", "|", settings=options),
    ]
    for run in runs:
        assert run.validation.first()["auc"] > 0.9
        found = run.predictions.join(score.select(F.col("key").alias("id"), "sold"), "id")
        assert found.count() == 300 and found.where("prediction = sold").count() > 240


def test_missing_columns_and_unknown_formats_are_rejected(spark, files):
    folder, _, _ = files
    with pytest.raises(MissingColumns, match="nothing"):
        classify_files(spark, f"{folder}/train", f"{folder}/score", "key", "sold", ["nothing"])
    with pytest.raises(MissingColumns, match="price"):
        narrow = f"{folder}/narrow"
        spark.read.parquet(f"{folder}/score").drop("a price").write.parquet(narrow)
        classify_files(spark, f"{folder}/train", narrow, "key", "sold")
    with pytest.raises(ValueError, match="format"):
        classify_files(spark, f"{folder}/train", f"{folder}/score", "key", "sold", fmt="xml")
