"""Level maps: any number of levels, and the same result in whatever batch a row arrives."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabprep.operators import clean as C
from tabprep.plans import cleaning
from tabprep.sources.io import stage


def test_twenty_thousand_levels_fold_into_the_mode(spark):
    df = spark.range(50_000).select("id", F.when(F.col("id") < 20_000, F.concat(F.lit("it's "), "id")).otherwise("top").alias("code"))
    mapping = stage(C.rules_as_mapping(C.rare_rules(df, ["code"])), "mapping")
    assert mapping.count() == 20_000
    assert C.apply_mapping(df, mapping).groupBy("code").count().collect() == [("top", 50_000)]
    assert C.map_cells(C.text_cells(df, "id", ["code"]), mapping).where("after <> 'top'").count() == 0


def test_cleaning_a_row_does_not_depend_on_its_batch(spark, sf001):
    model, _, _ = cleaning.fitted_cleaning(spark, sf001)
    scoring = cleaning.loaded_scoring(spark, sf001)
    aligned = model.aligned_to(scoring)
    columns = ["id", *(c for c in model.roles.categorical if c in scoring.columns)]
    whole = {r["id"]: r for r in aligned.transform_scoring(scoring).select(columns).collect()}
    for part in ("coverage_08 = 'E1'", "id % 7 = 0"):
        rows = aligned.transform_scoring(scoring.where(part)).select(columns).collect()
        assert rows and all(r == whole[r["id"]] for r in rows)


def test_unknown_levels_become_the_training_mode(spark, sf001):
    model, _, _ = cleaning.fitted_cleaning(spark, sf001)
    # a made-up level that neither table has
    new = cleaning.loaded_scoring(spark, sf001).withColumn("coverage_08", F.lit("made up"))
    assert {r[0] for r in model.transform_scoring(new).select("coverage_08").distinct().collect()} == {model.modes()["coverage_08"]}
