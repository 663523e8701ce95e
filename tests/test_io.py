"""Sources and sinks: CSV round trips, declared schemas, formats and loading rules."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabprep.plans import cleaning
from tabprep.sources.io import NULL_MARK, SchemaMismatch, load_data, one_schema, read_parquet, write_csv, write_predictions
from tabprep.sources.schemas import quote_schema


def test_csv_round_trip_keeps_rows_and_types(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b;c", None)], "id int, c string, x double")
    df.write.option("header", True).option("sep", ";").csv(f"{folder}/t")
    back = load_data(spark, f"{folder}/t", fmt="csv", sep=";")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "double"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_gives_back_every_value(spark):
    # made-up values that are easy to take for something else
    texts = [None, "", " ", " a ", "a;b", 'say "hi"', '"', "\\", "\\N", "\\\\N", "\\N\n", "N", "null", "NaN", "two\nlines", "cr\r\nlf", "\r", "\t", "#x", "é", "'", "1"]
    df = spark.createDataFrame([(i, t, float("nan") if i == 3 else None if i == 4 else i / 3) for i, t in enumerate(texts)], "`i d` int, t string, x double")
    path = write_csv(df.repartition(3), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", sep=";")
    back = load_data(spark, path, "csv", sep=";", null_mark=NULL_MARK, line_breaks=True)
    assert back.dtypes == df.dtypes
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_one_schema_for_files_with_different_types(spark):
    a, b = (spark.createDataFrame([], s).schema for s in ("a int, b int, c date, d bigint", "a double, b string, c date, e int"))
    assert {c: t.simpleString() for c, t in one_schema(a, b).items()} == {"a": "double", "b": "string", "c": "date", "d": "bigint", "e": "int"}


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError):
        load_data(spark, "/nowhere", fmt="json")


def test_declared_schema_rejects_a_different_file(spark, sf001):
    path = os.path.join(sf001, "quote_score.parquet")
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, schema=quote_schema(labelled=True))
    assert read_parquet(spark, path, schema=quote_schema(labelled=False)).count() > 0


def test_predictions_file_has_header_and_all_ids(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, 1.0, 0.9), (2, 0.0, 0.1)], "id bigint, prediction double, p1 double")
    write_predictions(df, f"{folder}/p")
    lines = "".join(open(os.path.join(f"{folder}/p", f)).read() for f in sorted(os.listdir(f"{folder}/p")) if f.endswith(".csv"))
    assert lines.splitlines()[0] == "id,prediction"
    assert sorted(x for x in lines.splitlines() if x != "id,prediction") == ["1,1.0", "2,0.0"]


def test_loading_quarantines_bad_labels_and_drops_copies(spark, odd):
    valid, quarantine = cleaning.load_quotes(spark, os.path.join(odd, "quote_train.parquet"), labelled=True)
    raw = spark.read.parquet(os.path.join(odd, "quote_train.parquet"))
    good = raw.where(F.col("converted").isin(0, 1))
    assert valid.count() == good.select("quote_id").distinct().count()
    assert valid.select("id").distinct().count() == valid.count()
    assert quarantine.count() == raw.where(~F.col("converted").isin(0, 1) | F.col("converted").isNull()).count()
    assert set(valid.columns) == set(raw.columns) - {"quote_id", "converted", "quote_date"} | {"id", "label"}
