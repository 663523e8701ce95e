"""Declared schemas of the quote tables.

The wide quote layout is generated from a rule: six field groups of numbered
columns, int by default, with the columns below overriding the type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Groups of numbered feature columns and how many each has, in file order.
FEATURE_GROUPS = (("field", 12), ("coverage", 20), ("sales", 20), ("personal", 40), ("property", 30), ("geo", 60))

# Feature columns whose type is not int.
STRING_FEATURES = (
    "field_01", "field_05", "field_09", "field_10", "coverage_08", "coverage_09", "sales_07", "sales_14",
    "personal_07", "personal_16", "personal_17", "personal_18", "personal_19", "property_03", "property_28", "geo_60",
)
DOUBLE_FEATURES = ("field_02", "field_03", "field_07", "coverage_15", "sales_05", "property_05")
BIGINT_FEATURES = ("field_11", "sales_10")


def feature_names() -> list[str]:
    return [f"{g}_{i:02d}" for g, n in FEATURE_GROUPS for i in range(1, n + 1)]


def _feature_type(name: str) -> T.DataType:
    if name in STRING_FEATURES:
        return T.StringType()
    if name in DOUBLE_FEATURES:
        return T.DoubleType()
    if name in BIGINT_FEATURES:
        return T.LongType()
    return T.IntegerType()


def quote_schema(labelled: bool = True) -> T.StructType:
    """quote_train (labelled) or quote_score layout as delivered."""
    fields = [T.StructField("quote_id", T.LongType()), T.StructField("quote_date", T.DateType())]
    if labelled:
        fields.append(T.StructField("converted", T.IntegerType()))
    fields.append(T.StructField("agency_id", T.LongType()))
    fields += [T.StructField(n, _feature_type(n)) for n in feature_names()]
    return T.StructType(fields)


QUOTE_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("quote_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("converted", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("p1", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])

AGENCIES = T.StructType([
    T.StructField("agency_id", T.LongType()),
    T.StructField("agency_code", T.StringType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])


def schema_differences(expected: T.StructType, actual: T.StructType) -> list[str]:
    """Names and types that differ between two schemas (nullability ignored)."""
    exp = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    act = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    problems = []
    ed, ad = dict(exp), dict(act)
    for n, t in exp:
        if n not in ad:
            problems.append(f"missing column {n} {t}")
        elif ad[n] != t:
            problems.append(f"column {n} is {ad[n]}, expected {t}")
    for n, t in act:
        if n not in ed:
            problems.append(f"unexpected column {n} {t}")
    return problems
