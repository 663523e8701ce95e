"""Table profiles as DataFrames: shapes, roles, counts, levels and missing values.

Categorical profiles all come from one *level table* (column_name, value,
count): the categorical columns are unpivoted inside the scan and counted with
a partially aggregated group-by, so one shuffle serves every column however
wide the table is. Null counts are one aggregate over all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import aggregate_sql, long_strings, names_frame, q, sql_name, sql_text
from tabprep.functions.roles import ColumnRoles


def schema_report(df: DataFrame) -> DataFrame:
    """position (from 1), column_name, data_type as the short SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def column_roles(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    rows = [(f.name, roles.role_of(f.name)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, role string")


def table_shape(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).alias("columns"),
        F.lit(len(roles.numeric)).alias("numeric_features"),
        F.lit(len(roles.categorical)).alias("categorical_features"),
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (NULL its own value), the total and the percent, largest first."""
    counts = df.groupBy(q(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    # one row per label value: a bounded global window
    total = F.sum("count").over(Window.partitionBy())
    return (
        counts.select("label", "count", total.alias("total"))
        .withColumn("percent", F.col("count") * 100.0 / F.col("total"))
        .orderBy(F.col("count").desc())
    )


def level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every categorical column, NULL counted as a value."""
    return long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def category_shares(levels: DataFrame) -> DataFrame:
    """Add total (rows of the table) and percent = count * 100 / total per column."""
    w = Window.partitionBy("column_name")
    return levels.select(
        "column_name", "value", "count", F.sum("count").over(w).alias("total")
    ).withColumn("percent", F.col("count") * 100.0 / F.col("total"))


def value_counts(levels: DataFrame) -> DataFrame:
    """Levels ranked by count descending, ties by value ascending, NULL last."""
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return levels.select("column_name", F.row_number().over(w).cast("int").alias("rank"), "value", "count")


def column_modes(levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column, ties to the smallest; no value gives NULL and 0."""
    best = (
        levels.where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v"))).alias("_m"))
        .select("column_name", F.col("_m.v").alias("mode"), (-F.col("_m.neg")).alias("count"))
    )
    names = names_frame(levels, columns)
    return names.join(best, "column_name", "left").select(
        "column_name", "mode", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def distinct_levels(levels: DataFrame) -> DataFrame:
    return levels.select("column_name", "value")


def level_totals(levels: DataFrame) -> DataFrame:
    """Distinct levels per column, NULL counting as one level."""
    return levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column in one aggregate; columns with none are left out. NaN is a value here."""
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    wide = aggregate_sql(df, [f"count_if({sql_name(c)} IS NULL) AS c{i}" for i, c in enumerate(cols)])
    args = ", ".join(f"{sql_text(c)}, c{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, null_count)").where(F.col("null_count") > 0)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, missing, rows): NULL, or NaN in floating columns, in one aggregate."""
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> str:
        n = sql_name(c)
        return f"{n} IS NULL OR isnan({n})" if isinstance(types[c], (T.DoubleType, T.FloatType)) else f"{n} IS NULL"

    wide = aggregate_sql(df, ["count(1) AS _rows"] + [f"count_if({missing(c)}) AS c{i}" for i, c in enumerate(cols)])
    args = ", ".join(f"{sql_text(c)}, c{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, missing)", "_rows AS rows")


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percent (rounded half up to one decimal) per incomplete column, worst first."""
    m = missing_counts(df)
    return (
        m.where(F.col("missing") > 0)
        .select("column_name", "missing", F.round(F.col("missing") * 100.0 / F.col("rows"), 1).alias("percent"))
        .orderBy(F.col("missing").desc(), "column_name")
    )


def missing_by_role(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Incomplete categorical and numeric columns with their NULL counts."""
    nc = null_counts(df, roles.categorical + roles.numeric)
    role = F.when(F.col("column_name").isin(list(roles.categorical)), "categorical").otherwise("numeric")
    return nc.select("column_name", role.alias("role"), "null_count")


def label_rate_by_category(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Per column, value (NULL included) and label: count and share of the value's labelled rows."""
    long = long_strings(df.where(q(label).isNotNull()), columns, keep=[label])
    counts = long.groupBy("column_name", "value", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name", "value")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def level_drift(train_levels: DataFrame, score_levels: DataFrame) -> DataFrame:
    """Share of each level in two tables and the difference, 0 where a level is absent."""
    a = category_shares(train_levels).select("column_name", "value", F.col("percent").alias("train_percent"))
    b = category_shares(score_levels).select("column_name", "value", F.col("percent").alias("score_percent"))
    cond = (a["column_name"] == b["column_name"]) & a["value"].eqNullSafe(b["value"])
    j = a.join(b, cond, "full_outer")
    return j.select(
        F.coalesce(a["column_name"], b["column_name"]).alias("column_name"),
        F.when(a["column_name"].isNotNull(), a["value"]).otherwise(b["value"]).alias("value"),
        F.coalesce("train_percent", F.lit(0.0)).alias("train_percent"),
        F.coalesce("score_percent", F.lit(0.0)).alias("score_percent"),
    ).withColumn("diff", F.col("score_percent") - F.col("train_percent"))


def category_diff(train_levels: DataFrame, score_levels: DataFrame) -> DataFrame:
    """Non-NULL levels found in only one table: EXCEPT both ways, as one full outer join."""
    a = train_levels.where(F.col("value").isNotNull()).select("column_name", "value", F.lit(1).alias("in_a"))
    b = score_levels.where(F.col("value").isNotNull()).select("column_name", "value", F.lit(1).alias("in_b"))
    j = a.join(b, ["column_name", "value"], "full_outer")
    return j.where(F.col("in_a").isNull() | F.col("in_b").isNull()).select(
        "column_name", "value", F.when(F.col("in_a").isNull(), "score").otherwise("train").alias("only_in")
    )


def approx_level_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct non-NULL values per string column from HyperLogLog++ sketches.

    The columns are unpivoted and sketched per column name, so each group
    carries one sketch (Spark lays a sketch out as one buffer field per
    register word; putting every column's sketch in one row would need tens of
    thousands of fields). Columns whose estimate is under ``exact_below`` are
    recounted exactly on a second, pruned pass; their level sets are small.
    """
    cols = list(columns)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, levels bigint")
    long = long_strings(df, cols).where(F.col("value").isNotNull())
    sketched = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("levels"))
    estimates = {r["column_name"]: r["levels"] for r in sketched.collect()}  # one row per column
    small = [c for c in cols if estimates.get(c, 0) < exact_below]
    exact = {}
    if small:
        lv = level_table(df, small).where(F.col("value").isNotNull())
        exact = {r["column_name"]: r["levels"] for r in level_totals(lv).collect()}
    rows = [(c, int(exact.get(c, 0) if c in small else estimates[c])) for c in cols]
    return spark.createDataFrame(rows, "column_name string, levels bigint")


def population_stability(train_levels: DataFrame, score_levels: DataFrame, floor: float = 1e-4) -> DataFrame:
    """Population stability index per column: sum over levels of (s - t) ln(s / t).

    t and s are each level's share of rows in the two tables (NULL is a level),
    floored at ``floor`` so a level missing from one table stays finite.
    """
    drift = level_drift(train_levels, score_levels)
    t = F.greatest(F.col("train_percent") / 100.0, F.lit(floor))
    s = F.greatest(F.col("score_percent") / 100.0, F.lit(floor))
    return drift.groupBy("column_name").agg(F.sum((s - t) * F.log(s / t)).alias("psi"), F.count(F.lit(1)).alias("levels"))
