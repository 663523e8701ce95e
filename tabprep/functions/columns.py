"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """Column by exact name; safe for names holding dots or spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def unit_hash(seed: int | str, id_col: str | Column) -> Column:
    """Uniform number in [0, 1) from the id: the first 8 hex digits of MD5 of 'seed:id' over 2^32.

    It depends on the id only, so samples, splits and folds built on it do not
    change with partitioning, and copies of a row always land together.
    """
    c = q(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    digits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return digits / F.lit(4294967296.0)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    c = q(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_number(name: str, dtype: T.DataType) -> Column:
    """The value as double with NaN mapped to NULL, so aggregates skip it."""
    c = q(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_sql(values: Mapping[str, str], key: str) -> str:
    """SQL text of what ``values`` has for the text ``key``; NULL where it has nothing. Both sides are SQL, the keys plain texts."""
    if not values:
        return "NULL"
    return f"try_element_at(map({', '.join(f'{sql_text(k)}, {v}' for k, v in values.items())}), CAST({key} AS STRING))"


def _stack(df: DataFrame, items: list[tuple[str, str]], keep: list[str], value_type: str) -> DataFrame:
    """Unpivot with one SQL ``stack`` expression: built and analysed once however many columns there are."""
    spark = df.sparkSession
    if not items:
        schema = ", ".join([f"{sql_name(k)} {df.schema[k].dataType.simpleString()}" for k in keep] + ["column_name string", f"value {value_type}"])
        return spark.createDataFrame([], schema)
    args = ", ".join(f"{sql_text(name)}, {expr}" for name, expr in items)
    return df.selectExpr(*[sql_name(k) for k in keep], f"stack({len(items)}, {args}) AS (column_name, value)")


def long_strings(df: DataFrame, columns: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Unpivot string columns to (keep..., column_name, value), NULLs kept.

    One Generate inside a single scan: every later group-by on (column_name, value)
    is partially aggregated before the shuffle, so one shuffle serves all columns.
    """
    items = [(c, f"CAST({sql_name(c)} AS STRING)") for c in columns]
    return _stack(df, items, list(keep), "string")


def number_sql(name: str, dtype: T.DataType) -> str:
    """SQL text of the value as double with NaN mapped to NULL."""
    n = sql_name(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({n}) THEN NULL ELSE CAST({n} AS DOUBLE) END"
    return f"CAST({n} AS DOUBLE)"


def long_numbers(df: DataFrame, columns: Iterable[str], keep: Iterable[str] = (), keep_nan: bool = False) -> DataFrame:
    """Unpivot numeric columns to (keep..., column_name, value double); NaN becomes NULL unless ``keep_nan``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if keep_nan:
        items = [(c, f"CAST({sql_name(c)} AS DOUBLE)") for c in columns]
    else:
        items = [(c, number_sql(c, types[c])) for c in columns]
    return _stack(df, items, list(keep), "double")


def names_frame(df: DataFrame, names: Iterable[str], role: str | None = None) -> DataFrame:
    """A small table of column names (schema-derived, one row per column)."""
    rows = [(n,) if role is None else (n, role) for n in names]
    schema = "column_name string" if role is None else "column_name string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def utc_date(col: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def sql_double(x: float) -> str:
    """A double literal for SQL text."""
    if x != x or x in (float("inf"), float("-inf")):
        return f"CAST('{x}' AS DOUBLE)"
    return f"{x!r}D"


def sql_literal(value, dtype: T.DataType) -> str:
    """A literal of ``value`` in the SQL type of ``dtype``."""
    if isinstance(dtype, T.StringType):
        return sql_text(str(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return sql_double(float(value))
    return f"CAST({sql_double(float(value))} AS {dtype.simpleString().upper()})"


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns by SQL expressions in one projection, keeping column order.

    Built as SQL text, so a projection over hundreds of columns costs one call
    and one parse instead of one Python-to-JVM call per expression node.
    """
    if not exprs:
        return df
    return df.selectExpr(*[f"{exprs[c]} AS {sql_name(c)}" if c in exprs else sql_name(c) for c in df.columns])


def aggregate_sql(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """One global aggregate written as SQL select items over ``df``."""
    return df.sparkSession.sql("SELECT " + ", ".join(exprs) + " FROM {t}", t=df)


def dedupe_by_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    One aggregate with a single struct buffer: partially aggregated before the
    shuffle, so redelivered copies collapse map-side, and cheaper on wide rows
    than one ``first`` buffer per column. Column order is kept.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    row = F.expr(f"any_value(struct({', '.join(sql_name(c) for c in rest)})) AS _row")
    grouped = df.groupBy(*[q(k) for k in keys]).agg(row)
    return grouped.selectExpr(*[sql_name(c) if c in keys else f"_row.{sql_name(c)} AS {sql_name(c)}" for c in df.columns])
