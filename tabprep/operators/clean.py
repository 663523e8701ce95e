"""Cleaning: fill, align, fold rare levels and cap, fitted on one table and applied to any.

Fitting runs a fixed number of aggregations whatever the width of the table,
and keeps only per-column statistics. Applying is one projection per table
(``withColumns``), so Catalyst merges every step into a single pass.

Statistics that grow with the number of distinct levels (rare-level lists,
level maps) stay tables, and columns are rewritten by joins with them. Write
such a table before use (``stage``): Spark then knows its size and picks the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import (
    aggregate_sql,
    long_numbers,
    long_strings,
    lookup_sql,
    number_sql,
    q,
    sql_double,
    sql_literal,
    sql_name,
    sql_text,
    unit_hash,
    with_sql_columns,
)
from tabprep.functions.prefix import running_totals_asc
from tabprep.functions.roles import QUOTE_ID, STD_ID, ColumnRoles
from tabprep.operators.profile import column_modes
from tabprep.sources.io import stage, work_root

RARE_PERCENT = 0.7
TOP_PERCENT = 98.0
#: Columns with at most so many levels are looked up within a row, the others by a join.
FEW_LEVELS = 256


# --------------------------------------------------------------------------- fences

def _discrete_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Exact q1, q3 (ranks ceil(p n)) per column with any value; one row per column comes back."""
    hist = long_numbers(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    r = running_totals_asc(hist, ["column_name"], "value", ["count"])

    def at(p: float) -> Column:
        k = F.greatest(F.ceil(F.lit(p) * F.col("count_all")), F.lit(1)) - 1
        return F.min(F.when(F.col("count_le") > k, F.col("value")))

    rows = r.groupBy("column_name").agg(at(0.25).alias("q1"), at(0.75).alias("q3")).collect()
    return {row["column_name"]: (row["q1"], row["q3"]) for row in rows}


def fit_fences(df: DataFrame, numeric: Sequence[str], id_col: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """(column_name, q1, q3, lower, upper) from a seeded id-hash sample of unimputed values.

    q1 and q3 are exact discrete quartiles (ranks ceil(p n)). Rows are sampled
    by the id hash before the columns are unpivoted, so only the sample is
    expanded; a column whose sample holds no value falls back to all rows in a
    second pass over that column alone.
    """
    cols = list(numeric)
    spark = df.sparkSession
    schema = "column_name string, q1 double, q3 double, lower double, upper double"
    if not cols:
        return spark.createDataFrame([], schema)
    got = _discrete_quartiles(df.where(unit_hash(seed, id_col) < F.lit(fraction)), cols)
    missing = [c for c in cols if c not in got]
    if missing:
        # only columns that hold values somewhere need the pass over all rows
        types = {f.name: f.dataType for f in df.schema.fields}
        present = aggregate_sql(df, [f"count({number_sql(c, types[c])}) AS c{i}" for i, c in enumerate(missing)]).first()
        fallback = [c for i, c in enumerate(missing) if present[f"c{i}"] > 0]
        if fallback:
            got.update(_discrete_quartiles(df, fallback))
    rows = []
    for c in cols:
        q1, q3 = got.get(c, (None, None))
        lo = q1 - 1.5 * (q3 - q1) if q1 is not None else None
        hi = q3 + 1.5 * (q3 - q1) if q1 is not None else None
        rows.append((c, q1, q3, lo, hi))
    return spark.createDataFrame(rows, schema)


def cap_sql(name: str, dtype: T.DataType, lower: float | None, upper: float | None) -> str:
    """SQL text of the column as double, held between its fences; NULL and NaN stay."""
    c = f"CAST({sql_name(name)} AS DOUBLE)"
    if lower is None or upper is None:
        return c
    guard = f"{c} IS NULL" + (f" OR isnan({c})" if isinstance(dtype, (T.DoubleType, T.FloatType)) else "")
    lo, hi = sql_double(lower), sql_double(upper)
    return f"CASE WHEN {guard} THEN {c} WHEN {c} > {hi} THEN {hi} WHEN {c} < {lo} THEN {lo} ELSE {c} END"


def cap_outliers(df: DataFrame, fences: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Cap every fenced column in one projection; fenced columns become double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return with_sql_columns(df, {c: cap_sql(c, types[c], lo, hi) for c, (lo, hi) in fences.items() if c in types})


def fences_dict(fences: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Collect fences: one row per numeric column, so the size is bounded by the width."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}


# --------------------------------------------------------------------------- fills

def empty_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Columns holding no non-NULL value (one aggregate)."""
    cols = list(columns)
    if not cols:
        return set()
    row = aggregate_sql(df, [f"count({sql_name(c)}) AS c{i}" for i, c in enumerate(cols)]).first()
    return {c for i, c in enumerate(cols) if row[f"c{i}"] == 0}


def complete_condition(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL (or NaN in floating columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        n = sql_name(c)
        parts.append(f"({n} IS NOT NULL AND NOT isnan({n}))" if isinstance(types[c], (T.DoubleType, T.FloatType)) else f"{n} IS NOT NULL")
    return F.expr(" AND ".join(parts) if parts else "true")


def checked_columns(df: DataFrame, roles: ColumnRoles) -> list[str]:
    """Id, label, categorical and numeric columns, leaving out those NULL in every row."""
    role_cols = [roles.id] + ([roles.label] if roles.label else []) + list(roles.categorical) + list(roles.numeric)
    empty = empty_columns(df, role_cols)
    return [c for c in role_cols if c not in empty]


def mean_fills(df: DataFrame, numeric: Sequence[str], digits: int = 0) -> dict[str, float]:
    """Mean of non-NULL, non-NaN values per column, rounded half away from zero."""
    cols = list(numeric)
    if not cols:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    row = aggregate_sql(df, [f"round(avg({number_sql(c, types[c])}), {digits}) AS c{i}" for i, c in enumerate(cols)]).first()
    return {c: row[f"c{i}"] for i, c in enumerate(cols) if row[f"c{i}"] is not None}


def fill_sql(name: str, dtype: T.DataType, value) -> str:
    """SQL text of the column with NULL (and NaN in floating columns) filled."""
    c = sql_name(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {sql_double(float(value))} ELSE {c} END"
    return f"coalesce({c}, {sql_literal(value, dtype)})"


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN in floating columns) per column in one projection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return with_sql_columns(df, {c: fill_sql(c, types[c], v) for c, v in fills.items() if c in types and v is not None})


# --------------------------------------------------------------------------- rare levels

def rare_rules(df: DataFrame, categorical: Sequence[str], rare_percent: float = RARE_PERCENT, top_percent: float = TOP_PERCENT) -> DataFrame:
    """(column_name, replacing, category): per eligible column, its mode and its levels under rare_percent."""
    return rules_from_levels(
        long_strings(df, categorical).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")), rare_percent, top_percent
    )


def _foldable(levels: DataFrame, top_percent: float) -> DataFrame:
    """(column_name, replacing, rows) for columns with more than 2 levels whose top one holds at most top_percent of the rows."""
    known = F.col("value").isNotNull()
    per_col = levels.groupBy("column_name").agg(
        F.sum("count").alias("rows"), F.count("value").alias("levels"),
        F.min(F.when(known, F.struct((-F.col("count")).alias("k"), F.col("value").alias("v")))).alias("m"),
    )
    return per_col.where((F.col("levels") > 2) & (F.col("m.k") * -100.0 / F.col("rows") <= top_percent)).select("column_name", F.col("m.v").alias("replacing"), "rows")


def rare_levels(levels: DataFrame, rare_percent: float = RARE_PERCENT, top_percent: float = TOP_PERCENT) -> DataFrame:
    """(column_name, value, replacement), one row for each rare level of a (column_name, value, count) table."""
    found = levels.where(F.col("value").isNotNull()).join(_foldable(levels, top_percent), "column_name")
    return found.where(F.col("count") * 100.0 / F.col("rows") < rare_percent).select("column_name", "value", F.col("replacing").alias("replacement"))


def rules_from_levels(levels: DataFrame, rare_percent: float = RARE_PERCENT, top_percent: float = TOP_PERCENT) -> DataFrame:
    """Rare-level rules from a (column_name, value, count) table, NULL counted among the rows, for reading.

    Eligible: more than 2 distinct non-NULL values and a top level holding at
    most top_percent of the rows. Percent = count * 100 / rows. Rare levels are
    those strictly under rare_percent, sorted ascending; the replacement is the
    column's mode (ties to the smallest value).
    """
    rare = rare_levels(levels, rare_percent, top_percent).groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("category"))
    return _foldable(levels, top_percent).join(rare, "column_name", "left").select("column_name", "replacing", F.coalesce("category", F.array().cast("array<string>")).alias("category"))


def rules_as_mapping(rules: DataFrame) -> DataFrame:
    """(column_name, value, replacement) rows from a rule table."""
    return rules.select("column_name", "replacing", F.explode("category").alias("value")).select(
        "column_name", "value", F.col("replacing").alias("replacement")
    )


def text_changes(
    df: DataFrame, key: str, columns: Sequence[str], mapping: DataFrame, fills: Mapping[str, str] | None = None,
    modes: Mapping[str, str] | None = None, unknown_to_mode: bool = False,
) -> DataFrame:
    """(key, column_name, before, after): the text cells that filling and a (column_name, value, replacement) table change.

    All columns are looked up in one join, whatever their number. A column's mode is never replaced, so cells that
    hold it, often most of them, stay out of the join. With ``unknown_to_mode``, values that the table lacks become the mode.
    Repeated rows repeat their cells.
    """
    fills, modes = fills or {}, modes or {}
    items = []
    for c in columns:
        old = f"CAST({sql_name(c)} AS STRING)"
        new = f"coalesce({old}, {sql_text(fills[c])})" if fills.get(c) is not None else old
        same = f"{old} <=> {sql_text(modes[c])}" if modes.get(c) is not None else "false"
        items.append(f"{sql_text(c)}, {old}, CASE WHEN NOT ({same}) THEN {new} END, {sql_text(modes[c]) if unknown_to_mode and modes.get(c) is not None else 'CAST(NULL AS STRING)'}")
    if not items:
        return df.sparkSession.createDataFrame([], f"{sql_name(key)} {df.schema[key].dataType.simpleString()}, column_name string, before string, after string")
    cells = df.selectExpr(sql_name(key), f"stack({len(items)}, {', '.join(items)}) AS (column_name, before, value, other)").where("value IS NOT NULL")
    found = cells.join(mapping.select("column_name", "value", "replacement"), ["column_name", "value"], "left")
    return found.select(key, "column_name", "before", F.coalesce("replacement", "other", "value").alias("after")).where("NOT (before <=> after)")


def put_cells(df: DataFrame, key: str, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the changed (key, column_name, after) cells put into these columns, by one join on the row's key."""
    new = cells.groupBy(q(key).alias("_row")).agg(F.map_from_entries(F.collect_set(F.struct("column_name", "after"))).alias("_new"))
    joined = df.join(new, q(key) == F.col("_row"), "left")
    return joined.selectExpr(*[f"coalesce(try_element_at(_new, {sql_text(c)}), {sql_name(c)}) AS {sql_name(c)}" if c in columns else sql_name(c) for c in df.columns])


def maps_of_few_levels(mapping: DataFrame, result: str) -> tuple[dict[str, dict[str, object]], set[str]]:
    """What a (column_name, value, ``result``) table has for each value of the columns with few levels, and the names of the other columns."""
    sizes = {r["column_name"]: r["count"] for r in mapping.groupBy("column_name").count().collect()}
    many = {c for c, n in sizes.items() if n > FEW_LEVELS}
    maps: dict[str, dict[str, object]] = {c: {} for c in sizes if c not in many}
    for name, value, new in mapping.where(F.col("column_name").isin(list(maps))).select("column_name", "value", result).collect() if maps else ():
        maps[name][value] = new
    return maps, many


def apply_mapping(df: DataFrame, mapping: DataFrame, default: Mapping[str, str] | None = None, key: str | None = None) -> DataFrame:
    """Replace values per column as a written (column_name, value, replacement) table says.

    Other non-NULL values become the column's ``default``, or stay where it has none. ``key`` identifies a row (copies of
    one may repeat it); unless given, it is the standard id or else the quote number.
    """
    key = key or next(c for c in (STD_ID, QUOTE_ID) if c in df.columns)
    names = [r["column_name"] for r in mapping.select("column_name").distinct().collect() if r["column_name"] in df.columns]
    return put_cells(df, key, text_changes(df, key, names, mapping, modes=default, unknown_to_mode=default is not None), names)


# --------------------------------------------------------------------------- alignment

def alignment_mapping(train_levels: DataFrame, train_modes: DataFrame, score_levels: DataFrame) -> DataFrame:
    """(column_name, value, replacement) sending scoring-only levels to training levels.

    Per column, A = non-NULL levels only in training and B = only in scoring,
    each sorted ascending. Equal sizes pair the i-th of B with the i-th of A;
    otherwise all of B goes to the training mode. Empty B maps nothing.
    """
    a = train_levels.where(F.col("value").isNotNull()).select("column_name", "value").distinct().withColumn("_t", F.lit(True))
    b = score_levels.where(F.col("value").isNotNull()).select("column_name", "value").distinct().withColumn("_s", F.lit(True))
    j = a.join(b, ["column_name", "value"], "full_outer")
    only = j.where(F.col("_t").isNull() | F.col("_s").isNull()).select(
        "column_name", "value", F.when(F.col("_t").isNull(), "B").otherwise("A").alias("side")
    )
    w = Window.partitionBy("column_name", "side").orderBy("value")
    ranked = only.withColumn("i", F.row_number().over(w))
    sizes = only.groupBy("column_name").agg(F.count_if(F.col("side") == "A").alias("na"), F.count_if(F.col("side") == "B").alias("nb"))
    bs = ranked.where(F.col("side") == "B").join(sizes.where(F.col("nb") > 0), "column_name")
    as_ = ranked.where(F.col("side") == "A").select("column_name", "i", F.col("value").alias("paired"))
    paired = bs.join(as_, ["column_name", "i"], "left").join(train_modes.select("column_name", "mode"), "column_name", "left")
    return paired.select(
        "column_name", "value", F.when(F.col("na") == F.col("nb"), F.col("paired")).otherwise(F.col("mode")).alias("replacement")
    )


def folded_levels(train_levels: DataFrame, rare: DataFrame, alignment: DataFrame | None = None) -> DataFrame:
    """(column_name, value, replacement) for every known level: aligned to training first, then folded if among the ``rare`` ones."""
    known = train_levels.where(F.col("value").isNotNull()).select("column_name", "value", F.col("value").alias("replacement"))
    if alignment is not None:
        known = known.unionByName(alignment)
    folded = rare.select("column_name", F.col("value").alias("replacement"), F.col("replacement").alias("folded"))
    return known.join(folded, ["column_name", "replacement"], "left").select(
        "column_name", "value", F.coalesce("folded", "replacement").alias("replacement")
    )


# --------------------------------------------------------------------------- fitted cleaning

@dataclass
class CleaningModel:
    """Statistics fitted on a training table, reusable on any table of the same layout."""

    roles: ColumnRoles
    text_fills: dict[str, str]
    number_fills: dict[str, float]
    fences: dict[str, tuple[float | None, float | None]]
    rules: DataFrame
    train_levels: DataFrame
    train_modes: DataFrame
    level_map: DataFrame
    dropped: tuple[str, ...] = field(default=())

    @property
    def fills(self) -> dict[str, object]:
        return {**self.text_fills, **self.number_fills}

    @cached_property
    def modes_by_column(self) -> dict[str, str]:
        return {r["column_name"]: r["mode"] for r in self.train_modes.collect()}

    def modes(self) -> dict[str, str]:
        """The training mode of every categorical column."""
        return self.modes_by_column

    def impute(self, df: DataFrame) -> DataFrame:
        return fill_missing(df, self.fills)

    def cap(self, df: DataFrame) -> DataFrame:
        return cap_outliers(df, self.fences)

    def aligned_to(self, scoring: DataFrame) -> "CleaningModel":
        """This cleaning with the levels that only ``scoring`` has mapped to training levels.

        The mapping is learned here once and saved with the model, so how a row is cleaned later does not depend on
        the rows that arrive with it.
        """
        levels = long_strings(self.impute(scoring), self.text_columns(scoring)).distinct()
        alignment = alignment_mapping(self.train_levels, self.train_modes, levels)
        return replace(self, level_map=stage(folded_levels(self.train_levels, self.rules, alignment), "level_map"))

    def text_columns(self, df: DataFrame) -> list[str]:
        return [c for c in self.roles.categorical if c in df.columns]

    def changed_text(self, df: DataFrame, unknown_to_mode: bool = True) -> DataFrame:
        """(id, column_name, before, after): text cells that filling, aligning and folding change."""
        return text_changes(df, self.roles.id, self.text_columns(df), self.level_map, self.text_fills, self.modes(), unknown_to_mode)

    def changed_numbers(self, df: DataFrame) -> DataFrame:
        """(id, column_name, before, after): numbers that filling and capping change."""
        types = {f.name: f.dataType for f in df.schema.fields}
        after = {}
        for c in self.roles.numeric:
            if c in types and self.number_fills.get(c) is not None:
                lo, hi = self.fences.get(c, (None, None))
                fill = sql_double(float(self.number_fills[c]))
                value = f"coalesce(nanvl(CAST({sql_name(c)} AS DOUBLE), {fill}), {fill})"
                after[c] = value if lo is None or hi is None else f"greatest(least({value}, {sql_double(hi)}), {sql_double(lo)})"
        return number_changes(df, self.roles.id, after)

    def with_text(self, df: DataFrame, changed_text: DataFrame) -> DataFrame:
        """The cleaned table, given its changed text cells."""
        return self._finish(put_cells(self.cap(self.impute(df)), self.roles.id, changed_text, self.text_columns(df)))

    def _transform(self, df: DataFrame, unknown_to_mode: bool) -> DataFrame:
        maps, many = maps_of_few_levels(self.level_map, "replacement")
        modes, new = self.modes(), {}
        for c in self.text_columns(df):
            if c not in many:
                name = sql_name(c)
                mode = sql_text(modes[c]) if modes.get(c) is not None else "NULL"
                found = lookup_sql({k: sql_text(v) for k, v in maps.get(c, {}).items() if v is not None}, name)
                new[c] = f"CASE WHEN {name} IS NULL OR {name} = {mode} THEN {name} ELSE coalesce({found}, {mode if unknown_to_mode else 'NULL'}, {name}) END"
        out = with_sql_columns(self.cap(self.impute(df)), new)
        joined = [c for c in self.text_columns(df) if c in many]
        if joined:
            cells = text_changes(df, self.roles.id, joined, self.level_map, self.text_fills, modes, unknown_to_mode)
            out = put_cells(out, self.roles.id, cells, joined)
        return self._finish(out)

    def transform_training(self, df: DataFrame) -> DataFrame:
        """Fill, fold, cap: the table the statistics were learned from."""
        return self._transform(df, unknown_to_mode=False)

    def transform_scoring(self, df: DataFrame) -> DataFrame:
        """Fill, align and fold levels, cap. A level that neither training nor the alignment knows becomes the training mode."""
        return self._transform(df, unknown_to_mode=True)

    def transform_numbers(self, df: DataFrame) -> DataFrame:
        """Numbers filled and capped, text only filled: all that an encoder needs which knows the level map."""
        return self._finish(self.cap(self.impute(df)))

    def cleaned_levels(self) -> DataFrame:
        """(column_name, value, count) of the cleaned training table, from the counts before folding."""
        known = self.train_levels.where(F.col("value").isNotNull()).join(self.level_map, ["column_name", "value"])
        return known.groupBy("column_name", F.col("replacement").alias("value")).agg(F.sum("count").alias("count"))

    def _finish(self, df: DataFrame) -> DataFrame:
        out = df.drop(*[c for c in self.dropped if c in df.columns])
        return with_sql_columns(out, {c: f"CAST({sql_name(c)} AS DOUBLE)" for c in self.roles.numeric if c in out.columns})

    def save(self, path: str) -> None:
        spark = self.rules.sparkSession
        meta = [(k, "text", v, None) for k, v in self.text_fills.items()] + [(k, "number", None, float(v)) for k, v in self.number_fills.items()]
        spark.createDataFrame(meta, "column_name string, kind string, text string, number double").write.parquet(f"{path}/fills")
        fen = [(k, lo, hi) for k, (lo, hi) in self.fences.items()]
        spark.createDataFrame(fen, "column_name string, lower double, upper double").write.parquet(f"{path}/fences")
        roles = [(n, self.roles.role_of(n), t) for n, t in self.roles.types]
        spark.createDataFrame(roles, "column_name string, role string, data_type string").write.parquet(f"{path}/roles")
        spark.createDataFrame([(c,) for c in self.dropped], "column_name string").write.parquet(f"{path}/dropped")
        self.rules.write.parquet(f"{path}/rules")
        self.train_levels.write.parquet(f"{path}/levels")
        self.train_modes.write.parquet(f"{path}/modes")
        self.level_map.write.parquet(f"{path}/level_map")

    @classmethod
    def load(cls, spark, path: str) -> "CleaningModel":
        fills = spark.read.parquet(f"{path}/fills").collect()
        roles_rows = spark.read.parquet(f"{path}/roles").collect()
        by_role = {r: tuple(x["column_name"] for x in roles_rows if x["role"] == r) for r in ("id", "label", "ignored", "categorical", "numeric")}
        roles = ColumnRoles(
            id=by_role["id"][0], label=(by_role["label"] or (None,))[0], ignored=by_role["ignored"],
            categorical=by_role["categorical"], numeric=by_role["numeric"],
            types=tuple((x["column_name"], x["data_type"]) for x in roles_rows),
        )
        return cls(
            roles=roles,
            text_fills={r["column_name"]: r["text"] for r in fills if r["kind"] == "text"},
            number_fills={r["column_name"]: r["number"] for r in fills if r["kind"] == "number"},
            fences={r["column_name"]: (r["lower"], r["upper"]) for r in spark.read.parquet(f"{path}/fences").collect()},
            rules=spark.read.parquet(f"{path}/rules"),
            train_levels=spark.read.parquet(f"{path}/levels"),
            train_modes=spark.read.parquet(f"{path}/modes"),
            level_map=spark.read.parquet(f"{path}/level_map"),
            dropped=tuple(r["column_name"] for r in spark.read.parquet(f"{path}/dropped").collect()),
        )


def fit_fills(df: DataFrame, roles: ColumnRoles) -> tuple[dict[str, str], dict[str, float]]:
    """Categorical fills (mode of the complete rows, else of all rows) and numeric fills (rounded means)."""
    text, number, _ = fit_fills_and_levels(df, roles)
    return text, number


def fit_fills_and_levels(df: DataFrame, roles: ColumnRoles) -> tuple[dict[str, str], dict[str, float], DataFrame]:
    """Fills, plus the (column_name, value, count) level table of the table as it will be once filled.

    Two passes: one aggregate finds the empty columns and the means; one
    shuffle counts each level (NULL included) overall and among complete rows.
    The filled level table follows from those counts: a column's NULLs move to
    its fill value, so no further pass over the data is needed.
    """
    role_cols = [roles.id] + ([roles.label] if roles.label else []) + list(roles.categorical) + list(roles.numeric)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [f"count({sql_name(c)}) AS n{i}" for i, c in enumerate(role_cols)]
    aggs += [f"round(avg({number_sql(c, types[c])}), 0) AS m{i}" for i, c in enumerate(roles.numeric)]
    row = aggregate_sql(df, aggs).first()
    empty = {c for i, c in enumerate(role_cols) if row[f"n{i}"] == 0}
    number = {c: row[f"m{i}"] for i, c in enumerate(roles.numeric) if row[f"m{i}"] is not None}
    cond = complete_condition(df, [c for c in role_cols if c not in empty])
    long = long_strings(df.withColumn("_complete", cond), roles.categorical, keep=["_complete"])
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_all"), F.count_if("_complete").alias("n_complete"))
    work_root(df.sparkSession)
    counts = counts.checkpoint()  # bounded by the distinct levels

    def pick(n: str) -> Column:
        return F.min(F.when((F.col(n) > 0) & F.col("value").isNotNull(), F.struct((-F.col(n)).alias("k"), F.col("value").alias("v"))))

    modes = counts.groupBy("column_name").agg(pick("n_complete").alias("c"), pick("n_all").alias("a")).collect()
    text = {}
    for m in modes:
        best = m["c"] if m["c"] is not None else m["a"]
        if best is not None:
            text[m["column_name"]] = best["v"]
    filled_value = F.coalesce(F.col("value"), F.try_element_at(_lit_map(text, "string"), F.col("column_name")))
    levels = counts.groupBy("column_name", filled_value.alias("value")).agg(F.sum("n_all").alias("count"))
    return text, number, levels


def fit_cleaning(
    df: DataFrame,
    roles: ColumnRoles,
    seed: int = 42,
    fraction: float = 0.1,
    drop: Sequence[str] = (),
) -> CleaningModel:
    """Fit in a fixed order: fences on unimputed values, fills, then rules on the filled table.

    Three passes over the table whatever its width (the sample for the fences,
    one aggregate, one level count); the level table of the filled table feeds
    both the rare-level rules and the alignment statistics.
    """
    fences = fences_dict(fit_fences(df, roles.numeric, roles.id, seed, fraction))
    text, number, levels = fit_fills_and_levels(df, roles)
    levels = levels.checkpoint()
    modes = column_modes(levels, roles.categorical).select("column_name", "mode")
    rules = stage(rare_levels(levels), "rules")
    return CleaningModel(
        roles=roles, text_fills=text, number_fills=number, fences=fences, rules=rules,
        train_levels=levels, train_modes=modes, level_map=stage(folded_levels(levels, rules), "level_map"), dropped=tuple(drop),
    )


# --------------------------------------------------------------------------- changed cells
# The same steps on the long form (key, column_name, before, after), to list the
# cells a step changes without a wide self-join. Per-column statistics are
# literal maps looked up by column name.

def _lit_map(d: Mapping[str, object], cast: str) -> Column:
    if not d:
        return F.create_map().cast(f"map<string,{cast}>")
    items = []
    for k, v in sorted(d.items()):
        items += [F.lit(k), F.lit(v).cast(cast)]
    return F.create_map(*items)


def text_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, before, after) for string columns, after = before to start."""
    return long_strings(df, columns, keep=[key]).select(key, "column_name", F.col("value").alias("before"), F.col("value").alias("after"))


def number_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, before, after) as double for numeric columns, NaN kept."""
    long = long_numbers(df, columns, keep=[key], keep_nan=True)
    return long.select(key, "column_name", F.col("value").alias("before"), F.col("value").alias("after"))


def number_changes(df: DataFrame, key: str, after: Mapping[str, str]) -> DataFrame:
    """(key, column_name, before, after) for numbers that the SQL expressions in ``after`` change, one row for each cell of a key.

    Unchanged cells never become rows.
    """
    items = []
    for c, new in after.items():
        old = f"CAST({sql_name(c)} AS DOUBLE)"
        items.append(f"CASE WHEN NOT ({old} <=> {new}) THEN named_struct('column_name', {sql_text(c)}, 'before', {old}, 'after', {new}) END")
    if not items:
        return df.sparkSession.createDataFrame([], f"{sql_name(key)} {df.schema[key].dataType.simpleString()}, column_name string, before double, after double")
    return df.selectExpr(sql_name(key), f"inline(array_compact(array({', '.join(items)})))").dropDuplicates([key, "column_name"])


def fill_cells(cells: DataFrame, fills: Mapping[str, object], cast: str) -> DataFrame:
    a = F.col("after")
    missing = a.isNull() | F.isnan(a) if cast == "double" else a.isNull()
    fill = F.try_element_at(_lit_map(fills, cast), F.col("column_name"))
    return cells.withColumn("after", F.when(missing & fill.isNotNull(), fill).otherwise(a))


def cap_cells(cells: DataFrame, fences: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    lo = F.try_element_at(_lit_map({k: v[0] for k, v in fences.items() if v[0] is not None}, "double"), F.col("column_name"))
    hi = F.try_element_at(_lit_map({k: v[1] for k, v in fences.items() if v[1] is not None}, "double"), F.col("column_name"))
    a = F.col("after")
    guard = a.isNull() | F.isnan(a) | lo.isNull()
    return cells.withColumn("after", F.when(guard, a).when(a > hi, hi).when(a < lo, lo).otherwise(a))


def map_cells(cells: DataFrame, mapping: DataFrame, default: Mapping[str, str] | None = None) -> DataFrame:
    """``apply_mapping`` for cells: one join on column name and value."""
    m = mapping.select(F.col("column_name").alias("_c"), F.col("value").alias("_v"), F.col("replacement").alias("_r"))
    j = cells.join(m, (F.col("column_name") == F.col("_c")) & (F.col("after") == F.col("_v")), "left")
    mode = F.when(F.col("after").isNotNull(), F.try_element_at(_lit_map(default or {}, "string"), F.col("column_name")))
    return j.withColumn("after", F.coalesce("_r", mode, "after")).drop("_c", "_v", "_r")


def changed(cells: DataFrame, key: str) -> DataFrame:
    """Cells whose value changed, one row per key and column (copies of a row agree)."""
    return cells.where(~F.col("before").eqNullSafe(F.col("after"))).dropDuplicates([key, "column_name"])
