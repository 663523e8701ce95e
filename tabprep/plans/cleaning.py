"""Cleaning jobs: load, fill, align, fold rare levels, cap, and the fitted cleaning as a whole.

Each job writes the table it produces whole to a fresh folder under the work
root, then returns the cells it changed (or the statistics it learned). The
changed cells are computed on the long form, so listing them reads only the
key and the affected columns.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import dedupe_by_key, long_strings, q, sql_double, sql_name, sql_text
from tabprep.functions.roles import QUOTE_ID, QUOTE_LABEL, STD_ID, STD_IGNORED, STD_LABEL, ColumnRoles
from tabprep.operators import clean as C
from tabprep.operators.profile import column_modes, level_table
from tabprep.plans import quote_sql as S
from tabprep.sources.io import new_folder, read_parquet, read_table, stage, table_path, write_table
from tabprep.sources.schemas import quote_schema


# --------------------------------------------------------------------------- loading

def standardised(raw: DataFrame, id_col: str, label_col: str | None) -> tuple[DataFrame, DataFrame]:
    """The usable rows of a delivered table under standard names, and the others with a reason.

    Rows need a key, and in a labelled table a label of 0 or 1. Rows with equal keys are copies of one delivery and are
    kept once. The key becomes ``id``, the label ``label``.
    """
    reason = F.when(q(id_col).isNull(), f"missing {id_col}")
    if label_col:
        reason = reason.when(q(label_col).isNull(), "label missing").when(~q(label_col).isin(0, 1), "label not 0 or 1")
    flagged = raw.withColumn("_reason", reason)
    valid = dedupe_by_key(flagged.where(F.col("_reason").isNull()).drop("_reason"), [id_col])
    quarantine = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid.withColumnsRenamed({id_col: STD_ID, **({label_col: STD_LABEL} if label_col else {})}), quarantine


def load_quotes(spark: SparkSession, path: str, labelled: bool) -> tuple[DataFrame, DataFrame]:
    """Read a quote file, which must carry exactly the declared columns and types, and standardise it without its date."""
    raw = read_parquet(spark, path, schema=quote_schema(labelled))
    valid, quarantine = standardised(raw, QUOTE_ID, QUOTE_LABEL if labelled else None)
    return valid.drop("quote_date"), quarantine


def _loaded(spark: SparkSession, tables_dir: str, name: str, labelled: bool) -> DataFrame:
    """The loaded table, written once and read back for the steps that follow; unusable rows are written beside it."""
    valid, quarantine = load_quotes(spark, table_path(tables_dir, name), labelled)
    write_table(quarantine, new_folder(spark, "quarantine", name))
    return stage(valid, "loaded", name)


def loaded_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "quote_train", labelled=True)


def loaded_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "quote_score", labelled=False)


def load_training_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_training(spark, tables_dir).select(STD_ID, STD_LABEL)


def load_scoring_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_scoring(spark, tables_dir).select(STD_ID)


# --------------------------------------------------------------------------- single steps on the raw tables

def _raw(spark: SparkSession, tables_dir: str, name: str = "quote_train") -> tuple[DataFrame, ColumnRoles]:
    df = read_table(spark, tables_dir, name)
    return df, ColumnRoles.of(df)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill categorical NULLs with the mode of the complete rows; returns the filled cells."""
    df, roles = _raw(spark, tables_dir)
    text, _ = C.fit_fills(df, roles)
    write_table(C.fill_missing(df, text), new_folder(spark, "impute_mode"))
    cells = C.fill_cells(C.text_cells(df, QUOTE_ID, roles.categorical), text, "string")
    return C.changed(cells, QUOTE_ID).select(QUOTE_ID, "column_name", F.col("after").alias("value"))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill numeric NULL and NaN with the rounded column mean; returns the filled cells."""
    df, roles = _raw(spark, tables_dir)
    number = C.mean_fills(df, roles.numeric)
    write_table(C.fill_missing(df, number), new_folder(spark, "impute_mean"))
    cells = C.fill_cells(C.number_cells(df, QUOTE_ID, roles.numeric), number, "double")
    return C.changed(cells, QUOTE_ID).select(QUOTE_ID, "column_name", F.col("after").alias("value"))


def align_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite scoring levels training never saw; returns the rewritten cells."""
    train, roles = _raw(spark, tables_dir)
    score, _ = _raw(spark, tables_dir, "quote_score")
    cols = [c for c in roles.categorical if c in score.columns]
    train_levels = level_table(train, cols)
    modes = column_modes(train_levels, cols)
    mapping = stage(C.alignment_mapping(train_levels, modes, long_strings(score, cols).distinct()), "mapping")
    return _rewritten(score, cols, mapping, "align_categories")


def _rewritten(df: DataFrame, columns: list[str], mapping: DataFrame, job: str) -> DataFrame:
    """Writes the table with its levels rewritten, and returns the cells that changed."""
    cells = stage(C.text_changes(df, QUOTE_ID, columns, mapping), job, "cells")
    write_table(C.put_cells(df, QUOTE_ID, cells, columns), new_folder(df.sparkSession, job))
    return C.changed(cells, QUOTE_ID).select(QUOTE_ID, "column_name", F.col("before").alias("value_before"), F.col("after").alias("value"))


def _filled_training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ColumnRoles]:
    df, roles = _raw(spark, tables_dir)
    text, _ = C.fit_fills(df, roles)
    return C.fill_missing(df, text), roles


def rare_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled, roles = _filled_training(spark, tables_dir)
    return C.rare_rules(filled, roles.categorical)


def fold_rare_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold rare levels of the mode-filled training table into its modes; returns the folded cells."""
    filled, roles = _filled_training(spark, tables_dir)
    filled = stage(filled, "fold_rare_categories", "input")
    mapping = stage(C.rare_levels(level_table(filled, roles.categorical)), "mapping")
    return _rewritten(filled, list(roles.categorical), mapping, "fold_rare_categories")


def apply_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the training rules to the scoring table as it stands; returns the rewritten cells."""
    filled, roles = _filled_training(spark, tables_dir)
    mapping = stage(C.rare_levels(level_table(filled, roles.categorical)), "mapping")
    score, _ = _raw(spark, tables_dir, "quote_score")
    return _rewritten(score, [c for c in roles.categorical if c in score.columns], mapping, "apply_category_rules")


def iqr_fences(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    df, roles = _raw(spark, tables_dir)
    return C.fit_fences(df, roles.numeric, QUOTE_ID, seed, fraction)


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap numeric features at the sample's fences; returns the capped cells."""
    df, roles = _raw(spark, tables_dir)
    fences = C.fences_dict(C.fit_fences(df, roles.numeric, QUOTE_ID))
    write_table(C.cap_outliers(df, fences), new_folder(spark, "cap_outliers"))
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = C.number_changes(df, QUOTE_ID, {c: C.cap_sql(c, types[c], *fence) for c, fence in fences.items() if fence[0] is not None})
    return cells.select(QUOTE_ID, "column_name", F.col("before").alias("value_before"), F.col("after").alias("value"))


def conversion_rate_after_folding(spark: SparkSession, tables_dir: str, column: str = "sales_07") -> DataFrame:
    """Conversion rate per level of one column once its rare levels are folded into the mode."""
    filled, roles = _filled_training(spark, tables_dir)
    folded = C.apply_mapping(filled, stage(C.rare_levels(level_table(filled, [column])), "mapping"))
    return (
        folded.where(q(roles.label).isNotNull())
        .groupBy(q(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("quotes"), F.count_if(q(roles.label) == 1).alias("conversions"))
        .withColumn("rate", F.col("conversions") / F.col("quotes"))
    )


# --------------------------------------------------------------------------- fitted cleaning on loaded tables

def fit_training_cleaning(loaded: DataFrame, seed: int = 42, ignored: tuple[str, ...] = STD_IGNORED) -> C.CleaningModel:
    """Fit the cleaning of a loaded training table; ``seed`` picks the sample the fences come from."""
    roles = ColumnRoles.from_schema(loaded.schema, STD_ID, STD_LABEL, ignored)
    return C.fit_cleaning(loaded, roles, seed=seed, drop=roles.ignored)


def training_changes(model: C.CleaningModel, loaded: DataFrame) -> DataFrame:
    """Cells of the loaded training table that cleaning changes: (id, column_name, value_text, value_number)."""
    return _changes(model.changed_text(loaded, unknown_to_mode=False), model.changed_numbers(loaded))


def _changes(text: DataFrame, num: DataFrame) -> DataFrame:
    t = text.select(STD_ID, "column_name", F.col("after").alias("value_text"), F.lit(None).cast("double").alias("value_number"))
    n = num.select(STD_ID, "column_name", F.lit(None).cast("string").alias("value_text"), F.col("after").alias("value_number"))
    return t.unionByName(n)


def _cleaned(model: C.CleaningModel, loaded: DataFrame, job: str, scoring: bool) -> DataFrame:
    """Writes the cleaned table, and returns the cells that changed. The text cells are looked up once for both."""
    text = stage(model.changed_text(loaded, unknown_to_mode=scoring), job, "cells")
    write_table(model.with_text(loaded, text), new_folder(loaded.sparkSession, job))
    return _changes(text, model.changed_numbers(loaded))


def fitted_cleaning(spark: SparkSession, tables_dir: str) -> tuple[C.CleaningModel, DataFrame, str]:
    """Load and fit the training cleaning, save the fitted statistics; returns (model, loaded table, saved path)."""
    loaded = loaded_training(spark, tables_dir)
    model = fit_training_cleaning(loaded)
    path = new_folder(spark, "cleaning_model")
    model.save(path)
    return C.CleaningModel.load(spark, path), loaded, path


def clean_training_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, loaded, _ = fitted_cleaning(spark, tables_dir)
    return _cleaned(model, loaded, "clean_training_quotes", scoring=False)


def clean_scoring_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = fitted_cleaning(spark, tables_dir)
    scoring = loaded_scoring(spark, tables_dir)
    return _cleaned(model.aligned_to(scoring), scoring, "clean_scoring_quotes", scoring=True)


def per_table_cleaning(model: C.CleaningModel, scoring: DataFrame) -> C.CleaningModel:
    """The training model with fills and fences refitted on the scoring table itself."""
    r = model.roles
    roles = ColumnRoles.from_schema(scoring.schema, STD_ID, None, r.ignored)
    text, number = C.fit_fills(scoring, roles)
    fences = C.fences_dict(C.fit_fences(scoring, roles.numeric, STD_ID))
    return dataclasses.replace(model, text_fills=text, number_fills=number, fences=fences).aligned_to(scoring)


def clean_scoring_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = fitted_cleaning(spark, tables_dir)
    scoring = loaded_scoring(spark, tables_dir)
    return _cleaned(per_table_cleaning(model, scoring), scoring, "clean_scoring_per_table", scoring=True)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature column: how many values cleaning filled, folded and capped below and above."""
    model, loaded, _ = fitted_cleaning(spark, tables_dir)
    r = model.roles
    # levels are counted before they are looked up: one row for each level and not for each cell
    levels = long_strings(loaded, r.categorical).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    text = C.fill_cells(levels.select("count", "column_name", F.col("value").alias("before"), F.col("value").alias("after")), model.text_fills, "string")
    text = C.map_cells(text.withColumn("filled_value", F.col("after")), model.rules)
    rows = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0)).alias
    t = text.groupBy("column_name").agg(
        rows(F.col("before").isNull() & F.col("filled_value").isNotNull())("filled"), rows(F.col("filled_value") != F.col("after"))("folded"),
        F.lit(0).cast("bigint").alias("capped_low"), F.lit(0).cast("bigint").alias("capped_high"),
    ).withColumn("role", F.lit("categorical"))
    # each cell comes with its column's fill and fences, so nothing is looked up for it
    number = lambda x: "CAST(NULL AS DOUBLE)" if x is None else sql_double(float(x))
    items = [f"{sql_text(c)}, CAST({sql_name(c)} AS DOUBLE), {', '.join(number(x) for x in (model.number_fills.get(c), *model.fences.get(c, (None, None))))}" for c in r.numeric]
    cells = loaded.selectExpr(f"stack({len(items)}, {', '.join(items)}) AS (column_name, before, fill, lower, upper)")
    n = cells.selectExpr("*", "coalesce(nanvl(before, fill), fill) AS after").groupBy("column_name").agg(
        F.count_if(F.expr("(before IS NULL OR isnan(before)) AND fill IS NOT NULL")).alias("filled"),
        F.lit(0).cast("bigint").alias("folded"),
        F.count_if(F.expr("after < lower AND NOT isnan(after)")).alias("capped_low"),
        F.count_if(F.expr("after > upper AND NOT isnan(after)")).alias("capped_high"),
    ).withColumn("role", F.lit("numeric"))
    cols = ["column_name", "role", "filled", "folded", "capped_low", "capped_high"]
    return t.select(cols).unionByName(n.select(cols))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL restating what some jobs above return, over views named after the tables.

_SAMPLE = S.unit_hash(42, "quote_id")

IQR_FENCES_SQL = f"""
WITH l AS (SELECT u.column_name AS column_name, u.value AS value, s FROM ({S.long_number('quote_train').replace('SELECT ', f'SELECT {_SAMPLE} < 0.1 AS s, ', 1)})),
q AS (SELECT column_name,
             quantile_disc(value, 0.25) FILTER (WHERE value IS NOT NULL AND s) AS s1, quantile_disc(value, 0.75) FILTER (WHERE value IS NOT NULL AND s) AS s3,
             quantile_disc(value, 0.25) FILTER (WHERE value IS NOT NULL) AS a1, quantile_disc(value, 0.75) FILTER (WHERE value IS NOT NULL) AS a3
      FROM l GROUP BY column_name),
f AS (SELECT column_name, CASE WHEN s1 IS NOT NULL THEN s1 ELSE a1 END AS q1, CASE WHEN s1 IS NOT NULL THEN s3 ELSE a3 END AS q3 FROM q)
SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f"""

CAP_OUTLIERS_SQL = f"""
WITH fences AS ({IQR_FENCES_SQL}),
c AS (SELECT quote_id, u.column_name AS column_name, u.v AS v FROM (
        SELECT quote_id, unnest([{", ".join(f"{{'column_name': '{c}', 'v': {c}::DOUBLE}}" for c in S.NUMERIC)}]) AS u FROM quote_train))
SELECT DISTINCT quote_id, column_name, v AS value_before, CASE WHEN v > upper THEN upper ELSE lower END AS value
FROM c JOIN fences USING (column_name)
WHERE v IS NOT NULL AND NOT isnan(v) AND (v > upper OR v < lower)"""

IMPUTE_MEAN_SQL = f"""
WITH l AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_number('quote_train')})),
m AS (SELECT column_name, round(avg(value)) AS fill FROM l GROUP BY column_name HAVING count(value) > 0),
c AS (SELECT quote_id, u.column_name AS column_name, u.v AS v FROM (
        SELECT quote_id, unnest([{", ".join(f"{{'column_name': '{c}', 'v': {c}::DOUBLE}}" for c in S.NUMERIC)}]) AS u FROM quote_train))
SELECT DISTINCT quote_id, column_name, fill AS value FROM c JOIN m USING (column_name) WHERE v IS NULL OR isnan(v)"""

