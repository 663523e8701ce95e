"""Profiling jobs over the quote tables in a folder.

Each job takes a session and the folder holding the tables, reads what it
needs, and returns a DataFrame. Jobs that produce a table (the kept, sampled
or cast rows) write it whole to a fresh folder under the work root first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import q, unit_hash
from tabprep.functions.roles import QUOTE_ID, ColumnRoles
from tabprep.operators import distributions as D
from tabprep.operators import profile as P
from tabprep.operators.clean import checked_columns, complete_condition
from tabprep.plans import quote_sql as S
from tabprep.sources.io import new_folder, read_table, write_table


def _train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ColumnRoles]:
    df = read_table(spark, tables_dir, "quote_train")
    return df, ColumnRoles.of(df)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest quote_id (a distributed top-n), shown with all columns."""
    df, _ = _train(spark, tables_dir)
    top = df.orderBy(QUOTE_ID).limit(n)
    top.show(n, truncate=40, vertical=True)
    return top.select("quote_id", "quote_date", "converted", "agency_id")


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, _ = _train(spark, tables_dir)
    return P.schema_report(df)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.table_shape(df, roles)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.column_roles(df, roles)


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features to double; the cast table is written and its schema returned."""
    df, roles = _train(spark, tables_dir)
    cast = df.withColumns({c: q(c).cast("double") for c in roles.numeric})
    path = write_table(cast, new_folder(spark, "cast_columns"))
    return P.schema_report(spark.read.parquet(path))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.class_balance(df, roles.label)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.category_shares(P.level_table(df, roles.categorical))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.value_counts(P.level_table(df, roles.categorical))


def column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.column_modes(P.level_table(df, roles.categorical), roles.categorical)


def distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.distinct_levels(P.level_table(df, roles.categorical))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct levels per categorical column in training and scoring, NULL counting as a level."""
    train, roles = _train(spark, tables_dir)
    score = read_table(spark, tables_dir, "quote_score")
    cols = [c for c in roles.categorical if c in score.columns]
    a = P.level_totals(P.level_table(train, cols)).withColumnRenamed("levels", "train_levels")
    b = P.level_totals(P.level_table(score, cols)).withColumnRenamed("levels", "score_levels")
    return a.join(b, "column_name", "full_outer").select(
        "column_name", F.coalesce("train_levels", F.lit(0)).alias("train_levels"), F.coalesce("score_levels", F.lit(0)).alias("score_levels")
    )


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, _ = _train(spark, tables_dir)
    return P.null_counts(df)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, _ = _train(spark, tables_dir)
    return P.missing_report(df)


def missing_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.missing_by_role(df, roles)


def quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return D.quartiles(df, roles.numeric)


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return D.approx_quartiles(df, roles.numeric)


def approx_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, _ = _train(spark, tables_dir)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return P.approx_level_counts(df, strings)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return D.describe_numeric(df, roles.numeric)


def label_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return P.label_rate_by_category(df, roles.categorical, roles.label)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return D.histogram(df, roles.numeric)


def density_curve(spark: SparkSession, tables_dir: str, column: str = "field_07") -> DataFrame:
    """Kernel density of the premium field per label class."""
    df, roles = _train(spark, tables_dir)
    return D.density_curve(df, column, roles.label)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, roles = _train(spark, tables_dir)
    return D.box_stats(df, roles.numeric)


def category_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, roles = _train(spark, tables_dir)
    score = read_table(spark, tables_dir, "quote_score")
    cols = [c for c in roles.categorical if c in score.columns]
    return P.category_diff(P.level_table(train, cols), P.level_table(score, cols))


def level_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, roles = _train(spark, tables_dir)
    score = read_table(spark, tables_dir, "quote_score")
    cols = [c for c in roles.categorical if c in score.columns]
    return P.level_drift(P.level_table(train, cols), P.level_table(score, cols))


def population_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of every categorical column between training and scoring quotes."""
    train, roles = _train(spark, tables_dir)
    score = read_table(spark, tables_dir, "quote_score")
    cols = [c for c in roles.categorical if c in score.columns]
    return P.population_stability(P.level_table(train, cols), P.level_table(score, cols))


def numeric_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of every numeric column between training and scoring quotes, over training deciles."""
    train, roles = _train(spark, tables_dir)
    return D.numeric_stability(train, read_table(spark, tables_dir, "quote_score"), roles.numeric)


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with nothing missing in any role column (all-NULL columns aside), written whole."""
    df, roles = _train(spark, tables_dir)
    kept = df.where(complete_condition(df, checked_columns(df, roles)))
    path = write_table(kept, new_folder(spark, "complete_rows"))
    return spark.read.parquet(path).select(QUOTE_ID)


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows whose id hash falls under the fraction; copies share an id, so they go together."""
    df, _ = _train(spark, tables_dir)
    kept = df.where(unit_hash(seed, QUOTE_ID) < F.lit(fraction))
    path = write_table(kept, new_folder(spark, "sample_rows"))
    return spark.read.parquet(path).select(QUOTE_ID)


def split_train_validation(spark: SparkSession, tables_dir: str, train_share: float = 0.7, seed: int = 24) -> DataFrame:
    df, _ = _train(spark, tables_dir)
    part = F.when(unit_hash(seed, QUOTE_ID) < F.lit(train_share), "train").otherwise("validation")
    return df.select(QUOTE_ID, part.alias("part"))


def exploratory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers behind count plots, label crosstabs, histograms and box plots, as one long table.

    (section, column_name, item, label, metric, value): bar heights per level,
    label shares per level, bin counts and densities, and box-plot numbers.
    """
    df, roles = _train(spark, tables_dir)
    levels = P.level_table(df, roles.categorical)
    bars = P.value_counts(levels).select(
        F.lit("count_plot").alias("section"), "column_name", F.col("value").alias("item"), F.lit(None).cast("int").alias("label"),
        F.lit("count").alias("metric"), F.col("count").cast("double").alias("value"),
    )
    cross = P.label_rate_by_category(df, roles.categorical, roles.label).select(
        F.lit("label_crosstab").alias("section"), "column_name", F.col("value").alias("item"), "label",
        F.lit("share").alias("metric"), F.col("share").alias("value"),
    )
    hist = D.histogram(df, roles.numeric)
    hist_long = hist.select(
        F.lit("histogram").alias("section"), "column_name", F.col("bin").cast("string").alias("item"), F.lit(None).cast("int").alias("label"),
        F.explode(F.array(
            F.struct(F.lit("count").alias("metric"), F.col("count").cast("double").alias("value")),
            F.struct(F.lit("density").alias("metric"), F.col("density").alias("value")),
        )).alias("m"),
    ).select("section", "column_name", "item", "label", "m.metric", "m.value")
    box = D.box_stats(df, roles.numeric)
    metrics = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    box_long = box.select(
        F.lit("box_plot").alias("section"), "column_name", F.lit(None).cast("string").alias("item"), F.lit(None).cast("int").alias("label"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("section", "column_name", "item", "label", "m.metric", "m.value")
    dens = D.density_curve(df, "field_07", roles.label).select(
        F.lit("density_field_07").alias("section"), F.lit("field_07").alias("column_name"), F.col("x").cast("string").alias("item"),
        "label", F.lit("density").alias("metric"), F.col("density").alias("value"),
    )
    return bars.unionByName(cross).unionByName(hist_long).unionByName(box_long).unionByName(dens)


# --------------------------------------------------------------------------- reference SQL
# Plain SQL restating what each job above returns, over views named after the tables.

_LEVELS = f"l AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_train')}))"
_NUMBERS = f"l AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_number('quote_train')}))"

CLASS_BALANCE_SQL = """
SELECT converted AS label, count(*) AS count, CAST(sum(count(*)) OVER () AS BIGINT) AS total,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS percent
FROM quote_train GROUP BY converted"""

CATEGORY_SHARES_SQL = f"""
WITH {_LEVELS}
SELECT column_name, value, count(*) AS count, CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS total,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS percent
FROM l GROUP BY column_name, value"""

VALUE_COUNTS_SQL = f"""
WITH {_LEVELS}
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
       value, count(*) AS count
FROM l GROUP BY column_name, value"""

COLUMN_MODES_SQL = f"""
WITH {_LEVELS}, c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY column_name, value)
SELECT column_name, first(value ORDER BY n DESC, value ASC) FILTER (WHERE value IS NOT NULL) AS mode,
       coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS count
FROM c GROUP BY column_name"""

DISTINCT_LEVELS_SQL = f"WITH {_LEVELS} SELECT DISTINCT column_name, value FROM l"

LEVEL_COUNTS_SQL = f"""
WITH a AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_train')})),
     b AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_score')})),
     ta AS (SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n FROM a GROUP BY column_name),
     tb AS (SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n FROM b GROUP BY column_name)
SELECT ta.column_name, CAST(ta.n AS BIGINT) AS train_levels, CAST(tb.n AS BIGINT) AS score_levels
FROM ta JOIN tb USING (column_name)"""

NULL_COUNTS_SQL = f"""
WITH m AS (SELECT u.column_name AS column_name, u.missing AS missing FROM ({S.missing_flags('quote_train', nan=False)}))
SELECT column_name, count(*) FILTER (WHERE missing) AS null_count FROM m
GROUP BY column_name HAVING count(*) FILTER (WHERE missing) > 0"""

MISSING_REPORT_SQL = f"""
WITH m AS (SELECT u.column_name AS column_name, u.missing AS missing FROM ({S.missing_flags('quote_train', nan=True)}))
SELECT column_name, count(*) FILTER (WHERE missing) AS missing,
       round(count(*) FILTER (WHERE missing) * 100.0::DOUBLE / count(*), 1) AS percent
FROM m GROUP BY column_name HAVING count(*) FILTER (WHERE missing) > 0"""

MISSING_BY_ROLE_SQL = f"""
WITH c AS (SELECT u.column_name AS column_name, u.missing AS missing FROM ({S.missing_flags('quote_train', S.CATEGORICAL, nan=False)})),
     n AS (SELECT u.column_name AS column_name, u.missing AS missing FROM ({S.missing_flags('quote_train', S.NUMERIC, nan=False)}))
SELECT column_name, 'categorical' AS role, count(*) FILTER (WHERE missing) AS null_count FROM c
GROUP BY column_name HAVING count(*) FILTER (WHERE missing) > 0
UNION ALL
SELECT column_name, 'numeric' AS role, count(*) FILTER (WHERE missing) AS null_count FROM n
GROUP BY column_name HAVING count(*) FILTER (WHERE missing) > 0"""

QUARTILES_SQL = f"""
WITH {_NUMBERS}
SELECT column_name,
       quantile_disc(value, 0.25) FILTER (WHERE value IS NOT NULL) AS q1,
       quantile_disc(value, 0.5) FILTER (WHERE value IS NOT NULL) AS q2,
       quantile_disc(value, 0.75) FILTER (WHERE value IS NOT NULL) AS q3
FROM l GROUP BY column_name"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {_NUMBERS}
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY column_name"""

BOX_STATS_SQL = f"""
WITH {_NUMBERS},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3,
       min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM l JOIN f USING (column_name) GROUP BY f.column_name, q1, median, q3"""

HISTOGRAM_SQL = f"""
WITH {_NUMBERS},
v AS (SELECT * FROM l WHERE value IS NOT NULL),
st AS (SELECT column_name, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
              quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.75) AS b FROM v GROUP BY column_name),
p AS (SELECT *, CAST(CASE WHEN vmax = vmin THEN 1 ELSE least(greatest(
          CASE WHEN b - a = 0 THEN ceil(sqrt(n)) ELSE ceil((vmax - vmin) / (2.0 * (b - a) * pow(n, -1.0 / 3.0))) END, 1), 50) END
          AS INTEGER) AS k FROM st),
p2 AS (SELECT *, (vmax - vmin) / k AS width FROM p),
bins AS (SELECT column_name, CAST(CASE WHEN width = 0 THEN 0 ELSE least(floor((value - vmin) / width), k - 1) END AS INTEGER) AS bin,
                count(*) AS c FROM v JOIN p2 USING (column_name) GROUP BY ALL),
grid AS (SELECT column_name, n, vmin, width, CAST(unnest(range(0, k)) AS INTEGER) AS bin FROM p2)
SELECT g.column_name, g.bin, vmin + g.bin * width AS lower, vmin + g.bin * width + width AS upper,
       coalesce(c, 0) AS count, CASE WHEN width > 0 THEN coalesce(c, 0) / (n * width) END AS density
FROM grid g LEFT JOIN bins USING (column_name, bin)"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT converted AS label, field_07 AS v FROM quote_train
           WHERE converted IS NOT NULL AND field_07 IS NOT NULL AND NOT isnan(field_07)),
st AS (SELECT label, count(*) AS n, stddev_samp(v) AS s, min(v) AS vmin, max(v) AS vmax FROM v GROUP BY label
       HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT label, n, s * pow(n, -0.2) AS h, vmin, vmax, unnest(range(0, 100)) AS point FROM st),
g2 AS (SELECT label, n, h, point, (vmin - 3 * h) + point * ((vmax + 3 * h) - (vmin - 3 * h)) / 99 AS x FROM g)
SELECT g2.label, CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) / max(n) AS density
FROM g2 JOIN v USING (label) GROUP BY g2.label, point, x"""

LABEL_RATE_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT u.column_name AS column_name, u.value AS value, converted AS label
           FROM ({S.long_text('quote_train', extra='converted, ')}) WHERE converted IS NOT NULL)
SELECT column_name, value, label, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, value) AS share
FROM l GROUP BY column_name, value, label"""

CATEGORY_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_train')}) WHERE u.value IS NOT NULL),
     b AS (SELECT DISTINCT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_score')}) WHERE u.value IS NOT NULL)
SELECT column_name, value, 'train' AS only_in FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT column_name, value, 'score' AS only_in FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""

LEVEL_DRIFT_REPORT_SQL = f"""
WITH a AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_train')})),
     b AS (SELECT u.column_name AS column_name, u.value AS value FROM ({S.long_text('quote_score')})),
     sa AS (SELECT column_name, value, count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS p
            FROM a GROUP BY column_name, value),
     sb AS (SELECT column_name, value, count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS p
            FROM b GROUP BY column_name, value)
SELECT coalesce(sa.column_name, sb.column_name) AS column_name,
       CASE WHEN sa.column_name IS NOT NULL THEN sa.value ELSE sb.value END AS value,
       coalesce(sa.p, 0.0) AS train_percent, coalesce(sb.p, 0.0) AS score_percent,
       coalesce(sb.p, 0.0) - coalesce(sa.p, 0.0) AS diff
FROM sa FULL OUTER JOIN sb ON sa.column_name = sb.column_name AND sa.value IS NOT DISTINCT FROM sb.value"""

PREVIEW_ROWS_SQL = "SELECT quote_id, quote_date, converted, agency_id FROM quote_train ORDER BY quote_id LIMIT 5"

_SHORT_TYPE = """CASE type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                 WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' ELSE lower(type) END"""

_ROLE = """CASE WHEN name = 'quote_id' THEN 'id' WHEN name = 'converted' THEN 'label'
               WHEN name IN ('quote_date', 'agency_id', 'sales_14') THEN 'ignored'
               WHEN type = 'VARCHAR' THEN 'categorical' WHEN type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
               ELSE 'ignored' END"""

SCHEMA_REPORT_SQL = f"""
SELECT CAST(cid + 1 AS INTEGER) AS position, name AS column_name, {_SHORT_TYPE} AS data_type
FROM pragma_table_info('quote_train')"""

CAST_COLUMNS_SQL = f"""
SELECT CAST(cid + 1 AS INTEGER) AS position, name AS column_name,
       CASE WHEN {_ROLE} = 'numeric' THEN 'double' ELSE {_SHORT_TYPE} END AS data_type
FROM pragma_table_info('quote_train')"""

COLUMN_ROLES_SQL = f"SELECT name AS column_name, {_ROLE} AS role FROM pragma_table_info('quote_train')"

TABLE_SHAPE_SQL = f"""
WITH r AS (SELECT {_ROLE} AS role FROM pragma_table_info('quote_train'))
SELECT (SELECT count(*) FROM quote_train) AS rows, CAST((SELECT count(*) FROM r) AS INTEGER) AS columns,
       CAST((SELECT count(*) FROM r WHERE role = 'numeric') AS INTEGER) AS numeric_features,
       CAST((SELECT count(*) FROM r WHERE role = 'categorical') AS INTEGER) AS categorical_features"""

SAMPLE_ROWS_SQL = f"SELECT quote_id FROM quote_train WHERE {S.unit_hash(42, 'quote_id')} < 0.1"

SPLIT_TRAIN_VALIDATION_SQL = f"""
SELECT quote_id, CASE WHEN {S.unit_hash(24, 'quote_id')} < 0.7 THEN 'train' ELSE 'validation' END AS part FROM quote_train"""

POPULATION_STABILITY_SQL = LEVEL_DRIFT_REPORT_SQL.replace(
    "SELECT coalesce(sa.column_name, sb.column_name) AS column_name,",
    "SELECT coalesce(sa.column_name, sb.column_name) AS column_name, sa.p AS tp, sb.p AS sp,",
    1,
)
POPULATION_STABILITY_SQL = f"""
WITH d AS ({POPULATION_STABILITY_SQL}),
f AS (SELECT column_name, greatest(coalesce(tp, 0.0) / 100.0, 1e-4) AS t, greatest(coalesce(sp, 0.0) / 100.0, 1e-4) AS s FROM d)
SELECT column_name, sum((s - t) * ln(s / t)) AS psi, count(*) AS levels FROM f GROUP BY column_name"""

NUMERIC_STABILITY_SQL = f"""
WITH t AS (SELECT u.column_name AS c, u.value AS v FROM ({S.long_number('quote_train')})),
s AS (SELECT u.column_name AS c, u.value AS v FROM ({S.long_number('quote_score')})),
r AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS rk, count(*) OVER (PARTITION BY c) AS n FROM t WHERE v IS NOT NULL),
e AS (SELECT c, list(v) AS edges FROM r WHERE rk IN (SELECT (k * n + 9) // 10 FROM range(1, 10) x(k)) GROUP BY c),
b AS (SELECT c, 't' AS side, CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(coalesce(edges, []), lambda x: x < v)) END AS bin FROM t LEFT JOIN e USING (c)
      UNION ALL SELECT c, 's', CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(coalesce(edges, []), lambda x: x < v)) END FROM s LEFT JOIN e USING (c)),
p AS (SELECT c, bin, greatest(count(*) FILTER (WHERE side = 't') / (SELECT count(*) FROM quote_train), 1e-4) AS t,
             greatest(count(*) FILTER (WHERE side = 's') / (SELECT count(*) FROM quote_score), 1e-4) AS s FROM b GROUP BY c, bin)
SELECT c AS column_name, sum((s - t) * ln(s / t)) AS psi FROM p GROUP BY c"""
