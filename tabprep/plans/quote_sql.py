"""SQL fragments over the quote tables, shared by the reference SQL beside each job.

The reference SQL restates what a job returns in plain SQL (DuckDB dialect)
over views named after the tables; tests compare each job with it. Column
lists come from the declared quote schema.
"""

from __future__ import annotations

from tabprep.sources.schemas import DOUBLE_FEATURES, STRING_FEATURES, feature_names, quote_schema

IGNORED = ("quote_date", "agency_id", "sales_14")
CATEGORICAL = [c for c in feature_names() if c in STRING_FEATURES and c not in IGNORED]
NUMERIC = [c for c in feature_names() if c not in STRING_FEATURES]
ALL_TRAIN = [f.name for f in quote_schema(True).fields]


def long_text(table: str, columns=None, extra: str = "") -> str:
    """SELECT of (column_name, value) rows, NULLs kept, for string columns."""
    cols = CATEGORICAL if columns is None else columns
    items = ", ".join(f"{{'column_name': '{c}', 'value': {c}}}" for c in cols)
    return f"SELECT {extra}unnest([{items}]) AS u FROM {table}"


def long_number(table: str, columns=None, where: str = "") -> str:
    """SELECT of (column_name, value double) rows with NaN as NULL, for numeric columns."""
    cols = NUMERIC if columns is None else columns

    def val(c):
        return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c in DOUBLE_FEATURES else f"{c}::DOUBLE"

    items = ", ".join(f"{{'column_name': '{c}', 'value': {val(c)}}}" for c in cols)
    return f"SELECT unnest([{items}]) AS u FROM {table} {where}"


def missing_flags(table: str, columns=None, nan: bool = True) -> str:
    """SELECT of (column_name, missing) rows: NULL, or NaN in double columns when ``nan``."""
    cols = ALL_TRAIN if columns is None else columns

    def flag(c):
        return f"({c} IS NULL OR isnan({c}))" if nan and c in DOUBLE_FEATURES else f"({c} IS NULL)"

    items = ", ".join(f"{{'column_name': '{c}', 'missing': {flag(c)}}}" for c in cols)
    return f"SELECT unnest([{items}]) AS u FROM {table}"


def unit_hash(seed: int, col: str) -> str:
    return f"(concat('0x', substr(md5(concat('{seed}:', {col})), 1, 8))::BIGINT / 4294967296e0)"


# Production-model pairs: distinct scores with p1 joined to the latest decisive outcome.
PAIRS_CTE = """
lab AS (
  SELECT quote_id, converted AS label FROM (
    SELECT quote_id, converted,
           row_number() OVER (PARTITION BY quote_id ORDER BY recorded_at DESC, outcome_id DESC) AS rn
    FROM quote_outcomes WHERE converted IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT DISTINCT s.quote_id, s.model_name, s.p1, s.scored_at, s.run_id, lab.label
  FROM score_log s JOIN lab USING (quote_id) WHERE s.p1 IS NOT NULL)"""
