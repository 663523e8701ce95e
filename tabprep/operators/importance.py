"""How much a linear model relies on each column, by shuffling the column's values.

A linear score is a sum of what each column adds, so shuffling a column only moves its own part of
the sum from row to row, and no row has to be encoded or scored again. Rows are dealt into random
groups of bounded size, and values are shuffled inside a group: every row still gets the value of a random other
one, without an order over the whole table.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import unit_hash
from tabprep.functions.roles import STD_ID, STD_LABEL
from tabprep.operators import metrics as M
from tabprep.operators.encode import Encoder
from tabprep.operators.linear_parts import column_parts, slot_owners

GROUP_ROWS = 20_000
#: Scores are counted in steps of this size.
STEPS = 10_000


def _shuffled(key: tuple, rows: pa.Table, weights: np.ndarray, owner: np.ndarray, names: list[str], intercept: float, seed: int) -> pa.Table:
    """Labels counted by score, for the rows as they are (column NULL) and with each column shuffled."""
    parts = column_parts(rows["features"].combine_chunks(), weights, owner, len(names))
    label = rows[STD_LABEL].to_numpy().astype(np.int64)
    total = parts.sum(axis=1) + intercept
    found = []
    for k, name in enumerate([*names, None]):
        score = total
        if name is not None and np.ptp(parts[:, k]) > 0:
            order = np.random.default_rng([seed, key[0].as_py(), k]).permutation(len(total))
            score = total - parts[:, k] + parts[order, k]
        step = np.rint(STEPS / (1 + np.exp(-np.clip(score, -500, 500)))).astype(np.int64)
        n = np.bincount(step * 2 + label, minlength=2 * STEPS + 2).reshape(-1, 2)
        used = np.flatnonzero(n.any(axis=1))
        found.append(pa.table({"column_name": pa.array([name] * len(used), pa.string()), "p1": used / STEPS, "pos": n[used, 1], "neg": n[used, 0]}))
    return pa.concat_tables(found)


def permutation_importance(encoded: DataFrame, encoder: Encoder, weights: np.ndarray, intercept: float, columns: list[str], seed: int = 5) -> DataFrame:
    """(column_name, auc_drop): the AUC of a linear model on these rows, less the AUC with the column shuffled.

    ``encoded`` has id, label and features. A column that is the same in all rows, or that the encoder left out, has a drop of 0.
    """
    owner = slot_owners(encoder, columns)
    groups = encoded.count() // GROUP_ROWS + 1
    dealt = encoded.select(STD_LABEL, "features", F.floor(unit_hash(f"shuffle {seed}", STD_ID) * groups).cast("int").alias("part"))
    shuffle = partial(_shuffled, weights=weights, owner=owner, names=columns, intercept=intercept, seed=seed)
    counts = dealt.groupBy("part").applyInArrow(lambda key, rows: shuffle(key, rows), "column_name string, p1 double, pos long, neg long")
    hist = counts.groupBy("column_name", "p1").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    aucs = M.auc_from_histogram(hist.withColumn("column_name", F.coalesce("column_name", F.lit(""))), ["column_name"])
    # one row for each column
    base = aucs.where("column_name = ''").select(F.col("auc").alias("base"))
    return aucs.where("column_name <> ''").join(base).select("column_name", (F.col("base") - F.col("auc")).alias("auc_drop"))
