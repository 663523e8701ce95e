"""Running totals over an ordered key without putting a whole group in one task.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one
task. For ROC curves the group is a model and x its score, so at scale one task
would hold every distinct score of a model. Here x is cut into fixed-width
buckets: bucket totals (groups x buckets rows, bounded) give the offset of
each bucket, and the running sum is then taken inside ``(group, bucket)``
partitions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    lo: float = 0.0,
    hi: float = 1.0,
    buckets: int = 1024,
    suffix: str = "_ge",
) -> DataFrame:
    """Add ``<v><suffix>`` = sum of v over rows of the same group with order_col >= this row's.

    Rows should be distinct in (group_cols, order_col); equal keys are summed
    together anyway because the inner frame is a RANGE frame. Values outside
    [lo, hi] go to the edge buckets, which keeps results exact.
    """
    g = list(group_cols)
    width = (hi - lo) / buckets
    b = F.least(F.greatest(F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    with_b = df.withColumn("_bucket", b)
    totals = with_b.groupBy(*g, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    above = Window.partitionBy(*g).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(above), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    inner = Window.partitionBy(*g, "_bucket").orderBy(F.col(order_col).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Null-safe keys: a NULL group (say, an unknown region) is a group of its own.
    o = offsets.select(*[F.col(c).alias(f"_k_{c}") for c in g], F.col("_bucket").alias("_k_bucket"), *[f"_o_{v}" for v in value_cols])
    cond = [with_b["_bucket"] == o["_k_bucket"]] + [with_b[c].eqNullSafe(o[f"_k_{c}"]) for c in g]
    joined = with_b.join(o, on=cond, how="inner")
    return joined.select(
        *[with_b[c] for c in df.columns],
        *[(F.sum(v).over(inner) + F.col(f"_o_{v}")).alias(f"{v}{suffix}") for v in value_cols],
    )


def running_totals_asc(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    buckets: int = 64,
    accuracy: int = 1000,
) -> DataFrame:
    """Add ``<v>_le`` (sum of v over rows of the group with order_col <= this row's) and ``<v>_all``.

    For an unbounded key (any double), bucket edges are approximate quantiles
    of the key per group, so each (group, bucket) partition holds about
    1/buckets of a group's distinct keys however skewed they are. Edges and
    bucket totals are bounded by groups x buckets rows.
    """
    g = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*g).agg(F.array_distinct(F.percentile_approx(order_col, probs, accuracy)).alias("_edges"))
    with_b = df.join(edges, g, "inner").withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e < F.col(order_col))).cast("int")
    ).drop("_edges")
    totals = with_b.groupBy(*g, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    below = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(below), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        *[F.sum(f"_t_{v}").over(whole).alias(f"{v}_all") for v in value_cols],
    )
    inner = Window.partitionBy(*g, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = with_b.join(offsets, [*g, "_bucket"], "inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(v).over(inner) + F.col(f"_o_{v}")).alias(f"{v}_le") for v in value_cols],
        *[f"{v}_all" for v in value_cols],
    )
