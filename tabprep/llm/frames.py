"""Small helpers that the text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def written(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Writes a table to a new folder under the shared checkpoint folder and reads it back.

    This cuts the lineage: a lost executor recomputes from files that all of them can reach. The new folder is added to
    ``made``, for :func:`discard`.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark, made: list[str]) -> None:
    """Deletes folders that :func:`written` has made, once nothing that is still to run reads them."""
    while made:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def row_key(id_col: str, text_col: str) -> F.Column:
    """Tells rows apart whose id is null or not unique. Only rows with the same id and the same text share a key."""
    return F.xxhash64(id_col, text_col)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A numeric Arrow column as NumPy, nulls as 0."""
    if column.null_count:
        column = column.fill_null(0)
    return column.to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Joins sorted batches so that no key is split between two of the tables it yields."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= least_rows:
            values = numbers(batch[key])
            before = numbers(held[-1][key])[-1]
            cut = int(np.argmax(values != before)) if values[-1] != before else len(values)
            if cut < len(values):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def sha256_of(column) -> F.Column:
    return F.sha2(column, 256)
