"""What each column adds to the score of a linear model, row by row."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tabprep.functions.roles import STD_ID
from tabprep.operators.encode import Encoder

#: The name that stands for the intercept and all columns that aren't named.
REST = "(rest)"


def slot_owners(encoder: Encoder, columns: list[str]) -> np.ndarray:
    """For each slot of the vectors, the place in ``columns`` of the column that it belongs to."""
    place = {c: k for k, c in enumerate(columns)}
    return np.array([place[c] for c in encoder.numeric] + [place[b.column] for b in encoder.blocks for _ in range(b.levels - 1)], np.int64)


def column_parts(features: pa.Array, weights: np.ndarray, owner: np.ndarray, columns: int) -> np.ndarray:
    """What each column (second axis) adds to the score of each row. Takes sparse and dense vectors."""
    vectors = features.storage if isinstance(features, pa.ExtensionArray) else features
    values, indices = vectors.field("values"), vectors.field("indices")
    sizes = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # a dense vector has a value for every slot in turn
    slot = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slot[np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), sizes)] = indices.flatten().to_numpy()
    added = weights[slot] * values.flatten().to_numpy()
    return np.bincount(row * columns + owner[slot], added, len(sizes) * columns).reshape(-1, columns)


def _strongest(batches: Iterator[pa.RecordBatch], weights: np.ndarray, owner: np.ndarray, names: list[str], usual: np.ndarray, intercept: float, k: int) -> Iterator[pa.RecordBatch]:
    shown = min(k, len(names))
    labels = np.array([*names, REST], object)
    for batch in batches:
        parts = column_parts(batch["features"], weights, owner, len(names)) - usual
        total = parts.sum(axis=1) + usual.sum() + intercept
        # the sort is stable and names ascend, so equal columns stay in the order of their names
        top = np.argsort(-np.abs(parts), axis=1, kind="stable")[:, :shown]
        moved = np.take_along_axis(parts, top, axis=1)
        rest = total - moved.sum(axis=1)
        with np.errstate(over="ignore"):
            p1 = 1 / (1 + np.exp(-total))
        n = len(total)
        yield pa.RecordBatch.from_pydict({
            STD_ID: np.repeat(batch[STD_ID].to_numpy(), shown + 1),
            "rank": pa.array(np.tile([*range(1, shown + 1), k + 1], n), pa.int32()),
            "column_name": pa.array(labels[np.column_stack([top, np.full(n, len(names))]).ravel()], pa.string()),
            "contribution": np.column_stack([moved, rest]).ravel(),
            "p1": np.repeat(p1, shown + 1),
        })


def strongest_columns(encoded: DataFrame, usual: DataFrame, encoder: Encoder, weights: np.ndarray, intercept: float, k: int = 3) -> DataFrame:
    """(id, rank, column_name, contribution, p1): the k columns that move each row's score most from that of a usual row.

    The usual row has the mean of ``usual`` in every slot. A last row for each id, ``(rest)``, holds the usual score and
    what all other columns add; a row's contributions sum to its log odds. With fewer than k columns, all are listed.
    """
    columns = sorted([*encoder.numeric, *(b.column for b in encoder.blocks)])
    owner = slot_owners(encoder, columns)
    means = usual.select(Summarizer.mean(usual["features"])).first()[0].toArray()
    base = np.bincount(owner, weights * means, len(columns))
    explain = partial(_strongest, weights=weights, owner=owner, names=columns, usual=base, intercept=intercept, k=k)
    return encoded.select(STD_ID, "features").mapInArrow(lambda batches: explain(batches), f"{STD_ID} long, rank int, column_name string, contribution double, p1 double")
