"""Quality scores: a Gaussian-kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features turn the kernel into a dot product, so fitting needs only sums: each task adds up its part
of the normal equations, and one small system is solved. Isotonic regression over a fixed grid of scores then
turns them into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, table, type_of, written
from tabprep.llm.rolling import RunHasher, blocks, byte_values, mix, word_spans

FEATURES = 256
BINS = 1000
RIDGE = 1e-4
STATISTICS = ("words", "word_length", "word_spread", "distinct_words", "lines", "distinct_lines", "capitals", "digits", "symbols", "shouts", "stops", "other_letters")


def _marks(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_CLASSES = [_marks(c) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ".,;:")]
_NOT_LINE_END = ~_marks("\n")


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]).astype(float)


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = np.unique(mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(doc[keys], minlength=len(first) - 1).astype(float)


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text of a block."""
    hasher = RunHasher(byte_values(data))
    start, end, words = word_spans(data, bounds)
    line_start, line_end, lines = word_spans(data, bounds, ~_NOT_LINE_END)
    sizes = np.maximum(np.diff(bounds), 1).astype(float)
    n, length = np.diff(words).astype(float), (end - start).astype(float)
    some, rows = np.maximum(n, 1), np.diff(lines).astype(float)
    totals = np.concatenate([[0], np.cumsum(length)]), np.concatenate([[0], np.cumsum(length**2)])
    mean, square = (np.diff(t[words]) / some for t in totals)
    shares = [_per_document(c[data], bounds) / sizes for c in _CLASSES]
    return np.stack([np.log1p(n), np.log1p(mean), np.log1p(np.sqrt(np.maximum(square - mean**2, 0))), _distinct(hasher(start, end), words) / some, np.log1p(rows / some), _distinct(hasher(line_start, line_end), lines) / np.maximum(rows, 1), *(np.sqrt(s) for s in shares), _per_document(data >= 128, bounds) / sizes], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_doc, data, bounds in blocks(batch.column(1)):
            rows = statistics(data, bounds)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first_doc, len(rows)), lists], ["id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return numbers(column.flatten()).reshape(-1, len(STATISTICS))


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    grid: np.ndarray
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / np.sqrt(len(STATISTICS)), (len(STATISTICS), FEATURES))
        waves = np.cos((stats - self.centre) / self.scale @ directions + random.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.grid, self.shares)


def _add_up(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """This task's part of the normal equations, one row for each row of the matrix."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        x = model.features(_matrix(batch.column(0)))
        total += x.T @ np.hstack([x, numbers(batch.column(1)).astype(float)[:, None]])
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array([r.tobytes() for r in total])], ["row", "sums"])


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[row] = totals.get(row, 0) + np.frombuffer(sums.as_buffer(), float)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["row", "sums"])


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest rising sequence: neighbours that fall are pooled to their weighted mean."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools[-1]
            pools[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _bins(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = np.minimum(((model.raw(_matrix(batch.column(0))) + 0.5) / 2 * BINS).astype(np.int32), BINS - 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], ["bin", "label"])


def fit(labelled: DataFrame) -> Model:
    """Fits on rows of ``stats`` and ``label`` (0 or 1). Without rows, every score is 0.5."""
    summary = [f(F.col("stats")[i]).alias(f"{k}{i}") for k, f in (("m", F.avg), ("s", F.stddev_pop)) for i in range(len(STATISTICS))]
    row = labelled.agg(F.count("*").alias("n"), *summary).first()
    zeros = np.zeros(FEATURES + 1)
    if not row["n"]:
        return Model(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), zeros, np.array([0.0]), np.array([0.5]))
    centre = np.array([row[f"m{i}"] for i in range(len(STATISTICS))])
    scale = np.maximum([row[f"s{i}"] for i in range(len(STATISTICS))], 1e-3)
    model = Model(centre, scale, zeros, zeros, zeros)
    parts = labelled.mapInArrow(partial(_add_up, model=model), "row int, sums binary")
    rows = parts.repartition("row").mapInArrow(_sum_rows, "row int, sums binary").collect()
    equations = np.stack([np.frombuffer(r.sums, float) for r in sorted(rows)])
    square = equations[:, :-1] + RIDGE * row["n"] * np.eye(FEATURES + 1)
    model = model._replace(weights=np.linalg.solve(square, equations[:, -1]))
    bins = labelled.mapInArrow(partial(_bins, model=model), "bin int, label double").groupBy("bin").agg(F.count("*").alias("n"), F.avg("label").alias("share")).orderBy("bin").collect()
    n, share = np.array([b.n for b in bins], float), np.array([b.share for b in bins])
    return model._replace(grid=(np.array([b.bin for b in bins]) + 0.5) / BINS * 2 - 0.5, shares=np.clip(isotonic(share, n), 0, 1))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for documents like those labelled 1) of every row.

    ``labels`` has ``id_col`` and ``label_col``; only its rows teach the model, those with a null in either are
    left out. A null text is scored like an empty one. Repeated rows get equal scores; a repeated id counts once
    for each of its rows and labels. Without usable labels every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = written(texts.mapInArrow(_measure, f"id {type_of(docs, id_col)}, stats array<double>"), "quality-statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    model = fit(stats.join(known, "id").select("stats", "label"))
    return stats.mapInArrow(partial(_score, model=model), f"id {type_of(docs, id_col)}, score double").withColumnRenamed("id", id_col)


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned without a held-out third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
