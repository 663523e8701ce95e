"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Every coordinate has its own learning rate, and the L1 term leaves most weights at zero, so what is sent to the
executors is a short list of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, table, type_of
from tabprep.llm.rolling import RunHasher, blocks, byte_values, mix, word_spans

BITS = 20
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.1
EPOCHS = 10
#: At most so many labelled documents are learned from, those with the least hashed ids.
SAMPLE = 20_000
#: One model is trained for so many of them; the models' weights are averaged.
SHARD = 2_500
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAPS = np.array([not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128) for b in range(256)])


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hashed feature of every word, word pair and pair with one word between, of a block of texts."""
    start, end, first = word_spans(data, bounds, _GAPS)
    words = RunHasher(byte_values(_LOWER[data]))(start, end)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    docs, found = [doc], [words]
    for gap in (1, 2):
        pair = mix(words[:-gap] * np.uint64(2 * gap + 1) + mix(words[gap:]))
        same = doc[:-gap] == doc[gap:]
        docs.append(doc[:-gap][same])
        found.append(pair[same])
    return np.concatenate(docs), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def train(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all features and, last, of the constant. ``rows``: the distinct features of each document."""
    z, n = np.zeros((2 << BITS) + 1), np.zeros((2 << BITS) + 1)
    constant = 2 << BITS

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at = np.append(rows[k], constant)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope**2
    out = weights(np.arange(len(z)))
    return np.append(out[: 1 << BITS], out[constant])


def _train_shard(part: pa.Table) -> pa.Table:
    part = part.sort_by("id")
    rows: list[np.ndarray] = []
    for _, data, bounds in blocks(part["text"]):
        doc, feature = features(data, bounds)
        keys = np.unique(doc << BITS | feature)
        rows += np.split(keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(1, len(bounds) - 1)))
    weights = train(rows, numbers(part["label"]))
    used = np.flatnonzero(weights)
    return pa.table({"feature": used, "weight": weights[used]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights; feature 2**BITS is the constant."""
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna().orderBy(F.xxhash64("id"), "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "id")  # at most ``sample`` short rows
    shards = max(1, round(min(sample, labels.count()) / SHARD))
    models = labelled.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("shard").applyInArrow(_train_shard, "feature long, weight double")
    rows = models.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).orderBy("feature").collect()
    return np.array([r.feature for r in rows], np.int64), np.array([r.weight for r in rows], float)


def _score(batches: Iterator[pa.RecordBatch], feature: np.ndarray, weight: np.ndarray) -> Iterator[pa.RecordBatch]:
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[feature] = weight
    for batch in batches:
        for first_doc, data, bounds in blocks(batch.column(1)):
            doc, found = features(data, bounds)
            hit = weights[found] != 0
            keys = np.unique(doc[hit] << BITS | found[hit])
            total = np.bincount(keys >> BITS, weights[keys & ((1 << BITS) - 1)], len(bounds) - 1) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first_doc, len(total)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["id", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for documents like those labelled 1) of every row.

    The model learns from at most SAMPLE rows of ``labels``; rows with a null are left out. A null text is scored
    like an empty one, by the constant alone. Repeated rows get equal scores. Without labels every score is 0.5.
    """
    feature, weight = fit_toxicity(docs, labels, id_col, text_col, label_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(partial(_score, feature=feature, weight=weight), f"id {type_of(docs, id_col)}, score double")
    return out.withColumnRenamed("id", id_col)


def _keep_below(batches: Iterator[pa.RecordBatch], text_col: str, limit: float, feature: np.ndarray, weight: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.RecordBatch.from_arrays([batch[text_col], batch[text_col]], ["id", "text"])
        scores = [part["score"] for part in _score(iter([texts]), feature, weight)]
        if scores:
            yield batch.filter(pc.less(pa.concat_arrays(scores), limit))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score from :func:`score_toxicity` is under ``limit``.

    Without labels the score says nothing, and all documents stay.
    """
    feature, weight = fit_toxicity(docs, labels, id_col, text_col, label_col)
    if not len(feature):
        return docs
    return docs.mapInArrow(partial(_keep_below, text_col=text_col, limit=limit, feature=feature, weight=weight), docs.schema)


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without a held-out fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
