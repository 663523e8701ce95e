"""Removes long byte strings that stand in more than one place of a corpus.

Suffixes are ordered only as far as decides whether they share their first
``least`` bytes, by passes from the most significant digit on: the first pass
deals them out by anchor, the next ones by 50 bytes each. A suffix that is alone
in its group leaves. What is together after the last pass are exactly the
repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, sha256_of, table
from tabprep.llm.repeats import as_bytes, covered, repeated_windows
from tabprep.llm.rolling import MULTIPLIER, RunHasher, blocks, byte_values, mix

DIGIT_BYTES = 50


def _radix_passes(part: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    context = part["context"].combine_chunks()
    offsets = np.frombuffer(context.buffers()[1], np.int32)[context.offset : context.offset + len(context) + 1].astype(np.int64)
    data = np.frombuffer(context.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    windows = np.diff(offsets) - window + 1
    row = np.repeat(np.arange(len(windows)), windows)
    begin = np.concatenate([[0], np.cumsum(windows)])
    start = offsets[row] + np.arange(begin[-1]) - begin[row]
    group = numbers(part["anchor"]).view(np.uint64)[row]
    digit = RunHasher(byte_values(data))
    for depth in range(0, window, DIGIT_BYTES):
        group = mix(group * np.uint64(MULTIPLIER) + digit(start + depth, start + min(depth + DIGIT_BYTES, window)))
        order = np.argsort(group)
        alike = group[order][1:] == group[order][:-1]
        together = np.zeros(len(order), bool)
        together[order[1:]] = alike
        together[order[:-1]] |= alike
        row, start, group = row[together], start[together], group[together]
    first = start - offsets[row]
    breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(first) != 1)) + 1
    heads = np.concatenate([[0], breaks])[: len(row)]
    tails = np.concatenate([breaks, [len(row)]])[: len(heads)] - 1
    return row[heads], first[heads], first[tails]


def _to_whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Removes a character as a whole where one of its bytes goes."""
    start = np.flatnonzero(data & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, start), np.diff(np.append(start, len(data)))) if len(data) else gone


def _keep_rest(batches: Iterator[pa.RecordBatch], window: int, characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        carried = batch.drop_columns(["text", "spans"])
        for first_doc, data, bounds in blocks(batch.column(1)):
            gone = covered(batch, "spans", first_doc, bounds, window)
            gone = _to_whole_characters(gone, data) if characters else gone
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = bounds[1:-1][bounds[1:-1] < len(gone)]
            edge[inner] = gone[inner]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
            removed = count(gone)
            kept = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
            rest = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([*carried.slice(first_doc, len(bounds) - 1).columns, pa.array(np.diff(bounds)), pa.array(removed), pa.array(count(edge)), rest.cast(pa.binary())], [*carried.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])


def _rest(docs: DataFrame, id_col: str, text_col: str, least: int, characters: bool, others: Sequence[str] = ()) -> DataFrame:
    found = repeated_windows(docs, id_col, text_col, as_bytes, least, 32, _radix_passes, keep_first=False, others=others)
    schema = found.drop("text", "spans").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return found.mapInArrow(partial(_keep_rest, window=least, characters=characters), schema)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 200, characters: bool = False) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (binary).

    Every byte goes that is covered by a string of ``least`` bytes which also starts anywhere else in the corpus,
    the same document included. All copies of a passage go, the first one too. With ``characters``, so does the rest of
    a character that would be cut, and ``kept`` is valid UTF-8.

    A null or empty text has no bytes. A repeated row is a copy like any other, so both lose their text. Ids may
    be null or not unique. Other columns are ignored.
    """
    return _rest(docs, id_col, text_col, least, characters).withColumnRenamed("id", id_col)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 200) -> DataFrame:
    """The documents with all their columns, without what :func:`remove_repeated_bytes` removes."""
    rest = _rest(docs, id_col, text_col, least, characters=True, others=[c for c in docs.columns if c != text_col])
    return rest.select(*(F.col("kept").cast("string").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns))


def repeated_byte_report(spark, tables_dir: str) -> DataFrame:
    """How much of each document is text that other places of the corpus repeat, and a digest of the rest."""
    rest = remove_repeated_bytes(table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256_of("kept").alias("kept_sha256"))
