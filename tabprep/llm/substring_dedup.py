"""Removes word sequences that an earlier place of the corpus already has.

A suffix automaton holds the reference text; a later passage is streamed through
it, which gives for every word the length of the longest match that ends there
(its matching statistic). Where that reaches the threshold, the words go.

References grow with the corpus, so no task gets all of them: they are split
into shards by anchor (see :mod:`tabprep.llm.repeats`), and each passage is sent
to the shard that holds every reference it could match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabprep.llm.frames import numbers, sha256_of, table, type_of
from tabprep.llm.repeats import as_words, covered, repeated_windows
from tabprep.llm.rolling import blocks, word_spans


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, token: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it from ``state``."""
        copy = len(self.next)
        self.next.append(self.next[target].copy())
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def add(self, tokens: list[int]) -> None:
        following, link, length = self.next, self.link, self.length
        last = 0
        for token in tokens:
            target = following[last].get(token)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._split(last, token, target)
                continue
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and token not in following[state]:
                following[state][token] = new
                state = link[state]
            if state >= 0:
                target = following[state][token]
                link[new] = target if length[target] == length[state] + 1 else self._split(state, token, target)
            last = new

    def matches(self, tokens: list[int]) -> Iterator[int]:
        """For every token, the length of the longest substring held here that ends with it."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for token in tokens:
            while state and token not in following[state]:
                state = link[state]
                matched = length[state]
            if token in following[state]:
                state = following[state][token]
                matched += 1
            yield matched


def _stream_shards(part: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Streams each passage against the automaton of the earlier ones with its anchor, then adds it to them."""
    anchor = numbers(part["anchor"])
    new_shard = np.append(True, anchor[1:] != anchor[:-1]).tolist() + [True]
    out: list[tuple[int, int, int]] = []
    for row, context in enumerate(part["context"]):
        tokens = np.frombuffer(context.as_buffer(), np.uint64).tolist()
        if new_shard[row]:
            reference = SuffixAutomaton()
        else:
            first = None
            for at, matched in enumerate(reference.matches(tokens)):
                if matched >= window:
                    if first is None:
                        first = at
                elif first is not None:
                    out.append((row, first - window + 1, at - window))
                    first = None
            if first is not None:
                out.append((row, first - window + 1, len(tokens) - window))
        if not new_shard[row + 1]:
            reference.add(tokens)
    rows = np.array(out, np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 1], rows[:, 2]


def _keep_rest(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_doc, data, bounds in blocks(batch.column(1)):
            start, end, words = word_spans(data, bounds)
            gone = covered(batch, "spans", first_doc, words, window)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words])
            # Copies each kept word and one byte after it, which becomes the space; the last of a document has none.
            start, end = start[~gone], end[~gone]
            kept_words = np.diff(words) - removed
            offsets = np.concatenate([[0], np.cumsum(end - start + 1)])
            padded = np.append(data, np.uint8(32))
            text = padded[np.repeat(start - offsets[:-1], end - start + 1) + np.arange(offsets[-1])]
            text[offsets[1:] - 1] = 32
            last = np.cumsum(kept_words)[kept_words > 0]
            keep = np.ones(len(text), bool)
            keep[offsets[last] - 1] = False
            sizes = np.diff(offsets[np.concatenate([[0], np.cumsum(kept_words)])]) - (kept_words > 0)
            rest = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(text[keep])])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first_doc, len(bounds) - 1), pa.array(np.diff(words)), pa.array(removed), rest.cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 20) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by a space.

    A word goes where a run of ``least`` words covers it that also starts earlier: in a document with a smaller
    id, or before it in the same document. Words end at ASCII white space and are compared unchanged.

    A null or empty text has no words. Null ids come first. A repeated row (same id, or none, and same text) is the
    same document again and gets the same result, without counting as an earlier place. Different texts with one id,
    or none, are documents of their own, in a fixed order. Other columns are ignored.
    """
    found = repeated_windows(docs, id_col, text_col, as_words, least, 5, _stream_shards, keep_first=True)
    out = found.mapInArrow(partial(_keep_rest, window=least), f"id {type_of(docs, id_col)}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)


def earlier_passage_report(spark, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of those that stay."""
    rest = remove_earlier_passages(table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", sha256_of("kept").alias("kept_sha256"))
