"""Finds the documents that match given texts best, by words that both have and how rare these are.

Documents are indexed in shards. A shard lists, for each word that is searched for,
the documents that have it, in blocks of 256 neighbouring documents; with each block
goes the most uses of the word and the shortest document in it, from which the
highest score that the block can add follows.

A search takes a shard's lists by the most that they can add, largest first. As soon as all
lists that are left can't lift a new document into the best k, they only add to
documents already met: a block of such a list is unpacked only where its highest
score would keep one of them in the race. The best k of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, table, type_of, written
from tabprep.llm.rolling import blocks
from tabprep.llm.words import NO_LETTER_OR_DIGIT, words_of

TOP = 20
#: A block's number and a document's place in it take a byte each.
SHARD_DOCS = 1 << 16
SHARD_USES = 1 << 23
#: Characters of searched texts that one pass over the documents answers; longer lists of texts take several passes.
PASS_CHARS = 5_000_000
_ARRAYS = {
    "lengths": np.int64,  # words of each document
    "terms": np.int32,  # searched words that the shard has
    "term_blocks": np.int32,  # where each word's blocks start
    "block": np.uint8,
    "block_uses": np.int32,  # where each block's documents start
    "peak": np.int32,  # most uses of the word in one document of the block
    "least": np.int64,  # words of the block's shortest document
    "low": np.uint8,  # place of each document in its block
    "uses": np.uint8,  # uses of the word in it, 255 for more
    "wide_at": np.int32,  # where those are that don't fit
    "wide": np.int32,
}


def _place_in(hashes: np.ndarray, known: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are among the sorted ``known`` ones, and their places there. ``gate`` rules most others out."""
    at = np.flatnonzero(gate[hashes >> np.uint64(44)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    same = known[place] == hashes[at]
    return at[same], place[same]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a new value starts, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, np.int64)


def _packed(ids: pa.Array, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """One shard as one row. Its documents are put in the order of their ids, so that of equals the first wins."""
    order = numbers(pc.sort_indices(ids))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    doc = rank[doc]
    by = np.lexsort((doc, term))
    term, doc, uses = term[by], doc[by], uses[by]
    edges = _starts(term * 256 + (doc >> 8))
    at = edges[:-1]
    first = _starts(term[at])
    wide = np.flatnonzero(uses > 254)
    lengths = lengths[order]
    held = {
        "lengths": lengths, "terms": term[at][first[:-1]], "term_blocks": first, "block": doc[at] >> 8, "block_uses": edges,
        "peak": np.maximum.reduceat(uses, at) if len(at) else at, "least": np.minimum.reduceat(lengths[doc], at) if len(at) else at,
        "low": doc & 255, "uses": np.minimum(uses, 255), "wide_at": wide, "wide": uses[wide],
    }
    found_in = np.diff(edges[first]) if len(at) else first[:0]
    columns = [pa.array([x], pa.list_(x.type)) for x in (ids.take(pa.array(order)), pa.array(held["terms"], pa.int32()), pa.array(found_in, pa.int64()))]
    counts = [pa.array([int((lengths > 0).sum())], pa.int64()), pa.array([int(lengths.sum())], pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, *counts, *(pa.array([held[c].astype(t).tobytes()], pa.binary()) for c, t in _ARRAYS.items())], ["ids", "found", "found_in", "docs", "words", *_ARRAYS])


def _index(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shards of the documents of a task."""
    gate = np.zeros(1 << 20, bool)
    gate[known >> np.uint64(44)] = True
    ids: list[pa.Array] = []
    parts: list[tuple[np.ndarray, ...]] = []
    docs = used = 0

    def shard() -> pa.RecordBatch:
        return _packed(pa.concat_arrays(ids), *(np.concatenate(x) for x in zip(*parts, strict=True)))

    for batch in batches:
        for first_doc, data, bounds in blocks(batch["text"]):
            for start in range(0, len(bounds) - 1, SHARD_DOCS):
                edge = bounds[start : start + SHARD_DOCS + 1]
                n = len(edge) - 1
                if docs and (docs + n > SHARD_DOCS or used > SHARD_USES):
                    yield shard()
                    ids, parts, docs, used = [], [], 0, 0
                w = words_of(data[edge[0] : edge[-1]], edge - edge[0], NO_LETTER_OR_DIGIT)
                at, place = _place_in(w.hashes, known, gate)
                both, uses = np.unique(w.text[at] * len(known) + place, return_counts=True)
                ids.append(batch["id"].slice(first_doc + start, n))
                parts.append((np.diff(w.first), both % len(known), docs + both // len(known), uses))
                docs, used = docs + n, used + len(both)
    if docs:
        yield shard()


class Query(NamedTuple):
    terms: np.ndarray  # places of its words in the list of all searched words
    weights: np.ndarray  # of these words, times their uses in the query


class Shard:
    """The lists of one shard, and the scores in them."""

    def __init__(self, row: dict, docs: int, words: int):
        for name, kind in _ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.ids = row["ids"]
        self.extra = lambda length: 75 + 25 * length * docs // words
        self.doc_extra = self.extra(self.lengths)
        self.highest = self._score(self.peak.astype(np.int64), self.extra(self.least))
        self.list_highest = np.maximum.reduceat(self.highest, self.term_blocks[:-1]) if len(self.terms) else self.highest

    @staticmethod
    def _score(uses: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """What a word adds to a document's score, before its weight. Grows with its uses and falls with the length."""
        return 1_000_000_000 * uses // (1000 * uses + 12 * extra)

    def unpack(self, blocks_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of these blocks, and what the word adds to each."""
        start = self.block_uses[blocks_].astype(np.int64)
        n = self.block_uses[blocks_ + 1] - start
        ends = np.cumsum(n)
        at = np.repeat(start - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)
        doc = np.repeat(self.block[blocks_].astype(np.int64) << 8, n) | self.low[at]
        uses = self.uses[at].astype(np.int64)
        if len(self.wide) and (many := uses == 255).any():
            uses[many] = self.wide[np.searchsorted(self.wide_at, at[many])]
        return doc, self._score(uses, self.doc_extra[doc])

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, the first of equals, and these scores."""
        place = np.searchsorted(self.terms, query.terms)
        here = place < len(self.terms)
        here[here] = self.terms[place[here]] == query.terms[here]
        place, weights = place[here], query.weights[here]
        most = self.list_highest[place] * weights
        order = np.argsort(-most, kind="stable")
        place, weights, most = place[order], weights[order], most[order]
        left = np.append(np.cumsum(most[::-1])[::-1], 0)  # what this list and all after it can add
        score = np.zeros(len(self.lengths), np.int64)
        bar = 1  # the score that the k-th best has at least

        def raised(scores: np.ndarray) -> int:
            return max(bar, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) > k else bar

        turn = 0
        while turn < len(place) and left[turn] >= bar:
            first, last = self.term_blocks[place[turn]], self.term_blocks[place[turn] + 1]
            doc, adds = self.unpack(np.arange(first, last))
            score[doc] += adds * weights[turn]
            turn += 1
            if left[0] - left[turn] > left[turn]:
                bar = raised(score)
        met = np.flatnonzero(score)
        now = score[met]
        for turn in range(turn, len(place)):
            first, last = self.term_blocks[place[turn]], self.term_blocks[place[turn] + 1]
            near = np.searchsorted(self.block[first:last], met >> 8)
            has = near < last - first
            has[has] = self.block[first:last][near[has]] == met[has] >> 8
            can = np.where(has, self.highest[first:last][np.minimum(near, last - first - 1)] * weights[turn], 0)
            open_ = now + can + left[turn + 1] >= bar
            met, now, near, has = met[open_], now[open_], near[open_], has[open_]
            doc, adds = self.unpack(first + np.unique(near[has]))
            at = np.searchsorted(doc, met)
            has = at < len(doc)
            has[has] = doc[at[has]] == met[has]
            now[has] += adds[at[has]] * weights[turn]
            bar = raised(now)
        best = np.lexsort((met, -now))[:k]
        return met[best], now[best]


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], names: pa.Array, docs: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in range(batch.num_rows):
            row = {c: batch[c][r] for c in ("ids", *_ARRAYS)}
            shard = Shard({c: v.values if c == "ids" else v.as_buffer() for c, v in row.items()}, docs, words)
            found = [shard.best(q, k) for q in queries]
            item = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
            doc, score = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), shard.ids.take(pa.array(doc)), pa.array(score)], ["item", "doc", "score"])


def _one_pass(texts: DataFrame, items: pa.Table, k: int, kinds: tuple[str, str]) -> DataFrame:
    """The best documents of each shard, for items that fit in the memory of every task."""
    parts = [(first, words_of(data, bounds, NO_LETTER_OR_DIGIT)) for first, data, bounds in blocks(items["text"])]
    hashes = np.concatenate([w.hashes for _, w in parts])
    known, place = np.unique(hashes, return_inverse=True)
    index = written(texts.mapInArrow(partial(_index, known=known), f"ids array<{kinds[1]}>, found array<int>, found_in array<long>, docs long, words long, " + ", ".join(f"{c} binary" for c in _ARRAYS)), "index")
    docs, words = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    # one number for each searched word
    rarity = index.select(F.explode(F.arrays_zip("found", "found_in"))).groupBy("col.found").agg(F.sum("col.found_in").alias("n")).collect()
    weights = np.zeros(len(known), np.int64)
    for word, n in rarity:
        weights[word] = math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1)))
    text = np.concatenate([first + w.text for first, w in parts])
    edges = np.searchsorted(text, np.arange(items.num_rows + 1))
    queries = []
    for a, b in zip(edges, edges[1:]):
        own, n = np.unique(place[a:b], return_counts=True)
        queries.append(Query(own, weights[own] * n))
    names = items["item"].combine_chunks()
    find = partial(_search, queries=queries, names=names, docs=docs, words=max(words, 1), k=k)
    return index.select("ids", *_ARRAYS).mapInArrow(find, f"item {kinds[0]}, doc {kinds[1]}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``, which is above 0.

    Words are runs of letters, digits and characters beyond ASCII, A to Z taken as small letters. A word adds more the fewer
    documents have it, the more often it stands in the document and the shorter that is; all of it in whole numbers.
    Of equal scores the smallest id comes first.

    A null or empty text has no words and is never found. Items with one id, null included, are one item with all
    their different texts. Repeated documents are found each for itself; those without an id come last among equals. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = type_of(items, item_col), type_of(docs, id_col)
    named = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).groupBy("item").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    passes = -(-(named.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    found = texts.sparkSession.createDataFrame([], f"item {kinds[0]}, doc {kinds[1]}, score long")
    for turn in range(passes):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).toArrow()
        if part.num_rows and pc.any(pc.match_substring_regex(part["text"], "[A-Za-z0-9\u0080-\U0010ffff]")).as_py():
            found = found.union(_one_pass(texts, part, k, kinds))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def search_benchmark(spark, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
