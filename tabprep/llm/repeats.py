"""Finds the windows of tokens that stand in more than one place of a corpus.

Windows are first dealt out by their anchor, a short run of tokens that equal
windows choose alike (see :mod:`tabprep.llm.rolling`). A stretch of neighbouring
windows with one anchor travels as one small row, so about one row for every
eighty bytes is shuffled instead of one for every byte. Most stretches have an
anchor of their own and leave. Where whole stretches are equal, all their
windows repeat. The few others, mostly next to an edit, are compared window by
window by the function the caller passes in. Where very many of them share an
anchor, their windows are dealt out anew, each by its own hash, so that no task
has to hold them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, row_key, type_of, whole_groups
from tabprep.llm.rolling import RunHasher, anchors, blocks, byte_values, mix, word_spans

#: From the bytes of a block and where its documents start: the tokens' values, and each document's first token.
Tokenizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


#: So many different stretches with one anchor are compared in one piece at most.
TOGETHER = 5_000
#: Windows that are dealt out one by one are compared with so many others before they are sent.
WINDOWS = 1 << 20
CONTEXT = ["id", "key", "first", "last", "anchor", "later", "copied", "context"]


def as_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), bounds


def as_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = word_spans(data, bounds)
    return RunHasher(byte_values(data))(start, end), first


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _as_before(*columns: np.ndarray) -> np.ndarray:
    """Where a row is equal to the one before it in all columns."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def _within_batch(ids: pa.Array, key: np.ndarray, doc: np.ndarray, first: np.ndarray, hashes: tuple[np.ndarray, ...], keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that count, and flags for all: whether an earlier one has the same hashes, and whether any other has."""
    rank = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((first, key, rank[doc], *hashes))
    if keep_first:  # a repeated row is the same place again
        order = order[~_as_before(*(h[order] for h in hashes), key[order], first[order])]
    same = _as_before(*(h[order] for h in hashes))
    later = np.zeros(len(doc), bool)
    later[order] = same
    copied = np.zeros(len(doc), bool)
    copied[order[:-1]] = same[1:]
    return np.sort(order), later, copied | later


def _find(batches: Iterator[pa.RecordBatch], tokens: Tokenizer, window: int, gram: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """A row for each stretch of windows. Those that repeat inside the batch are settled at once, so that a text
    with very many copies sends one row from each batch to the task of its anchor, not one from each copy."""
    for batch in batches:
        ids, parts = batch.column(0), []
        for first_doc, data, bounds in blocks(batch.column(1)):
            values, starts = tokens(data, bounds)
            a = anchors(values, starts, window, gram)
            parts.append((a.doc + first_doc, a.first - starts[a.doc], a.last - starts[a.doc], a.anchor, a.content))
        if not parts:
            continue
        doc, first, last, anchor, content = (np.concatenate(x) for x in zip(*parts, strict=True))
        if not len(doc):
            continue
        key = numbers(batch.column(2))[doc]
        rows, later, copied = _within_batch(ids, key, doc, first, (content, anchor), keep_first)
        route = np.where(later, (doc * 7919 + first).view(np.uint64), anchor)
        columns = [ids.take(pa.array(doc)), pa.array(key), pa.array(first), pa.array(last), _signed(route), _signed(content), pa.array(later), pa.array(copied)]
        found = pa.RecordBatch.from_arrays(columns, ["id", "key", "first", "last", "anchor", "content", "later", "copied"])
        yield found.take(pa.array(rows)) if len(rows) < len(doc) else found


def _compare(batches: Iterator[pa.RecordBatch], keep_first: bool, most: int) -> Iterator[pa.RecordBatch]:
    """Goes through the stretches in order of anchor, content and place. Gives out those whose content stands
    elsewhere too (``anchor`` is null), and the first of every content that shares its anchor with another (``crowded`` where it does
    with too many to compare in one piece)."""
    for part in whole_groups(batches, "anchor", 200_000):
        anchor, content, later, copied = (numbers(part[c]) for c in ("anchor", "content", "later", "copied"))
        repeated = later.astype(bool)  # what was settled before passes through
        at = np.flatnonzero(~repeated)
        if keep_first:
            at = at[~_as_before(*(numbers(part[c])[at] for c in ("anchor", "content", "key", "first")))]
        next_same = np.zeros(len(at), bool)
        next_same[:-1] = (anchor[at][1:] == anchor[at][:-1]) & (content[at][1:] == content[at][:-1])
        head = np.ones(len(at), bool)
        head[1:] = ~next_same[:-1]
        repeated[at] = ~head if keep_first else (next_same | ~head | copied[at].astype(bool))
        heads = at[head]
        shared = np.zeros(len(heads), bool)
        shared[1:] = anchor[heads][1:] == anchor[heads][:-1]
        shared[:-1] |= shared[1:]
        mixed = np.zeros(len(anchor), bool)
        mixed[heads[shared]] = True
        crowded = np.zeros(len(anchor), bool)
        _, group, sizes = np.unique(anchor[heads], return_inverse=True, return_counts=True)
        crowded[heads] = sizes[group] > most
        for rows, settled in ((repeated, True), (mixed, False)):
            rows = pa.array(np.flatnonzero(rows))
            if len(rows):
                key = pa.nulls(len(rows), pa.int64()) if settled else part["anchor"].take(rows)
                yield from pa.table({c: part[c].take(rows) for c in ("id", "key", "first", "last")} | {"anchor": key, "crowded": pa.array(crowded).take(rows)}).to_batches()


def _deal(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], keep_first: bool) -> pa.RecordBatch:
    """A row for each window, with its hash as anchor. Those that repeat here are settled, and go as runs."""
    doc, first, content = (np.concatenate(x) for x in zip(*parts, strict=True))
    key = numbers(batch["key"])[doc]
    rows, later, copied = _within_batch(batch["id"], key, doc, first, (content,), keep_first)
    open_, settled = rows[~later[rows]], rows[later[rows]]
    breaks = np.flatnonzero((np.diff(doc[settled]) != 0) | (np.diff(first[settled]) != 1)) + 1
    heads = settled[np.concatenate([[0], breaks])[: len(settled)]]
    tails = settled[np.concatenate([breaks, [len(settled)]])[: len(heads)] - 1]
    rows, last = np.concatenate([open_, heads]), np.concatenate([first[open_], first[tails]])
    route = np.where(later, mix((doc * 7919 + first).view(np.uint64)), content)[rows]
    columns = [batch["id"].take(pa.array(doc[rows])), pa.array(key[rows]), pa.array(first[rows]), pa.array(last), _signed(route), pa.array(later[rows]), pa.array(copied[rows]), pa.nulls(len(rows), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, CONTEXT)


def _cut_out(batches: Iterator[pa.RecordBatch], tokens: Tokenizer, window: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The tokens that the windows of each undecided stretch cover, or a row for each window of a crowded one."""
    for batch in batches:
        dealt: list[tuple[np.ndarray, ...]] = []
        spans = batch.column(3)
        flat, owner = spans.flatten(), np.repeat(np.arange(len(spans)), numbers(pc.list_value_length(spans)))
        first, last = numbers(flat.field("first")), numbers(flat.field("last"))
        open_ = flat.field("anchor").is_valid().to_numpy(zero_copy_only=False)
        anchor, crowded = flat.field("anchor"), numbers(flat.field("crowded")).astype(bool)
        for first_doc, data, bounds in blocks(batch.column(1)):
            lo, hi = np.searchsorted(owner, [first_doc, first_doc + len(bounds) - 1])
            rows = np.flatnonzero(open_[lo:hi]) + lo
            if not len(rows):
                continue
            values, starts = tokens(data, bounds) if tokens is not as_bytes else (data, bounds)
            many, rows = rows[crowded[rows]], rows[~crowded[rows]]
            if len(many):
                hasher = RunHasher(byte_values(values) if tokens is as_bytes else values)
            for some in np.array_split(many, len(many) // 5_000 + 1) if len(many) else ():
                count = last[some] - first[some] + 1
                start = np.repeat(first[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
                doc = np.repeat(owner[some], count)
                at = starts[doc - first_doc] + start
                dealt.append((doc, start, hasher(at, at + window)))
                if sum(len(x[0]) for x in dealt) >= WINDOWS:
                    yield _deal(batch, dealt, keep_first)
                    dealt = []
            for some in np.array_split(rows, len(rows) // 100_000 + 1) if len(rows) else ():
                begin = starts[owner[some] - first_doc] + first[some]
                end = np.minimum(begin + last[some] - first[some] + window, len(values))
                offsets = np.concatenate([[0], np.cumsum(end - begin)])
                picked = values[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])]
                context = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(picked)])
                take = pa.array(some)
                no = pa.array(np.zeros(len(some), bool))
                place = [*(batch.column(c).take(pa.array(owner[some])) for c in ("id", "key")), *(flat.field(c).take(take) for c in ("first", "last"))]
                yield pa.RecordBatch.from_arrays([*place, anchor.take(take), no, no, context], CONTEXT)
        if dealt:
            yield _deal(batch, dealt, keep_first)


def _settle(batches: Iterator[pa.RecordBatch], resolve, window: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    for part in whole_groups(batches, "anchor", TOGETHER):
        again = _as_before(*(numbers(part[c]) for c in ("anchor", "key", "first"))) & ~numbers(part["later"]).astype(bool)  # from a repeated row
        part = part.filter(pa.array(~again)) if again.any() else part
        if part["context"].null_count:
            single = part.filter(pc.is_null(part["context"]))
            part = part.filter(pc.is_valid(part["context"]))
            repeated, copied = (numbers(single[c]).astype(bool) for c in ("later", "copied"))
            at = np.flatnonzero(~repeated)
            same = _as_before(numbers(single["anchor"])[at])
            repeated[at] = same if keep_first else same | np.append(same[1:], False)[: len(at)] | copied[at]
            yield from single.filter(pa.array(repeated)).select(["id", "key", "first", "last"]).to_batches()
            if not len(part):
                continue
        row, first, last = resolve(part, window)
        if len(row):
            start = numbers(part["first"])[row]
            yield from pa.table({"id": part["id"].take(pa.array(row)), "key": part["key"].take(pa.array(row)), "first": start + first, "last": start + last}).to_batches()


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, tokens: Tokenizer, window: int, gram: int, resolve, keep_first: bool, others: Sequence[str] = ()) -> DataFrame:
    """Rows of ``docs`` as ``id``, ``text`` and ``spans``: the repeated windows, as runs of first tokens.

    The columns named in ``others`` go along as fields of one more column, ``others``.

    With ``keep_first`` a window counts as repeated where an equal one stands earlier (a smaller id, or the same
    document and an earlier start), else wherever another stands. Ids may be null or stand for several texts; with
    ``keep_first`` rows that are the same in both are one document. ``resolve(table, window)`` gets stretches
    (``anchor``, ``id``, ``first``, ``context``: the tokens) in that order, all with one anchor together, and
    returns arrays of row, first and last window (from the row's start) for the repeated ones.
    """
    id_type = type_of(docs, id_col)
    carried = [F.struct(*others).alias("others")] if others else []
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"), *carried)
    place = f"id {id_type}, key long, first long, last long"
    same_row = lambda id_, key: F.col("id").eqNullSafe(F.col(id_)) & (F.col("key") == F.col(key))
    found = texts.select("id", "text", "key").mapInArrow(partial(_find, tokens=tokens, window=window, gram=gram, keep_first=keep_first), f"{place}, anchor long, content long, later boolean, copied boolean")
    compared = found.repartition("anchor").sortWithinPartitions("anchor", "content", "id", "key", "first").mapInArrow(partial(_compare, keep_first=keep_first, most=TOGETHER), f"{place}, anchor long, crowded boolean")
    spans = compared.groupBy(F.col("id").alias("span_id"), F.col("key").alias("span_key")).agg(F.collect_set(F.struct("first", "last", "anchor", "crowded")).alias("spans"))
    with_spans = texts.join(spans, same_row("span_id", "span_key"), "left").drop("span_id", "span_key")
    undecided = with_spans.where(F.exists("spans", lambda s: s.anchor.isNotNull()))
    contexts = undecided.select("id", "text", "key", "spans").mapInArrow(partial(_cut_out, tokens=tokens, window=window, keep_first=keep_first), f"{place}, anchor long, later boolean, copied boolean, context binary")
    settled = contexts.repartition("anchor").sortWithinPartitions("anchor", "id", "key", "first").mapInArrow(partial(_settle, resolve=resolve, window=window, keep_first=keep_first), place)
    more = settled.groupBy(F.col("id").alias("more_id"), F.col("key").alias("more_key")).agg(F.collect_list(F.struct("first", "last", F.lit(None).cast("long").alias("anchor"), F.lit(False).alias("crowded"))).alias("more"))
    none = F.array().cast("array<struct<first:bigint,last:bigint,anchor:bigint,crowded:boolean>>")
    both = with_spans.join(more, same_row("more_id", "more_key"), "left")
    known = F.filter(F.coalesce("spans", none), lambda s: s.anchor.isNull())
    return both.select(*texts.drop("key").columns, F.concat(known, F.coalesce("more", none)).alias("spans"))


def covered(batch: pa.RecordBatch, column: str, first_doc: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which tokens of a block lie in a repeated window."""
    spans = batch.column(batch.schema.get_field_index(column))
    part = spans.slice(first_doc, len(starts) - 1)
    owner = np.repeat(np.arange(len(part)), numbers(pc.list_value_length(part)))
    flat = part.flatten()
    first, last = numbers(flat.field("first")), numbers(flat.field("last"))
    depth = np.zeros(int(starts[-1]) + 1, np.int64)
    np.add.at(depth, np.minimum(starts[owner] + first, starts[owner + 1]), 1)
    np.add.at(depth, np.minimum(starts[owner] + last + window, starts[owner + 1]), -1)
    return np.cumsum(depth)[:-1] > 0
