"""Shows how the words of each source differ from those of other sources of its language, and from the language as a whole.

Shares are whole parts per billion, smoothed by a few extra occurrences of every
word, so results are exact and the same on every run.

The most overused words of a source are found without knowing any totals: a word
that others beat in all three of more uses in the source, fewer uses in the
language and an earlier place in UTF-8 order ranks behind those others. Each task keeps the words
that fewer than k others beat (a skyband), skybands are merged by source, and
only what is left is ranked by its exact shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.frames import numbers, table, written
from tabprep.llm.rolling import blocks, mix
from tabprep.llm.words import NO_LETTER, SMALL, words_of

#: Documents of a language that a word has to stand in.
LEAST_DOCS = 30
#: Occurrences that every word is given on top of its own.
EXTRA = 5
TOP = 50
#: Rows that a task sums up before it passes them on.
HELD_ROWS = 500_000
_COUNTS = "lang string, source string, term string, n long, docs long"


def _summed(parts: list[pa.Table]) -> pa.Table:
    """One row for each source and word, with its counts."""
    t = pa.concat_tables(parts)
    _, first, same = np.unique(numbers(t["key"]), return_index=True, return_inverse=True)
    out = t.take(pa.array(first))
    for c in ("n", "docs"):
        total = np.zeros(len(first), np.int64)
        np.add.at(total, same, numbers(t[c]))
        out = out.set_column(out.column_names.index(c), c, pa.array(total))
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word, and the documents that have it, by language and source."""
    parts: list[pa.Table] = []
    for batch in batches:
        group = numbers(batch["group"]).view(np.uint64)
        for first_doc, data, bounds in blocks(batch["text"], 4 << 20):
            w = words_of(data, bounds, NO_LETTER)
            if not len(w.hashes):
                continue
            # once for each document and word, then for each source and word
            own, at, n = np.unique(mix(w.hashes + w.text.astype(np.uint64)), return_index=True, return_counts=True)
            doc = w.text[at]
            key, some, same = np.unique(mix(w.hashes[at] ^ group[first_doc + doc]), return_index=True, return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, same, n)
            sizes = (w.end - w.start)[at[some]]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            letters = SMALL[data][np.repeat(w.start[at[some]] - ends[:-1], sizes) + np.arange(ends[-1])]
            terms = pa.Array.from_buffers(pa.large_string(), len(key), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            rows = pa.array(first_doc + doc[some])
            parts.append(pa.table({"key": key.view(np.int64), "lang": batch["lang"].take(rows), "source": batch["source"].take(rows), "term": terms.cast(pa.string()), "n": total, "docs": np.bincount(same, minlength=len(key))}))
            if sum(p.num_rows for p in parts) > HELD_ROWS:
                parts = [_summed(parts)]
                if parts[0].num_rows > HELD_ROWS // 2:
                    yield from parts.pop().drop(["key"]).to_batches()
    if parts:
        yield from _summed(parts).drop(["key"]).to_batches()


def _share(n: np.ndarray, size: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (n + 5) / (size + 5 * terms)), by three digits at a time as the product may not fit in 64 bits."""
    left, whole, out = n + EXTRA, size + EXTRA * terms, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of the shares of all words, for each two sources of a language."""
    sums: dict[str, np.ndarray] = {}
    names: dict[str, list[str]] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, k))
            every = rows["sources"][0].values
            source, size = every.field("source"), numbers(every.field("size"))
            names.setdefault(lang, source.to_pylist())
            total = sums.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
            step = max(1, 1_000_000 // len(size))
            for start in range(0, rows.num_rows, step):
                part = rows["uses"].slice(start, step)
                uses = part.flatten()
                n = np.zeros((len(part), len(size)), np.int64)
                n[np.repeat(np.arange(len(part)), numbers(pc.list_value_length(part))), numbers(pc.index_in(uses.field("source"), source))] = numbers(uses.field("n"))
                share = _share(n, size, rows["terms"][0].as_py())
                for a in range(len(size) - 1):
                    total[a, a + 1 :] += np.abs(share[:, a : a + 1] - share[:, a + 1 :]).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        name = pa.array(names[lang], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), name.take(pa.array(a)), name.take(pa.array(b)), pa.array(total[a, b])], ["lang", "a", "b", "value"])


def skyband(more: np.ndarray, less: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others beat: no smaller in ``more``, no larger in ``less``, and before them in ``place``.

    ``place`` has no value twice. Rows are met after all that can beat them. Of those, only the ones kept so far need
    to be counted: a row that was dropped is itself beaten by k that were kept, and they beat whatever it beats.
    """
    order = np.lexsort((place, less, -more))
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), 512):
        new = order[start : start + 512]
        inside = (less[new][:, None] <= less[new]) & (place[new][:, None] < place[new]) & (np.arange(len(new))[:, None] < np.arange(len(new)))
        beaten = inside.sum(axis=0) + ((less[kept][:, None] <= less[new]) & (place[kept][:, None] < place[new])).sum(axis=0)
        kept = np.concatenate([kept, new[beaten < k]])
    return kept


def _skybands(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The skyband of every source in the rows of a task."""

    def thinned(parts: list[pa.RecordBatch]) -> pa.Table:
        t = pa.Table.from_batches(parts).combine_chunks()
        place = np.empty(t.num_rows, np.int64)
        place[numbers(pc.sort_indices(t["term"].cast(pa.binary())))] = np.arange(t.num_rows)
        n, total, group = numbers(t["n"]), numbers(t["total"]), numbers(t["group"])
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1, append=group[order[-1]] + 1))
        kept = [rows[skyband(n[rows], total[rows], place[rows], k)] for rows in (order[a:b] for a, b in zip(edges, edges[1:]))]
        return t.take(pa.array(np.concatenate(kept)))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) > HELD_ROWS:
            held = thinned(held).to_batches()
            if sum(b.num_rows for b in held) > HELD_ROWS // 2:
                yield from held
                held = []
    if held:
        yield from thinned(held).to_batches()


def _share_sql(n: str, size: str) -> str:
    return f"cast(1 + (cast(1000000000 as decimal(10, 0)) * ({n} + {EXTRA})) div ({size} + {EXTRA} * terms) as bigint)"


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the largest value first, then by UTF-8).

    Part ``pair`` has each other source of the language and how far apart the two are: the differences between their
    shares, summed over all words. Part ``term`` has up to ``top`` words that the source uses more than its language does,
    with the difference. Words are runs of letters and characters beyond ASCII, A to Z taken as small letters; only
    those in at least ``least_docs`` documents of the language count. Shares are parts per billion.

    A null text, language or source counts as an empty string. Sources without words still have pairs. Repeated rows
    count each time. Other columns are ignored. The result has a row for every two sources of a language, so it
    grows with the square of their number.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(new) for c, new in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counted = named.withColumn("group", F.xxhash64("lang", "source")).mapInArrow(_count, _COUNTS)
    # Both sums meet where a word of a language is, so its counts move once.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    terms = written(by_term.where(F.col("docs") >= least_docs).drop("docs"), "terms")
    uses = terms.select("lang", "term", "total", F.explode("uses").alias("use")).select("lang", "term", "total", "use.*")

    sizes = named.select("lang", "source", F.lit(0).alias("n")).distinct().union(uses.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = written(sizes.join(langs, "lang", "left"), "groups")

    listed = groups.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sources"))
    apart = terms.select("lang", "uses").join(listed, "lang").mapInArrow(_apart, "lang string, a string, b string, value long")
    half = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = half.union(half.select("lang", "b", "a", "value")).toDF("lang", "source", "item", "value")
    # in a language without words, all sources are alike
    bare = groups.where("terms is null").select("lang", "source")
    alike = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = both.union(alike).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    band = f"{_COUNTS.replace('docs', 'total')}, group long"
    kept = uses.select("lang", "source", "term", "n", "total", F.xxhash64("lang", "source").alias("group")).mapInArrow(partial(_skybands, k=top), band)
    merged = kept.repartition("group").mapInArrow(partial(_skybands, k=top), band)
    value = F.expr(f"{_share_sql('n', 'size')} - {_share_sql('total', 'lang_size')}")
    over = merged.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(over.withColumn("rank", rank).where(F.col("rank") <= top))


def source_audit(spark, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the words that each source overuses."""
    return audit_sources(table(spark, tables_dir, "documents"))
