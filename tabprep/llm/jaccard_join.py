"""Joins documents whose sets of word n-grams are alike, and groups what is linked.

Two sets with a Jaccard similarity of at least t share an n-gram among the first
(1 - t) of each, whatever fixed order the n-grams are in. The order here puts rare
ones first, so these prefixes have few n-grams in common by chance. Pairs that
differ too much in size (length filter), share too few n-grams up to the end of
the prefix that ends first (positional filter), or differ in too many bits of a
small map of their whole sets (suffix filter) can't reach t and go before their
sets are compared.

Documents with equal sets are one node. In a large group of near copies almost all
pairs would pass, so pairs are compared in rounds: first every node with one
partner, one that has hardly an n-gram of its own and so lies amid its group,
then only pairs that lie in different components so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.components import components
from tabprep.llm.frames import discard, numbers, row_key, table, type_of, whole_groups, written
from tabprep.llm.rolling import RunHasher, blocks, byte_values, mix, word_spans

#: Counters for the frequency of n-grams; several share one.
COUNTERS = 1 << 20
CHUNK = 1 << 16
#: Rounds in which every node is compared with one more partner before all open pairs are.
PARTNER_ROUNDS = 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Columns of a map that has, for each of 1024 parts of all n-grams, whether a set has an odd number of them.
BITS = [f"bits_{k}" for k in range(16)]
#: Columns of a node's n-grams, and what they are called in pairs, before the side.
_SIDE = {"node": "", "size": "size", "last": "last", "met": "met", "part": "part", "grams": "grams"}


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of every text; one with fewer words has its whole sequence."""
    for first_doc, data, bounds in blocks(texts):
        start, end, first = word_spans(data, bounds)
        runs = RunHasher(RunHasher(byte_values(_LOWER[data]))(start, end))
        grams = runs.every(n)
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            yield first_doc + k, np.unique(grams[a : b - n + 1]) if b - a >= n else runs(np.array([a]), np.array([b]))[: b - a]


def _count(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        held: list[np.ndarray] = []
        for _, grams in _sets(batch.column(0), n):
            held.append(grams)
            if len(held) == 200:
                total += np.bincount(np.concatenate(held) % np.uint64(COUNTERS), minlength=COUNTERS)
                held = []
        if held:
            total += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNTERS // CHUNK), pa.int32()), pa.array([c.tobytes() for c in total.reshape(-1, CHUNK)])], ["chunk", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counters of all tasks and keeps only a step on a logarithmic scale."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    steps = [np.minimum(np.log2(t + 1) * 4, 255).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(steps, pa.binary())], ["chunk", "counts"])


def common_steps(texts: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each counter are, in steps; a megabyte, whatever the corpus."""
    parts = texts.select("text").mapInArrow(partial(_count, n=n), "chunk int, counts binary")
    rows = parts.repartition("chunk").mapInArrow(_add_counts, "chunk int, counts binary").collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows)), np.uint8)


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, percent: int, steps: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For every document its set's size and key, and the prefix and its end where the batch has no earlier equal set."""
    for batch in batches:
        sizes, keys, prefixes, ends, maps, seen = [], [], [], [], [], set()
        for _, grams in _sets(batch.column(1), n):
            size = len(grams)
            key = int(mix(np.bitwise_xor.reduce(mix(grams * np.uint64(2 * size + 1)), keepdims=True)).view(np.int64)[0]) if size else 0
            sizes.append(size)
            keys.append(key)
            if not size or key in seen:
                prefixes.append(None)
                ends.append(None)
                maps.append((None,) * len(BITS))
                continue
            seen.add(key)
            order = steps[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(55) | grams >> np.uint64(9)
            length = size - -(-size * percent // 100) + 1
            prefix = (np.partition(order, length - 1)[:length] if length < size else order).view(np.int64)
            prefixes.append(prefix)
            ends.append(int(prefix.max()))
            parts = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=64 * len(BITS))
            maps.append(np.packbits(parts.astype(np.uint8) & 1).view(np.int64).tolist())
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(ends, pa.int64())]
        columns += [pa.array([m[k] for m in maps], pa.int64()) for k in range(len(BITS))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "size", "node", "prefix", "last", *BITS])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops n-grams that only one node has, and repeated rows, and names each n-gram after the nodes that have it.

    So all n-grams that the same nodes share have one name. Two copies of a long text would else meet once for each.
    """
    for part in whole_groups(batches, "gram", 200_000):
        gram, node = numbers(part["gram"]), numbers(part["node"])
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        rows = np.flatnonzero(new)
        twice = np.zeros(len(rows), bool)
        twice[1:] = gram[rows][1:] == gram[rows][:-1]
        twice[:-1] |= twice[1:]
        rows = rows[twice]
        if len(rows):
            starts = np.flatnonzero(np.concatenate([[True], gram[rows][1:] != gram[rows][:-1]]))
            names = mix(np.add.reduceat(mix(node[rows].view(np.uint64)), starts)).view(np.int64)
            named = np.repeat(names, np.diff(starts, append=len(rows)))
            yield from part.take(pa.array(rows)).set_column(part.column_names.index("gram"), "gram", pa.array(named)).to_batches()


def _needed(percent: int) -> str:
    """SQL for the least n-grams that two sets of these sizes must share."""
    return f"ceil({percent} * (size_a + size_b) / {100 + percent}D - 1e-9)"


def _can_reach(percent: int, shared: str) -> str:
    """SQL that is false only for pairs that can't be alike when their prefixes have at most ``shared`` n-grams in common.

    Any other common n-gram lies behind the end of the prefix that ends first.
    """
    left = f"ceil({percent} * if(last_a <= last_b, size_a, size_b) / 100D - 1e-9) - 1"
    return f"least(size_a, size_b) * 100 >= {percent} * greatest(size_a, size_b) and {shared} + {left} >= {_needed(percent)}"


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.concatenate([a, b])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _emit_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The set of every node, once for a task: repeated rows bring the same text again."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        node = numbers(batch.column(0))
        first = np.unique(node, return_index=True)[1]
        first = np.sort(first[~np.isin(node[first], seen)])
        seen = np.concatenate([seen, node[first]])
        batch = batch.take(pa.array(first)) if len(first) < len(node) else batch
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([g.tobytes() for _, g in _sets(part.column(1), n)], pa.binary())], ["node", "grams"])


def _verify(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are alike. Each set is built once, from one document that has it."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = nodes.join(used, "node").select("node", F.col("id").alias("chosen"))
    sets = texts.join(chosen, F.col("id") == F.col("chosen")).select("node", "text").mapInArrow(partial(_emit_sets, n=n), "node long, grams binary")
    sets = written(sets, "sets")
    a = sets.select(F.col("node").alias("a"), F.col("grams").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("grams").alias("set_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(partial(_alike, percent=percent), "a long, b long")


def _side(shared: DataFrame, side: str) -> DataFrame:
    """``shared`` as one side of pairs, with the maps if it has them."""
    bits = [F.col(c).alias(f"{c}_{side}") for c in BITS if c in shared.columns]
    return shared.select("gram", *(F.col(c).alias(f"{new}_{side}" if new else side) for c, new in _SIDE.items()), *bits)


def _reaching(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs, given once for each name of n-grams that their prefixes share, that share enough of them."""
    counted = pairs.groupBy("a", "b", "size_a", "size_b", "last_a", "last_b").agg(F.sum("grams_a").alias("n"))
    return counted.where(_can_reach(percent, "n")).select("a", "b")


def _one_partner(shared: DataFrame, percent: int, turn: int) -> DataFrame:
    """One partner for every node, from another component.

    The nodes that have an n-gram all meet the same one of them, one with few n-grams of its own. Which one changes
    with the n-gram and the round, so a node has a few to choose from, and takes the one it meets most often.
    """
    own_share = F.floor(8 - 8 * F.col("met") / (F.col("size") - F.ceil(percent * F.col("size") / 100 - 1e-9) + 1))
    order = F.struct(own_share, F.xxhash64("node", F.pmod("gram", F.lit(4)), F.lit(turn)), "part", "size", "node")
    first = shared.groupBy("gram").agg(F.min(order).alias("first"))
    met = shared.join(first, "gram").where("first.part <> part")
    counted = met.groupBy(F.col("first.node").alias("a"), F.col("first.size").alias("size_a"), F.col("node").alias("b"), F.col("size").alias("size_b")).agg(F.sum("grams").alias("n"))
    near = counted.where(f"least(size_a, size_b) * 100 >= {percent} * greatest(size_a, size_b)")
    best = near.groupBy("b").agg(F.max(F.struct("n", "a")).alias("best")).select("best.a", "b")
    return _reaching(best.join(_side(shared, "b"), "b").join(_side(shared, "a"), ["a", "gram"]), percent)


def _open_pairs(shared: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that share enough of their prefixes.

    Each bit in which two maps differ stands for at least one n-gram that only one of the sets has.
    """
    mapped = shared.join(maps, "node")
    both = _side(mapped, "a").join(_side(mapped, "b"), "gram")
    apart = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in BITS)
    near = f"part_a < part_b and {_can_reach(percent, 'least(met_a, met_b)')} and size_a + size_b - ({apart}) >= 2 * {_needed(percent)}"
    return _reaching(both.where(near), percent)


def _with_parts(shared: DataFrame, joined: DataFrame | None) -> DataFrame:
    """``shared`` with each node's component so far, without the n-grams that only one component has."""
    if joined is None:
        return shared.withColumn("part", F.col("node"))
    labelled = shared.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    mixed = labelled.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("gram")
    return labelled.join(mixed, "gram")


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (size of its set) and ``component_id``.

    Two documents are linked where their sets of distinct ``n``-word runs have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id that can be reached over links. Words end at ASCII white
    space and A to Z count as small letters.

    A text with fewer words has one run, all of it. A null or empty text has none and is linked with nothing.
    Repeated rows are linked with each other like any copies. A row with a null id keeps a null component unless it
    is linked with one that has an id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    steps = common_steps(texts, n)
    sized = f"id {type_of(docs, id_col)}, size long, node long, prefix array<long>, last long, " + ", ".join(f"{c} long" for c in BITS)
    made: list[str] = []
    found = written(texts.mapInArrow(partial(_prefixes, n=n, percent=percent, steps=steps), sized), "prefixes", made)
    nodes = found.where("size > 0").groupBy("node", "size").agg(F.min("id").alias("id"))
    maps = found.where("prefix is not null").groupBy("node").agg(*(F.max(c).alias(c) for c in BITS))
    grams = found.where("prefix is not null").select(F.explode("prefix").alias("gram"), "node", "size", "last")
    common = grams.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(_shared, "gram long, node long, size long, last long")
    common = common.groupBy("gram", "node", "size", "last").agg(F.count("*").alias("grams"))
    shared = written(common.withColumn("met", F.sum("grams").over(Window.partitionBy("node"))), "shared")
    joined = None
    for turn in range(PARTNER_ROUNDS + 1):
        open_ = written(_with_parts(shared, joined), "open")
        pairs = _open_pairs(open_, maps, percent) if turn == PARTNER_ROUNDS else _one_partner(open_, percent, turn)
        links = written(_verify(written(pairs, "pairs"), texts, nodes, n, percent), "links")
        # the components so far stand for all earlier links
        joined = components(links if joined is None else joined.select("node", "component").union(links).toDF("a", "b"))
    named = nodes.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node"))
    least = named.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = named.join(least, "part").select(F.col("node").alias("_node"), "component_id")
    out = found.join(labels, (F.col("node") == F.col("_node")) & (F.col("size") > 0), "left")
    groups = written(out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")), "groups")
    # the prefixes take almost half the room of the texts
    discard(texts.sparkSession, made)
    return groups


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with the smallest id.

    Ids may be null, which come last, or stand for several texts. Of a repeated row one stays. Texts without words
    are no copies of each other, and all of them stay.
    """
    key = row_key(id_col, text_col)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), key.alias("key"))
    groups = link_near_copies(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", n, percent)
    copies = groups.where("row <> component_id").select(F.col("row.key").alias("_copy"))
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x09-\x0D\x20]"), F.lit(False))
    rest = docs.where(has_words).withColumn("_key", key).join(copies, F.col("_key") == F.col("_copy"), "left_anti")
    once = rest.withColumn("_turn", F.row_number().over(Window.partitionBy("_key").orderBy("_key"))).where("_turn = 1")
    return once.select(*docs.columns).union(docs.where(~has_words))


def near_copy_report(spark, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_near_copies(table(spark, tables_dir, "documents"))
