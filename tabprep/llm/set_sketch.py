"""Groups near copies of documents by sketches of their word sets.

A sketch has a few hundred registers. Each holds the smallest of the values that
one hash function gives the members of a set, on an exponential scale that ends at
both sides. So the sketch of a union is the larger of each two registers, and two sets
agree in about the share of registers that is their Jaccard similarity.

Registers are taken in bands. Sets that agree in a whole band are candidates: of two sets
with the least similarity that counts, about one pair in a million agrees in none.
How many registers of a candidate pair agree, and in how many either set is
ahead, has a likelihood for every similarity; pairs for which a sufficient one is
out of the question go, and all others are settled by their whole sets.

In a group of thousands of copies almost all pairs are candidates. So each set is first compared with one that
agrees with many others and so lies amid its group, and all pairs only once what was found is joined. Of these, pairs
that differ in too many bits of a small map of their whole sets can't be alike enough and are never made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.components import components
from tabprep.llm.frames import numbers, row_key, table, type_of, written
from tabprep.llm.rolling import RunHasher, blocks, mix
from tabprep.llm.words import SPACE, words_of

BANDS = 72
BAND = 8
REGISTERS = BANDS * BAND
#: Scale of the registers: their base, the rate of the values, and the highest register.
BASE, RATE, HIGHEST = 1.001, 20.0, 65_535
#: A pair goes when some other similarity is e**14 times as likely as any that is sufficient.
DOUBT = 14.0
#: Rounds in which each set is compared with one other before all open pairs are.
CENTRE_ROUNDS = 2
#: Columns of a map that has, for each of 1024 parts of all runs, whether a set has an odd number of them.
MAP = [f"map_{k}" for k in range(16)]
_FACTORS = np.random.default_rng(11).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The first text of a block, and the sorted distinct ``n``-word runs of each; a text with fewer words has one run."""
    for first_doc, data, bounds in blocks(texts):
        w = words_of(data, bounds, SPACE)
        runs = RunHasher(w.hashes)
        grams = runs.every(n)
        pairs = zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True)
        yield first_doc, [np.unique(grams[a : b - n + 1]) if b - a >= n else runs(np.array([a]), np.array([b]))[: b - a] for a, b in pairs]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of sets of hashes, none of them empty, one row for each."""
    members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.empty((REGISTERS, len(sets)), np.uint32)
    hashed = np.empty_like(members)
    for k, factor in enumerate(_FACTORS):
        np.multiply(members, factor, out=hashed)
        np.minimum.reduceat(hashed, starts, out=least[k])
    value = -np.log1p(-(least.T + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """For every document its set's size and key, and the sketch with its bands where the batch has no earlier equal set."""
    schema = pa.schema([("size", pa.int64()), ("node", pa.int64()), ("registers", pa.binary()), ("bands", pa.list_(pa.int64())), *((c, pa.int64()) for c in MAP)])
    for batch in batches:
        seen: set[int] = set()
        for first_doc, sets in _sets(batch["text"], n):
            sizes = np.array([len(s) for s in sets])
            keys = [int(mix(np.bitwise_xor.reduce(mix(s * np.uint64(2 * len(s) + 1)), keepdims=True)).view(np.int64)[0]) if len(s) else 0 for s in sets]
            new = [k for k, key in enumerate(keys) if sizes[k] and key not in seen and not seen.add(key)]
            registers: list = [None] * len(sets)
            bands: list = [None] * len(sets)
            maps = np.zeros((len(sets), len(MAP)), np.int64)
            if new:
                found = sketches([sets[k] for k in new])
                runs = RunHasher(mix(found.astype(np.uint64).ravel() + np.uint64(1)))
                at = np.arange(0, found.size, BAND)
                hashed = (runs(at, at + BAND).reshape(len(new), BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for k, row, band in zip(new, found, hashed, strict=True):
                    registers[k], bands[k] = row.tobytes(), band
                    maps[k] = np.packbits(np.bincount((sets[k] >> np.uint64(54)).astype(np.int64), minlength=1024).astype(np.uint8) & 1).view(np.int64)
            given = [batch[c].slice(first_doc, len(sets)) for c in ("id", "row")]
            columns = [pa.array(x, t) for x, t in zip((sizes, keys, registers, bands, *maps.T), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays([*given, *columns], ["id", "row", *schema.names])


def log_likelihood(ahead: np.ndarray, behind: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Of each similarity (columns) for each pair of sketches (rows), of which ``ahead`` registers are larger in a and ``behind`` in b."""
    share = sizes_a / (sizes_a + sizes_b)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    in_a = chance(share[:, None] - (1 - share[:, None]) * similarity)
    in_b = chance(1 - share[:, None] - share[:, None] * similarity)
    logs = [np.log(np.maximum(p, 1e-12)) for p in (in_a, in_b, 1 - in_a - in_b)]
    return ahead[:, None] * logs[0] + behind[:, None] * logs[1] + (REGISTERS - ahead - behind)[:, None] * logs[2]


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches leave it open whether they are alike enough."""
    every = np.linspace(0, 1, 101)
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            a, b = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            sizes = numbers(part["size_a"]), numbers(part["size_b"])
            fits = log_likelihood((a > b).sum(axis=1), (a < b).sum(axis=1), *sizes, every)
            open_ = fits[:, percent:].max(axis=1) + DOUBT >= fits.max(axis=1)
            yield part.select(["a", "b"]).filter(pa.array(open_))


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _whole_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _sets(batch["text"], n):
            yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "members"])


def _both(pairs: DataFrame, facts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``pairs`` with these columns of both nodes, under the new names and the side."""
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("node").alias(side), *(F.col(c).alias(f"{new}_{side}") for c, new in columns.items())), side)
    return pairs


def _with_groups(met: DataFrame, joined: DataFrame | None) -> DataFrame:
    """``met`` with each node's group so far, without the bands that only one group has."""
    if joined is None:
        return met.withColumn("part", F.col("node"))
    named = met.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    mixed = named.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("band")
    return named.join(mixed, "band")


def _one_centre(met: DataFrame, turn: int) -> DataFrame:
    """For each node the one of another group that leads most of its bands.

    At first the node that meets others in most bands leads a band, later one taken by chance.
    """
    order = F.struct(F.xxhash64("node", "band") if turn else F.col("bands"), "node", "part")
    lead = met.groupBy("band").agg(F.max(order).alias("lead"))
    pairs = met.join(lead, "band").where("lead.part <> part").groupBy(F.col("node").alias("a"), F.col("lead.node").alias("b")).count()
    return pairs.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")


def _all_open(met: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes of different groups that agree in a band and may be alike enough by their sizes and maps.

    Each bit in which two maps differ stands for at least one run that only one of the sets has.
    """
    facts = met.select("band", "node", "part").join(known.select("node", "size", *MAP), "node")
    a, b = (facts.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "part", "size", *MAP))) for side in "ab")
    apart = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in MAP)
    common = f"ceil({percent} * (size_a + size_b) / {100 + percent}D - 1e-9)"
    near = f"part_a < part_b and least(size_a, size_b) * 100 >= {percent} * greatest(size_a, size_b) and size_a + size_b - ({apart}) >= 2 * {common}"
    return a.join(b, "band").where(near).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (size of its set), ``component_id`` and ``kept``.

    Documents are linked where their sets of distinct ``n``-word runs have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id that can be reached over links, and ``kept`` tells whether it is
    the document's own. Words end at ASCII white space and A to Z count as small letters.

    A text with fewer words has one run, all of it. A null or empty text has none and is linked with nothing. Repeated
    rows share an id, so all of them are kept or none. A row with a null id has a null component and is kept, unless it
    is linked with one that has an id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    schema = f"id {type_of(docs, id_col)}, row long, size long, node long, registers binary, bands array<long>, " + ", ".join(f"{c} long" for c in MAP)
    found = written(texts.mapInArrow(partial(_sketch, n=n), schema), "sketches")

    every = found.where("bands is not null").select(F.explode("bands").alias("band"), "node")
    shared = written(every.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("band"), "bands")
    met = every.join(shared, "band").distinct()
    met = written(met.withColumn("bands", F.count("*").over(Window.partitionBy("node"))), "met")
    known = found.where("bands is not null").join(met.select("node").distinct(), "node").select("node", "size", "registers", F.col("row").alias("chosen"), *MAP)
    known = written(known.dropDuplicates(["node"]), "known")
    sets = texts.join(known.select("node", "chosen"), F.col("row") == F.col("chosen")).dropDuplicates(["node"]).select("node", "text")
    sets = written(sets.mapInArrow(partial(_whole_sets, n=n), "node long, members binary"), "sets")

    joined = None
    for turn in range(CENTRE_ROUNDS + 1):
        open_ = written(_with_groups(met, joined), "open")
        pairs = _all_open(open_, known, percent) if turn == CENTRE_ROUNDS else _one_centre(open_, turn)
        sketched = _both(pairs, known, {"size": "size", "registers": "registers"})
        near = sketched.mapInArrow(partial(_likely, percent=percent), "a long, b long")
        links = written(_both(near, sets, {"members": "set"}).mapInArrow(partial(_alike, percent=percent), "a long, b long"), "links")
        # the groups so far stand for all earlier links
        joined = components(links if joined is None else joined.select("node", "component").union(links).toDF("a", "b"))

    nodes = found.where("size > 0").groupBy("node").agg(F.min("id").alias("id"))
    named = nodes.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node"))
    least = named.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = named.join(least, "part").select(F.col("node").alias("_node"), "component_id")
    out = found.join(labels, (F.col("node") == F.col("_node")) & (F.col("size") > 0), "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def sketch_groups(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs, and the one of each that stays."""
    return group_near_copies(table(spark, tables_dir, "documents"), n=2)
