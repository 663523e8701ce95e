"""Finds benchmark passages in training documents, with built-in functions only.

A window is ten consecutive words of a benchmark item. Wherever one stands in a document, six of its words fill a block
that starts at a multiple of five. So only every fifth run of six words is looked up, in the set of hashes of all runs of six
in the benchmark; where one is found, the words of the whole window are compared. The lookup carries a place and a hash
for each block, so it stays narrow also where the set is too large to send to every executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import row_key, sha256_of, table, written

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10


def _words(text: Column) -> Column:
    return F.filter(F.split(text, GAPS), lambda x: x != "")


def _small_letters(x: Column) -> Column:
    """Lower-cases A to Z and nothing else."""
    return F.translate(x, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once for a row, however often a loop in ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_hashes(words: Column) -> Column:
    # lower() is fast and joins more words than A to Z do; the comparison of words tells them apart again.
    return F.transform(words, lambda x: F.xxhash64(F.lower(x)))


def _block(size: int) -> tuple[int, int]:
    """Number of words in a block, and the step from one to the next, so that every run of ``size`` words holds a whole block."""
    words = size // 2 + 1
    return words, size - words + 1


def _run_hash(hashes: Column, start: Column, size: int) -> Column:
    """The hash of ``size`` words; those beyond the end are null, which leaves a hash as it is."""
    return F.xxhash64(*[F.get(hashes, start + k) for k in range(size)])


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Number of words ``size``, the words ``gram`` and the ``items`` that have them. A shorter item is one window."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(_small_letters(F.col(text_col))).alias("words")).where("item is not null and size(words) > 0")
    grams = words.select("item", F.explode(F.expr(f"transform(sequence(0, greatest(size(words) - {window}, 0)), i -> slice(words, i + 1, {window}))")).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).select(F.size("gram").alias("size"), "gram", "items")


def _met(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_key`` of a document and ``_met``: the windows that have a block in common with it, and where they would start."""
    # Written, so that Spark knows its size and sends it to all executors only if it is small.
    windows = written(windows, "windows")
    # at most one number for each length up to the window's
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect()) or [WINDOW]

    def filed(size: int) -> Column:
        words, step = _block(size)
        blocks = lambda h: F.array(*[F.struct(F.lit(k).alias("offset"), _run_hash(h, F.lit(k), words).alias("hash")) for k in range(step)])
        return _once(_word_hashes(F.col("gram")), blocks)

    def blocks_of(hashes: Column, size: int) -> Column:
        words, step = _block(size)
        turns = F.sequence(F.lit(0), F.floor((F.greatest(F.size(hashes), F.lit(1)) - 1) / step).cast("int"))
        return F.transform(turns, lambda k: F.struct((k * step).alias("place"), _run_hash(hashes, k * step, words).alias("hash")))

    by_size = F.coalesce(*[F.when(F.col("size") == n, filed(n)) for n in sizes])
    lookup = windows.select("size", F.array_join("gram", " ").alias("gram"), "items", F.inline(by_size))
    hashes = _once(_word_hashes(_words(F.col(text_col))), lambda h: F.concat(*[blocks_of(h, n) for n in sizes]))
    # The key comes first: beside the explosion, it would take the whole text along with every block. The outer form keeps
    # Spark from testing the array for rows first, which would scan every text again.
    places = docs.select(row_key(id_col, text_col).alias("_key"), hashes.alias("blocks")).select("_key", F.inline_outer("blocks"))
    found = places.join(lookup.select("hash").distinct(), "hash", "left_semi").join(lookup, "hash")
    return found.groupBy("_key").agg(F.collect_set(F.struct((F.col("place") - F.col("offset")).alias("place"), "size", "gram", "items")).alias("_met"))


def _confirmed(text: Column) -> Column:
    """Those of the places ``_met`` where the text has the very words of the window."""
    def same(words: Column) -> Column:
        run = lambda m: F.transform(F.sequence(m["place"], m["place"] + m["size"] - 1), lambda k: F.get(words, k))
        return F.filter("_met", lambda m: _small_letters(F.array_join(run(m), " ")) == m["gram"])

    return F.when(F.col("_met").isNotNull(), _once(_words(text), same))


def _n_hit(hits: Column) -> Column:
    inside = F.flatten(F.transform(hits, lambda m: F.sequence(m["place"], m["place"] + m["size"] - 1)))
    return F.coalesce(F.size(F.array_distinct(inside)), F.lit(0)).cast("long")


def _items(hits: Column) -> Column:
    return F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda m: m["items"])))), F.array().cast("array<string>"))


def _judged(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``_row``, which holds all columns of a document, and ``_hits``, null or empty where it has no benchmark window."""
    met = _met(docs, benchmark_windows(benchmark, item_col, item_text_col, window), id_col, text_col)
    rows = docs.select(F.struct("*").alias("_row"), row_key(id_col, text_col).alias("_key"))
    return rows.join(met, "_key", "left").select("_row", _confirmed(F.col("_row")[text_col]).alias("_hits"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document with a benchmark window: ``id_col``, ``n_hit`` (words inside one), ``items`` (ids as strings,
    sorted) and ``spans`` (first word, from 0, and number of words of each window).

    Case of A to Z and what stands between words don't matter. Null or empty texts and items have no words; items
    without an id are left out. Every row of ``docs`` is judged by its own text, also where ids are null or not unique.
    """
    judged = _judged(docs.select(id_col, text_col), benchmark, id_col, text_col, item_col, item_text_col, window)
    hits = F.col("_hits")
    spans = F.array_sort(F.array_distinct(F.transform(hits, lambda m: F.struct(m["place"].alias("start"), m["size"].alias("size")))))
    return judged.where(F.size(hits) > 0).select(F.col("_row")[id_col].alias(id_col), _n_hit(hits).alias("n_hit"), _items(hits).alias("items"), spans.alias("spans"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window. Ids may be null or not unique."""
    judged = _judged(docs, benchmark, id_col, text_col)
    return judged.where(F.coalesce(F.size("_hits"), F.lit(0)) <= 0).select("_row.*")


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Words of each document that stand in the benchmark too, and the items they come from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = _judged(docs, table(spark, tables_dir, "benchmark"), "doc_id", "text")
    n_words = F.coalesce(F.size(_words(F.col("_row.text"))), F.lit(0)).cast("long")
    counted = judged.select("_row.doc_id", n_words.alias("n_words"), _n_hit(F.col("_hits")).alias("n_hit"), _items(F.col("_hits")).alias("items"))
    digest = sha256_of(F.array_join("items", ","))
    return counted.select("doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"), F.greatest("n_hit", F.lit(0)).alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
