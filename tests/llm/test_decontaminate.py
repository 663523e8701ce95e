"""Benchmark passages in documents against plain loops over every window."""

from __future__ import annotations

import hashlib
import re

from tabprep.llm.decontaminate import contamination_report, find_benchmark_text, remove_contaminated


def words_of(text: str | None) -> list[str]:
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def plain(text: str | None, items: dict) -> tuple[int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items.items():
        w = words_of(item_text)
        size = min(len(w), 10)
        grams = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for s in range(len(words) - size + 1):
            if tuple(words[s : s + size]) in grams:
                hit |= set(range(s, s + size))
                found.add(str(item))
    return len(hit), sorted(found)


def test_whole_tables(spark, sf001):
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = contamination_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_hit, found = plain(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words_of(texts[r.doc_id])), n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_odd_rows(spark):
    items = {1: "One, TWO three", 2: "É x", 3: None, 4: "--", 5: "a b c d e f g h i j k l", 12: "é X", 6: "zz"}
    texts = {1: "one two\nTHREE four", 2: "é x é X É X", 3: None, 4: "", 5: "q A b c d e f g h i j - k l l", 6: "a b c d e f g h i", 7: "zz " * 3000, 8: "one two one two three"}
    bench = spark.createDataFrame([*items.items(), (None, "four")], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, items string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in find_benchmark_text(docs, bench).collect()}
    assert got == {i: p for i, t in texts.items() if (p := plain(t, items))[0]}
    assert sorted(r.doc_id for r in remove_contaminated(docs, bench).collect()) == [3, 4, 6]
    assert find_benchmark_text(docs, bench.limit(0)).count() == find_benchmark_text(docs.limit(0), bench).count() == 0


def test_rows_are_judged_by_their_own_text(spark):
    bench = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "ΟΔΟΣ one")], "item_id long, text string")
    # made-up rows whose columns have the names that the search uses itself
    rows = [(None, "x A B c d e f g h i j", 1, 1), (None, "clean", 2, 2), (7, "clean too", 3, 3), (7, "a b c d e f g h i j", 4, 4), (8, "ΟΔΟΣ.One", 5, 5), (9, "οδος one", 6, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key int, hash int")
    kept = remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r._key for r in kept.collect()) == [2, 3, 6]
    found = {(r.doc_id, r.n_hit, tuple(map(tuple, r.spans))) for r in find_benchmark_text(docs, bench).collect()}
    assert found == {(None, 10, ((1, 10),)), (7, 10, ((0, 10),)), (8, 2, ((0, 2),))}


def test_very_long_text(spark):
    bench = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40)))], "item_id long, text string")
    filler = " ".join(f"v{i % 997}" for i in range(600_000))
    docs = spark.createDataFrame([(1, f"{filler} w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 {filler}"), (2, filler)], "doc_id long, text string")
    assert [(r.doc_id, r.n_hit, r["items"]) for r in find_benchmark_text(docs, bench).collect()] == [(1, 10, ["1"])]
