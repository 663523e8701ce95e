"""The best documents for each text, against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tabprep.llm import lexical_search
from tabprep.llm.lexical_search import search, search_benchmark


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs: list[tuple], items: dict, k: int = 20) -> list[tuple]:
    held = [(i, Counter(words(t))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    df = Counter(t for _, c, _ in held for t in c)
    total = sum(n for *_, n in held)
    out = []
    for item, text in items.items():
        query = Counter(words(text))
        scored = []
        for i, c, n in held:
            m = 75 + 25 * n * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
            score = sum(times * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in query.items() if t in c)
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, r + 1, i, -s) for r, (s, _, _, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def made_up(r: random.Random, docs: int) -> tuple[list[tuple], list[tuple]]:
    common = ["the", "Of", "ä1", "x"]
    rare = [f"w{k}" for k in range(200)]
    text = lambda n: " ".join(r.choice(common if r.random() < 0.7 else rare) for _ in range(n))
    texts = [(k, text(r.randint(0, 60))) for k in range(docs)]
    texts += [(docs, None), (docs + 1, ""), (docs + 2, "..."), (None, "w1 w2 w3"), (None, "w1 w2 w3"), (5, texts[5][1]), (docs + 3, "the w7 " * 200_000)]
    items = [(k, text(r.randint(1, 12))) for k in range(12)] + [(50, None), (51, "?"), (52, "nowhere"), (53, "the the THE of"), (None, "w1 w9")]
    return texts, items


def test_made_up_texts(spark):
    texts, items = made_up(random.Random(8), 3000)
    docs = spark.createDataFrame([(*t, 3) for t in texts], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([*items, items[0], (1, "w5 w6")], "item_id long, text string")
    expected = plain_search(texts, dict(items) | {1: dict(items)[1] + " w5 w6"})
    assert rows(search(docs, asked)) == expected


def test_several_shards_and_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 150)
    texts, items = made_up(random.Random(9), 900)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    assert rows(search(docs, spark.createDataFrame(items, "item_id long, text string"), k=3)) == plain_search(texts, dict(items), 3)


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
        assert rows(search_benchmark(spark, folder)) == plain_search(read("documents", "doc_id"), dict(read("benchmark", "item_id")))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert search(none, some).count() == search(some, none).count() == search(none, none).count() == 0
    assert rows(search(some, some)) == plain_search([(1, "a b")], {1: "a b"})
