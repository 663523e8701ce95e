"""Groups of near copies by sketches against a comparison of all pairs, and the estimate behind them."""

from __future__ import annotations

import random
import re

import numpy as np

from tabprep.llm.set_sketch import REGISTERS, group_near_copies, log_likelihood, sketch_groups, sketches


def plain_groups(texts: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= percent * (len(a) + len(b) - common):
                    group[top(i)] = top(j)
    least: dict[int, int | None] = {}
    for i, (doc, _) in enumerate(texts):
        ids = [x for x in (doc, least.get(top(i))) if x is not None]
        least[top(i)] = min(ids, default=None)
    return sorted(((doc, len(sets[i]), least[top(i)], doc == least[top(i)]) for i, (doc, _) in enumerate(texts)), key=str)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_made_up_copies(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdé") for _ in range(3))
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "A b", "a b c", "x " * 500, "long text " * 300_000]
    for _ in range(5):
        base = [word() for _ in range(r.randint(60, 300))]
        for _ in range(30):
            words = list(base)
            for _ in range(r.randint(0, len(base) // 8)):
                words[r.randrange(len(words))] = word()
            texts.append(" ".join(words[r.randint(0, 4) :]))
    r.shuffle(texts)
    named = [*((i // 2 if t is None else i, t) for i, t in enumerate(texts)), (None, texts[20]), (None, "all alone here"), (None, None), (3, texts[3])]
    docs = spark.createDataFrame([(*t, 0, "k") for t in named], "doc_id long, text string, size int, node string").repartition(3)
    assert rows(group_near_copies(docs, n=2)) == plain_groups(named, 2, 80)
    assert rows(group_near_copies(docs, n=3, percent=90)) == plain_groups(named, 3, 90)


def test_whole_table(spark, sf01):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    assert rows(sketch_groups(spark, sf01)) == plain_groups(texts, 2, 80)


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_finds_the_similarity():
    r = np.random.default_rng(2)
    every = np.linspace(0, 1, 101)
    for size_a, size_b, common in ((400, 400, 356), (400, 400, 200), (900, 300, 250), (1, 1, 1), (50, 70, 0)):
        values = r.integers(0, 2**63, size_a + size_b - common, dtype=np.uint64) * np.uint64(2)
        a, b = sketches([values[:size_a], values[size_a - common :]]).astype(int)
        fits = log_likelihood(np.array([(a > b).sum()]), np.array([(a < b).sum()]), np.array([size_a]), np.array([size_b]), every)
        assert abs(every[fits[0].argmax()] - common / len(values)) < 0.08


def test_sketch_of_a_union():
    r = np.random.default_rng(4)
    a, b = (r.integers(0, 2**63, n, dtype=np.uint64) for n in (500, 3))
    both = sketches([a, b, np.concatenate([a, b])])
    assert both.shape == (3, REGISTERS) and (np.maximum(both[0], both[1]) == both[2]).all()
