"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tabprep.llm.components import components
from tabprep.llm.jaccard_join import link_near_copies, near_copy_report


def plain_groups(texts: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= 85 * (len(a) + len(b) - common):
                    group[top(i)] = top(j)
    least: dict[int, int] = {}
    for i, (doc, _) in enumerate(texts):
        least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(texts))


def check(spark, texts: list[tuple]) -> None:
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, size int").repartition(3)
    assert sorted(tuple(r) for r in link_near_copies(docs).collect()) == plain_groups(texts)


def test_made_up_copies(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdé") for _ in range(3))
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "a b c d", "a b c d e", "x " * 500]
    for _ in range(4):
        base = [word() for _ in range(r.randint(60, 200))]
        for _ in range(25):
            words = list(base)
            for _ in range(r.randint(0, 6)):
                words[r.randrange(len(words))] = word()
            texts.append(" ".join(words[r.randint(0, 4) :]))
    r.shuffle(texts)
    check(spark, [(i // 2 if t is None else i, t) for i, t in enumerate(texts)])


def test_whole_table(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in near_copy_report(spark, sf001).collect()) == plain_groups(texts)


def test_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    r = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    edges = [*chain, (100, 100), (70, 71), (71, 72), (72, 70), (70, 71), *((200, i) for i in range(201, 230))]
    r.shuffle(edges)
    got = {x.node: x.component for x in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 71: 70, 72: 70, **{i: 200 for i in range(201, 230)}}
