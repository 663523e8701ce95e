"""Distances between sources and their overused words, against a count with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tabprep.llm.source_audit import _share, audit_sources, skyband, source_audit


def plain_audit(docs: list[tuple], least_docs: int = 30, top: int = 50) -> list[tuple]:
    small = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = [small(w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    out = []
    share = lambda n, size, v: 1 + 10**9 * (n + 5) // (size + 5 * v)
    for lang in {g[0] for g in uses}:
        terms = sorted(t for t, n in seen[lang].items() if n >= least_docs)
        sources = sorted(s for g, s in uses if g == lang)
        total = Counter()
        for s in sources:
            total.update({t: uses[lang, s][t] for t in terms})
        p = {s: [share(uses[lang, s][t], sum(uses[lang, s][t] for t in terms), len(terms)) for t in terms] for s in sources}
        q = [share(total[t], sum(total.values()), len(terms)) for t in terms]
        for s in sources:
            pairs = sorted((-sum(abs(x - y) for x, y in zip(p[s], p[o])), o.encode(), o) for o in sources if o != s)
            over = sorted((y - x, t.encode(), t) for t, x, y in zip(terms, p[s], q) if uses[lang, s][t] and x > y)[:top]
            for part, rows in (("pair", pairs), ("term", over)):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(rows)]
    return sorted(out)


def check(got, docs: list[tuple], **limits) -> None:
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(docs, **limits)


def test_made_up_sources(spark):
    r = random.Random(3)
    words = ["a", "B", "é", "Ä", "zz", "ﬀ", "𝄞", "x1y", "o'c", *("w" + "xyz"[k % 3] * (k // 3 + 1) for k in range(40))]
    docs = [(" ".join(r.choices(words, k=r.randint(0, 40))), r.choice(["en", "de", None]), r.choice(["s", "t", "ü", None])) for _ in range(300)]
    docs += [(None, "en", "s"), ("", None, None), ("12 34", "xx", "a"), (None, "xx", "b"), docs[0], docs[0], ("w " * 300_000, "en", "s")]
    table = spark.createDataFrame([(*d, 7, "k") for d in docs], "text string, lang string, source string, n long, term string").repartition(5)
    check(audit_sources(table, least_docs=9, top=6), docs, least_docs=9, top=6)


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = [tuple(d) for d in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
        check(source_audit(spark, folder), docs)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_skyband():
    r = np.random.default_rng(5)
    more, less, place = r.integers(0, 9, 1500), r.integers(0, 9, 1500), r.permutation(1500)
    beaten = [np.sum((more >= more[i]) & (less <= less[i]) & (place < place[i])) for i in range(1500)]
    for k in (1, 3, 40):
        assert sorted(skyband(more, less, place, k)) == [i for i in range(1500) if beaten[i] < k]


def test_shares_of_very_many_words():
    n, size = 3 * 10**14 + 1, 7 * 10**15 + 3
    assert _share(np.array([n]), np.array([size]), 11)[0] == 1 + 10**9 * (n + 5) // (size + 55)
