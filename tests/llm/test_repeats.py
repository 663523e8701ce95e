"""Removal of repeated byte strings and word runs against plain loops over every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tabprep.llm import repeats, substring_dedup, suffix_dedup
from tabprep.llm.substring_dedup import SuffixAutomaton, earlier_passage_report, remove_earlier_passages
from tabprep.llm.suffix_dedup import remove_repeated_bytes, repeated_byte_report


def plain_bytes(texts: dict, least: int) -> dict:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[s : s + least] for d in data.values() for s in range(len(d) - least + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for s in range(len(d) - least + 1):
            if seen[d[s : s + least]] > 1:
                gone[s : s + least] = [True] * least
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))
    return out


def plain_words(texts: dict, least: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        gone = [False] * len(words)
        for s in range(len(words) - least + 1):
            run = tuple(words[s : s + least])
            if run in seen:
                gone[s : s + least] = [True] * least
            seen.add(run)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def made_up_texts(seed: int) -> dict:
    """Invented documents with copies, near copies, shared passages, periodic runs and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(150), prose(60)
    texts = [None, "", " ", "a", "ab " * 200, "x" * 700, "ab " * 150, base, base, passage]
    for _ in range(40):
        words = base.split(" ")
        words[r.randrange(len(words))] = word()
        texts.append(" ".join(words))
        texts.append(prose(r.randint(0, 80)) + "\n" + " ".join(passage.split(" ")[r.randint(0, 9) :]) + "\t" + prose(r.randint(0, 80)))
    r.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_small_corpora(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, anchor string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, least=40).collect()}
    assert got == plain_bytes(texts, 40)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_earlier_passages(docs, least=8).collect()}
    assert got == plain_words(texts, 8)


def test_crowded_anchors(spark, monkeypatch):
    """No more stretches with one anchor than allowed are compared in one piece, and the result is the same."""
    monkeypatch.setattr(repeats, "TOGETHER", 4)

    def watched(resolve):
        def compare(part, window):
            assert max(Counter(part["anchor"].to_pylist()).values()) <= 4
            return resolve(part, window)

        return compare

    monkeypatch.setattr(suffix_dedup, "_radix_passes", watched(suffix_dedup._radix_passes))
    monkeypatch.setattr(substring_dedup, "_stream_shards", watched(substring_dedup._stream_shards))
    test_small_corpora(spark, 3)


def test_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sha = lambda x: hashlib.sha256(x).hexdigest()
    want = {i: (*x[:3], sha(x[3])) for i, x in plain_bytes(texts, 200).items()}
    assert {r[0]: tuple(r[1:]) for r in repeated_byte_report(spark, sf001).collect()} == want
    want = {i: (*x[:2], sha(x[2].encode())) for i, x in plain_words(texts, 20).items()}
    assert {r[0]: tuple(r[1:]) for r in earlier_passage_report(spark, sf001).collect()} == want


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == remove_earlier_passages(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(90))
    rows = spark.createDataFrame([(None, text), (None, None), (4, text), (4, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_bytes(rows).where("n_bytes > 0").collect()] == [len(text)] * 3
    assert sorted(r.n_removed for r in remove_earlier_passages(rows).collect()) == [0, 0, 90, 90]


def test_rows_that_share_an_id(spark):
    """Made-up texts: a repeated row without another copy, and different texts without an id or with the same one."""
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(i, text) for i in (None, 6) for text in (f"{prose(f'b{i}', 30)} {prose('t', 40)} {prose(f'c{i}', 9)} {prose('t', 40)}", prose(f"d{i}", 120))]
    rows += [(7, prose("a", 90)), (7, prose("a", 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.n_words, r.n_removed) for r in remove_earlier_passages(docs).collect())
    assert got == [(90, 0), (90, 0), (119, 40), (119, 80), (120, 0), (120, 0)]
    want = sorted(x[:3] for x in plain_bytes(dict(enumerate(t for _, t in rows)), 100).values())
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs, least=100).collect()) == want


def test_automaton_matches_every_substring():
    r = random.Random(5)
    for _ in range(200):
        held = [[r.randrange(3) for _ in range(r.randint(0, 9))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for x in held:
            automaton.add(x)
        parts = {tuple(x[i:j]) for x in held for i in range(len(x)) for j in range(i, len(x) + 1)} | {()}
        query = [r.randrange(3) for _ in range(12)]
        want = [max(n for n in range(at + 2) if tuple(query[at + 1 - n : at + 1]) in parts) for at in range(12)]
        assert list(automaton.matches(query)) == want
