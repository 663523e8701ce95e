"""Counts of the quality rules against plain loops, and their verdict against labels."""

from __future__ import annotations

import re
from collections import Counter

from tabprep.llm.quality_rules import apply_quality_rules, quality_rule_report


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_counts(spark, sf001):
    odd = [None, "", " \n\t", "a", "a a a a", "a b c a b c", "a b a b a", "é x <|> \x0b y", "x y z\nx y z\n \n \nx y z\r", "w " * 3000, "\U0001f600 #"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id]), r.doc_id
        assert not (r.kept and r.base_failed)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_verdict_follows_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = quality_rule_report(spark, sf01).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)
