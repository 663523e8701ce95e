"""List entries as of the time of a capture, against plain loops. All URLs are made up for the test."""

from __future__ import annotations

import datetime
import random

from tabprep.llm.url_lists import judge_captures, patterns_of

DAY = datetime.datetime(2024, 1, 1)


def day(n: int) -> datetime.datetime:
    return DAY + datetime.timedelta(days=n)


def test_patterns(spark):
    urls = ["https://u:p@A.b.example.com:80/x//y?q=/z#t", "example.com", "ftp://example.com./", "", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(patterns_of("url")).collect()]
    assert got[0] == ["a.b.example.com", "b.example.com", "example.com", "com", "a.b.example.com/x", "a.b.example.com/x/y"]
    assert got[1] == got[2] == ["example.com", "com"]
    assert got[3] == [""] and got[4] is None


def test_as_of(spark):
    r = random.Random(3)
    names = ["com", "a.com", "b.a.com", "b.a.com/x", "c.com"]
    entries = [(r.choice("mn"), r.choice(names), day(r.randrange(30)), r.choice(["block", "allow", "remove"])) for _ in range(60)]
    captures = [(i, r.choice(["http://b.a.com/x/y", "http://a.com", "https://c.com/x", "http://d.org"]), day(r.randrange(35))) for i in range(200)]
    tables = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "list_name string, pattern string, listed_at timestamp, verdict string")
    got = {x.page_id: (x.blocked, x.n_active, x.pattern) for x in judge_captures(*tables).collect()}
    for i, url, at in captures:
        host, _, path = url.split("//")[1].partition("/")
        active = []
        for name in names:
            if not (host == name or host.endswith("." + name) or f"{host}/{path}/".startswith(name + "/")):
                continue
            for source in "mn":
                past = [(e[2], e[3]) for e in entries if e[:2] == (source, name) and e[2] <= at]
                if past and max(past)[1] != "remove":
                    active.append((len(name), max(past)[1], name))
        best = max(active, default=(0, "allow", None))
        assert got[i] == (best[1] == "block", len(active), best[2])


def test_odd_rows(spark):
    captures = spark.createDataFrame([(1, None, DAY, 0), (2, "http://a.com", None, 0), (None, "http://a.com", DAY, 0), (3, "", DAY, 0), (3, "", DAY, 0)], "page_id long, url string, fetched_at timestamp, pattern int")
    entries = spark.createDataFrame([("m", "a.com", DAY, "block"), (None, "a.com", DAY, "block"), ("m", None, DAY, "block")], "list_name string, pattern string, listed_at timestamp, verdict string")
    got = sorted((x.page_id or 0, x.blocked) for x in judge_captures(captures, entries).collect())
    assert got == [(0, True), (1, False), (2, False), (3, False)]
    assert judge_captures(captures, entries.limit(0)).where("blocked").count() == 0
    assert judge_captures(captures.limit(0), entries).count() == 0
