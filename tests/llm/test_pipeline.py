"""The corpus pipeline: what each stage takes out, and what it leaves alone."""

from __future__ import annotations

import corpus_pipeline
from tabprep.llm.decontaminate import find_benchmark_text, remove_contaminated
from tabprep.llm.frames import table, written
from tabprep.llm.jaccard_join import keep_one_of_each
from tabprep.llm.suffix_dedup import cut_repeated_passages


def test_stages(spark, sf01):
    docs = table(spark, sf01, "documents")
    labels = {r.doc_id: r.toxic for r in table(spark, sf01, "labels").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, sf01), "stage")
        if name != "pieces":
            assert docs.columns == before.columns
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        assert 0 < len(kept[name]) <= before.count()
        if name == "repeated passages":
            assert docs.where("n_chars <> length(text)").count() == 0
            assert kept[name].keys() == kept["near copies"].keys()
        if name == "benchmark text":
            assert find_benchmark_text(docs, table(spark, sf01, "benchmark")).count() == 0
    clean = [i for i, toxic in labels.items() if toxic == 0]
    assert sum(i in kept["toxicity"] for i in clean) >= 0.98 * len(clean)
    assert kept["pieces"] == kept["benchmark text"]


def test_empty_documents(spark, sf001):
    docs = table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf001), "stage")
        assert docs.count() == 0


def test_repeated_and_null_ids(spark):
    """Made-up texts: a row delivered twice, two texts with one id, and rows without an id."""
    prose = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    near = prose("d") + " end"
    rows = [(7, prose("a")), (7, prose("a")), (8, prose("b")), (8, prose("c")), (None, prose("d")), (None, near), (None, prose("e")), (None, prose("f")), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, str(k)) for k, (i, t) in enumerate(rows)], "doc_id long, text string, source string").repartition(3)
    kept = written(keep_one_of_each(docs), "kept")
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 8 and {prose(x) for x in "abcef"} < set(texts) and (prose("d") in texts) != (near in texts)
    cut = written(cut_repeated_passages(kept), "cut")
    assert sorted((r.source, r.text or "") for r in cut.collect()) == sorted((r.source, r.text or "") for r in kept.collect())
    benchmark = spark.createDataFrame([(1, prose("e", 12))], "item_id long, text string")
    assert sorted(r.text for r in remove_contaminated(cut, benchmark).collect()) == sorted(r.text for r in cut.collect() if r.text != prose("e"))
