"""Streaming jobs restart from their checkpoints and end where the batch jobs end."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabprep.operators.profile import null_counts
from tabprep.plans import tables, workflow
from tabprep.plans.evaluation import model_scorecard
from tabprep.sources.io import read_table, table_path
from tabprep.streaming import jobs as S
from tabprep.streaming import update_log
from tabprep.streaming.update_log import SumLog, UpdateLog


def _split_into_files(spark, df, folder, parts):
    """Write the table as several files, as a feed delivers them."""
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_outcome_upserts_survive_a_restart(spark, sf01):
    events = read_table(spark, sf01, "quote_outcomes")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_into_files(spark, events, f"{work}/all", 6)
    feed = f"{work}/feed"
    os.makedirs(feed)
    for f in files[:3]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    S.run_available(S.upsert_outcomes_stream(spark, feed, f"{work}/ckpt", f"{work}/table", max_files=1))
    for f in files[3:] + files[:1]:
        target = os.path.join(feed, "again-" + os.path.basename(f) if f in files[:1] else os.path.basename(f))
        os.link(f, target)  # the rest of the feed, plus one file delivered twice
    S.run_available(S.upsert_outcomes_stream(spark, feed, f"{work}/ckpt", f"{work}/table", max_files=2))
    got = S.UpdateLog(f"{work}/table", ["quote_id"]).current(spark, S.OUTCOME_TABLE)
    want = tables.current_outcomes(events)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_null_monitor_equals_batch_null_counts(spark, sf001):
    got = {r["column_name"]: r["null_count"] for r in S.stream_null_monitor(spark, sf001).collect()}
    score = read_table(spark, sf001, "quote_score")
    want = {r["column_name"]: r["null_count"] for r in null_counts(score).collect()}
    assert got == want


def test_streamed_scorecard_equals_batch_scorecard(spark, sf001):
    got = sorted(S.stream_model_metrics(spark, sf001).collect())
    want = sorted(model_scorecard(spark, sf001).collect())
    assert [r["model_name"] for r in got] == [r["model_name"] for r in want]
    for a, b in zip(got, want):
        assert a["pairs"] == b["pairs"] and abs(a["auc"] - b["auc"]) < 1e-12


def test_a_quote_keeps_one_score_for_each_run_and_its_latest_label(spark):
    # made-up arrivals: a repeated score, a correction, and a quote without outcome
    rows = [
        ("score", 1, "m", 0.2, 1, None, None, None), ("score", 1, "m", 0.2, 1, None, None, None), ("score", 1, "m", 0.7, 2, None, None, None),
        ("outcome", 1, None, None, None, 5, 0, "2024-01-01"), ("outcome", 1, None, None, None, 6, 1, "2024-01-02"), ("outcome", 1, None, None, None, 7, None, "2024-01-03"),
        ("score", 2, "m", 0.5, 1, None, None, None),
    ]
    events = spark.createDataFrame(rows, "kind string, quote_id long, model_name string, p1 double, run_id long, outcome_id long, converted int, recorded_at string")
    got = S.scored_quotes(events)
    assert "Python" not in got._jdf.queryExecution().toString() and "Pandas" not in got._jdf.queryExecution().toString()
    assert [(r.quote_id, r.label, [tuple(x) for x in r.scores]) for r in got.collect()] == [(1, 1, [(1, "m", 0.2), (2, "m", 0.7)])]


def test_two_runs_of_one_model_both_count(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = read_table(spark, sf001, "score_log")
    # made-up second run of every model, with other scores
    again = log.withColumn("run_id", log.run_id + 100_000).withColumn("p1", 1 - log.p1)
    log.union(again).write.parquet(f"{folder}/score_log.parquet")
    read_table(spark, sf001, "quote_outcomes").write.parquet(f"{folder}/quote_outcomes.parquet")
    counts = lambda df: sorted((r["model_name"], r["pairs"], r["positives"], round(r["auc"], 9)) for r in df.collect())
    assert counts(S.stream_model_metrics(spark, folder)) == counts(model_scorecard(spark, folder))


def test_scorecard_is_the_same_when_feeds_arrive_in_many_batches(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scores, outcomes = f"{work}/scores", f"{work}/outcomes"
    _split_into_files(spark, read_table(spark, sf01, "score_log"), scores, 4)
    # outcomes in recorded_at order across files, so corrections arrive in later batches than what they correct
    read_table(spark, sf01, "quote_outcomes").repartitionByRange(5, "recorded_at").write.parquet(outcomes)
    q = S.model_metrics_stream(spark, scores, outcomes, f"{work}/ckpt", f"{work}/log", f"{work}/cards", max_files=1)
    S.run_available(q)
    got = sorted(S.scorecard_from_log(spark, f"{work}/log").collect())
    want = sorted(model_scorecard(spark, sf01).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a["model_name"], a["pairs"], a["positives"]) == (b["model_name"], b["pairs"], b["positives"])
        assert abs(a["auc"] - b["auc"]) < 1e-12 and abs(a["log_loss"] - b["log_loss"]) < 1e-9


def test_damaged_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert S.scored_table(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        S.scored_table(spark, str(tmp_path / "log")).count()


def test_quotes_scored_file_by_file_equal_the_batch_run(spark, sf001):
    run = workflow.run_classification(spark, table_path(sf001, "quote_train"), table_path(sf001, "quote_score"))
    want = {r["id"]: (r["prediction"], r["p1"]) for r in run.predictions.collect()}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, read_table(spark, sf001, "quote_score"), f"{work}/feed", 3)
    bundle = workflow.Bundle.load(spark, run.bundle_path)
    S.run_available(S.score_stream(spark, f"{work}/feed", bundle, f"{work}/checkpoint", f"{work}/scores", max_files=1))
    got = {r["id"]: (r["prediction"], r["p1"]) for r in S.scored_table(spark, f"{work}/scores").collect()}
    assert got == want and len(want) > 100


def _log_table(log, spark):
    return sorted(tuple(r) for r in log.current(spark, "k int, v int").collect())


def _rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k int, v int")


def test_reading_a_log_costs_the_same_after_many_batches(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "latest"), ["k"], compact_every=4)
    sums = SumLog(str(tmp_path / "sums"), ["k"], compact_every=4)
    files, latest, total = [], {}, {}
    for n in range(19):
        batch = {n % 5: n, 7: -n}
        for k, v in batch.items():
            latest[k], total[k] = v, total.get(k, 0) + v
        for one in (log, sums):
            one.append(_rows(spark, *batch.items()), n)
            one.append(_rows(spark, *batch.items()), n)  # runs again after a stop
        files.append(len(log.current(spark, "k int, v int").inputFiles()))
        assert _log_table(log, spark) == sorted(latest.items())
    assert _log_table(sums, spark) == sorted((k, v) for k, v in total.items() if v)
    assert max(files[10:]) <= max(files[:10])
    # what two snapshots have replaced is gone, the rest is still there for reads under way
    assert len(os.listdir(tmp_path / "latest" / "snapshots")) == 2 and len(os.listdir(tmp_path / "latest" / "batches")) < 9


def test_a_stop_during_compaction_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    log = UpdateLog(path, ["k"], compact_every=3)
    for n in range(2):
        log.append(_rows(spark, (n, n), (9, n)), n)
    marker = update_log.write_marker

    def cut_off(session, file):
        if "/snapshots/" in file:
            raise KeyboardInterrupt
        marker(session, file)

    monkeypatch.setattr(update_log, "write_marker", cut_off)
    with pytest.raises(KeyboardInterrupt):
        log.append(_rows(spark, (2, 2), (9, 2)), 2)
    assert _log_table(log, spark) == [(0, 0), (1, 1), (2, 2), (9, 2)]
    monkeypatch.undo()
    again = UpdateLog(path, ["k"], compact_every=3)
    again.append(_rows(spark, (2, 2), (9, 2)), 2)
    again.append(_rows(spark, (0, 5)), 3)
    assert _log_table(again, spark) == [(0, 5), (1, 1), (2, 2), (9, 2)]
    assert len(again.current(spark, "k int, v int").select("k").inputFiles()) <= 8
