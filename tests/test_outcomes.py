"""The versioned table of current outcomes."""

from __future__ import annotations

from tabprep.plans.tables import OutcomeVersions, current_outcomes
from tabprep.sources.io import new_folder, read_table, write_table


def test_late_events_replace_older_outcomes(spark, odd):
    events = read_table(spark, odd, "quote_outcomes")
    store = OutcomeVersions(spark, new_folder(spark, "outcomes"))
    assert store.current() is None
    early = store.merge(events.where("outcome_id % 3 <> 0"))
    assert sorted(early.collect()) == sorted(current_outcomes(events.where("outcome_id % 3 <> 0")).collect())
    # a version that a run was cut off in
    write_table(events.limit(1), f"{store.home}/7/outcomes")
    both = store.merge(events)
    assert sorted(both.collect()) == sorted(current_outcomes(events).collect()) and store.complete() == [1, 8]
    assert sorted(store.merge(events).collect()) == sorted(both.collect()) and store.complete() == [1, 8]


def test_status_is_trimmed_of_all_white_space(spark):
    rows = [(1, 1, "\t Bound\r\n", 1, "2023-01-01 00:00:00")]
    events = spark.createDataFrame(rows, "outcome_id long, quote_id long, status string, converted int, recorded_at string")
    assert current_outcomes(events).first().status == "bound"
