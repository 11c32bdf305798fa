"""Steps that hold rows in memory get tasks by the number of rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from builders import fact, frame, weekly_g1
from seasonflow.operators.catalog import episode_labels
from seasonflow.operators.engagement import viewer_summaries
from seasonflow.params import RunParams
from seasonflow.sources import scratch

P = RunParams(run_date=dt.date(2024, 2, 1))


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    assert scratch.deal(spark.range(10), "id").rdd.getNumPartitions() == 1
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 4)
    assert scratch.deal(spark.range(10), "id").rdd.getNumPartitions() == 3
    assert scratch.deal(spark.range(10), "id", copies=4).rdd.getNumPartitions() == 11


def test_viewer_summaries_are_dealt_by_rows(spark, monkeypatch):
    rows = weekly_g1()
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 1)
    summaries = viewer_summaries(frame(spark, rows), RunParams(run_date=dt.date(2024, 2, 1)))
    assert summaries.rdd.getNumPartitions() == len(rows) + 1


def test_viewers_of_a_title_are_told_apart_in_many_tasks(spark, monkeypatch):
    """The same viewers in many rows: what a task holds is bounded by the rows dealt to it."""
    views = frame(spark, [fact(user_id=n % 40, season_display_title="A", episode_number="1", episode_display_title="a") for n in range(80)])
    whole = episode_labels(views, P).collect()
    dealt = []
    monkeypatch.setattr("seasonflow.operators.catalog.deal", lambda rows, *keys: dealt.append(keys) or scratch.deal(rows, *keys))
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 10)
    assert episode_labels(views, P).collect() == whole and whole[0].users_cnt == 40
    assert "user_id" in dealt[0]
