"""Keys of the event feed, CSV types, nested rows and buyer sketches. Events and CSV lines are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from vendalake.plans import app_events
from vendalake.plans.pipeline import typed
from vendalake.sources.events import event_seconds, split_objects

DAY = dt.datetime(2023, 5, 1, 1, tzinfo=dt.timezone.utc)


def test_nested_rows_have_whole_seconds(spark):
    events = [{"user": {"id": 5, "name": " a\nb "}, "event": {"timestamp": 1_680_000_001}}, {"event": {"timestamp": 1_680_000_001_999, "price": 2}},
              {"user": {}, "event": {}}]
    raw = spark.createDataFrame([(str(i), DAY, json.dumps(e)) for i, e in enumerate(events)], "file_name string, landed_at timestamp, body string")
    nested = {r.file_name: r for r in app_events.nest_rows(app_events.flatten(split_objects(raw)[0])).collect()}
    assert [nested[n].event.timestamp for n in "012"] == [1_680_000_001, 1_680_000_001, None]
    assert nested["0"].user.name == " a\nb " and nested["1"].user is None and nested["2"].user is None and nested["1"].event.price == 2.0


def test_times_that_no_timestamp_can_hold(spark):
    seconds = spark.createDataFrame([(1_680_000_000,), (1_680_000_000_000_000,), (-(1 << 63),), (None,)], "t bigint")
    assert [r[0] is None for r in seconds.select(event_seconds("t")).collect()] == [False, True, True, True]


def test_floats_become_money(spark):
    rows = typed(spark.createDataFrame([(12.345,), (0.1 + 0.2,), (-7.0,), (None,)], "total double")).collect()
    assert [str(r.total) for r in rows] == ["12.35", "0.30", "-7.00", "None"]
