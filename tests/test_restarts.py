"""Merge jobs that stop between their writes and run again apply each change file once."""

import datetime as dt

import pytest

from vendalake.operators.graph import link_components
from vendalake.plans import changes as replay
from vendalake.plans import pipeline
from vendalake.plans.pipeline import Zones
from vendalake.sources.catalog import register_tables
from vendalake.sources.tables import read_table, write_table

COLUMNS = "op string, change_ts timestamp, id bigint, name string, email string, sexo string"


def change(file, op, key, name, day):
    return (file, op, dt.datetime(2023, 1, day), key, name, None, None)


def rows(frame):
    return sorted((r.id, r.name) for r in frame.collect())


def test_replay_resumes_after_the_committed_file(spark, scratch, monkeypatch):
    """An update of an absent key is lost and a later insert stays; applying the update again would change it."""
    zones = Zones.under(scratch)
    base = spark.createDataFrame([("I", dt.datetime(2023, 1, 1), 1, "one", None, None)], COLUMNS)
    write_table(base, zones.table("customers"))
    first = [change("20230102-000000000.csv", "U", 2, "updated", 2), change("20230103-000000000.csv", "I", 2, "inserted", 3)]
    feed = spark.createDataFrame(first, "file_name string, " + COLUMNS)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(replay, "write_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            replay.replay_change_files(feed, zones, "customers")
    assert rows(read_table(spark, zones.table("customers"))) == [(1, "one")]
    expected = [(1, "one"), (2, "inserted")]
    assert rows(replay.replay_change_files(feed, zones, "customers")) == expected
    assert rows(replay.replay_change_files(feed, zones, "customers")) == expected
    more = spark.createDataFrame([*first, change("20230104-000000000.csv", "D", 1, None, 4)], feed.schema)
    assert rows(replay.replay_change_files(more, zones, "customers")) == [(2, "inserted")]


def test_nightly_merge_takes_each_file_once(spark, scratch, monkeypatch):
    zones = Zones.under(scratch)
    write_table(spark.createDataFrame([("I", dt.datetime(2023, 1, 1), 1, "one", None, None)], COLUMNS), zones.table("customers"))

    class Feed:
        files = [change("20230102-000000000.csv", "U", 2, "updated", 2), change("20230102-000000000.csv", "I", 3, "three", 2)]

        def changes(self, table):
            return spark.createDataFrame(self.files, "file_name string, " + COLUMNS)

    feed = Feed()
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "apply_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.merge_new_change_files(spark, feed, zones, "customers")
    assert rows(pipeline.merge_new_change_files(spark, feed, zones, "customers")) == [(1, "one"), (3, "three")]
    feed.files = [*feed.files, change("20230103-000000000.csv", "I", 2, "inserted", 1)]
    assert rows(pipeline.merge_new_change_files(spark, feed, zones, "customers")) == [(1, "one"), (2, "inserted"), (3, "three")]


def test_long_chains_are_one_component(spark):
    chain = spark.range(3000).selectExpr("id as a", "id + 1 as b")
    found = link_components(chain).collect()
    assert len(found) == 3001 and {r.component for r in found} == {0}


def test_registered_table_shows_columns_added_later(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,)], "id int"), path)
    write_table(spark.createDataFrame([(2, "x")], "id int, extra string"), path, mode="append")
    name, = register_tables(spark, {"t": path}, "added_", "restarts")
    assert {(r.id, r.extra) for r in spark.table(name).collect()} == {(1, None), (2, "x")}
