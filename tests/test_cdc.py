"""Change merges: the rule table, ties, repeats, properties against a dictionary model."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from vendalake.operators.cdc import latest_per_key, merge_changes, replay_batches

SCHEMA = "op string, change_ts timestamp, id long, name string, email string"
T = dt.datetime


def ts(day, hour=0):
    return T(2023, 2, day, hour)


SNAPSHOT = [("I", T(2023, 1, 1), i, f"old{i}", f"{i}@example.com") for i in range(1, 6)]
# Made-up change feed covering every op against present and absent keys, an unknown op,
# and rows out of time order.
CHANGES = [
    ("U", ts(2), 1, "second1", "1@example.com"), ("U", ts(1), 1, "first1", "1@example.com"),
    ("D", ts(1), 2, None, None), ("D", ts(1), 3, None, None), ("I", ts(2), 3, "back3", "3@example.com"),
    ("X", ts(1), 5, "bad5", "5@example.com"), ("I", ts(1), 6, "new6", "6@example.com"),
    ("I", ts(1), 7, "new7", "7@example.com"), ("U", ts(2), 7, "edited7", "7@example.com"),
    ("D", ts(1), 8, None, None),
]


def frames(spark, target, changes):
    return spark.createDataFrame(target, SCHEMA), spark.createDataFrame(changes, SCHEMA)


def id_names(df):
    return sorted((r["id"], r["name"]) for r in df.collect())


def test_strict_rule_table(spark):
    t, c = frames(spark, SNAPSHOT, CHANGES)
    assert id_names(merge_changes(t, c)) == [(1, "second1"), (3, "old3"), (4, "old4"), (5, "old5"), (6, "new6")]


def test_upsert_rule(spark):
    t, c = frames(spark, SNAPSHOT, CHANGES)
    assert id_names(merge_changes(t, c, mode="upsert")) == [
        (1, "second1"), (3, "back3"), (4, "old4"), (5, "old5"), (6, "new6"), (7, "edited7")]


def test_update_copies_nulls_and_every_repeat(spark):
    target = SNAPSHOT + [SNAPSHOT[0]]
    t, c = frames(spark, target, [("U", ts(3), 1, "n", None)])
    got = [tuple(r) for r in merge_changes(t, c).where("id = 1").collect()]
    assert got == [("U", ts(3), 1, "n", None)] * 2


def test_odd_ops_change_nothing(spark):
    odd = [("u", ts(3), 1, "x", None), (" U", ts(3), 2, "x", None), (None, ts(3), 3, "x", None)]
    t, c = frames(spark, SNAPSHOT, odd)
    assert id_names(merge_changes(t, c)) == id_names(t)


def test_null_time_ranks_lowest(spark):
    c = spark.createDataFrame([("U", None, 1, "late", None), ("U", ts(1), 1, "timed", None)], SCHEMA)
    assert [r["name"] for r in latest_per_key(c).collect()] == ["timed"]


def test_tie_winner_ignores_partitioning(spark):
    rows = [("U", ts(1), 9, f"n{i}", None) for i in range(20)]
    a = latest_per_key(spark.createDataFrame(rows, SCHEMA).repartition(1)).collect()
    b = latest_per_key(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7)).collect()
    assert a == b


def model_strict(target, changes):
    """Dictionary model of one strict batch."""
    state = {}
    for row in target:
        state.setdefault(row[2], []).append(row)
    latest = {}
    for ch in changes:
        key = (ch[1] is not None, ch[1] or T.min, ch[0] or "", ch[3] or "", ch[4] or "")
        if ch[2] not in latest or key > latest[ch[2]][0]:
            latest[ch[2]] = (key, ch)
    for k, (_, ch) in latest.items():
        if ch[0] == "D" and k in state:
            del state[k]
        elif ch[0] == "U" and k in state:
            state[k] = [ch for _ in state[k]]
        elif ch[0] == "I" and k not in state:
            state[k] = [ch]
    return sorted(r for rows in state.values() for r in rows)


change_rows = st.lists(st.tuples(st.sampled_from(["I", "U", "D", "X"]), st.integers(1, 4),
                                 st.integers(1, 6), st.sampled_from(["a", "b"])), max_size=14)


@settings(max_examples=10, deadline=None)
@given(change_rows)
def test_strict_merge_matches_model(spark, raw):
    changes = [(op, ts(day), key, name, None) for op, day, key, name in raw]
    t, c = frames(spark, SNAPSHOT[:4], changes)
    got = sorted(tuple(r) for r in merge_changes(t, c).collect())
    assert got == model_strict(SNAPSHOT[:4], changes)
    again = merge_changes(spark.createDataFrame(got, SCHEMA) if got else t.where("false"), c)
    assert sorted(tuple(r) for r in again.collect()) == model_strict(got, changes)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["I", "U", "D", "X"]), st.integers(1, 5),
                          st.integers(1, 3), st.sampled_from(["a", "b", "c"])), max_size=16))
def test_replay_equals_merging_file_by_file(spark, raw):
    files = [(f"f{f}", (op, ts(day), key, name, None)) for f, op, key, day, name in raw]
    expect = list(SNAPSHOT[:3])
    for f in sorted({f for f, _ in files}):
        expect = model_strict(expect, [row for g, row in files if g == f])
    schema = "file_name string, " + SCHEMA
    c = spark.createDataFrame([(f, *row) for f, row in files], schema)
    t = spark.createDataFrame(SNAPSHOT[:3], SCHEMA)
    got = sorted(tuple(r) for r in replay_batches(t, c).collect())
    assert got == sorted(expect)


def test_next_time_per_key_across_chunks(spark):
    import random
    from vendalake.operators.cdc import next_time_per_key
    rnd = random.Random(3)
    times = {k: sorted(rnd.sample(range(0, 40000), 25)) for k in (1, 2)}
    data = [(k, T(2023, 1, 1) + dt.timedelta(seconds=s)) for k, ts_ in times.items() for s in ts_]
    df = spark.createDataFrame(data, "id long, change_ts timestamp")
    got = {(r["id"], r["change_ts"]): r["nxt"] for r in next_time_per_key(df, ("id",), "change_ts", "nxt",
                                                                          chunk_seconds=600).collect()}
    for k, ts_ in times.items():
        stamps = [T(2023, 1, 1) + dt.timedelta(seconds=s) for s in ts_]
        for a, b in zip(stamps, stamps[1:] + [None]):
            assert got[(k, a)] == b


def test_files_are_replayed_over_all_partitions(spark, scratch):
    from vendalake.plans.changes import replay_change_files
    from vendalake.plans.pipeline import Zones, full_load
    zones = Zones.under(scratch)
    full_load(spark.createDataFrame([("I", ts(1), i, "a", None) for i in range(200)], SCHEMA), zones, "customers")
    changes = [(f"2023010{d}.csv", "U", ts(d), i, f"b{d}", None) for d in (2, 3) for i in range(200)]
    out = replay_change_files(spark.createDataFrame(changes, "file_name string, " + SCHEMA), zones, "customers")
    assert out.where("name = 'b3'").count() == out.count() == 200
    stored = out.select("_metadata.file_path").distinct().count()
    assert stored == int(spark.conf.get("spark.sql.shuffle.partitions"))
