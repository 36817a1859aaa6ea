"""Event parsing on the sf0.01 objects, checked against Python's own JSON parser."""

import datetime as dt
import json
import os

import pytest

from vendalake.plans.app_events import object_names, to_json_lines
from vendalake.sources.events import EVENT_TYPE, USER_TYPE, split_objects
from vendalake.sources.landing import Landing

_INT = (int,)


def typed(value, kind):
    """What a typed field holds for a JSON value: null for missing or another JSON type."""
    if kind == "bigint":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def expected(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("event"), dict):
        return None
    kinds = {"long": "bigint", "double": "double", "string": "varchar"}
    user = obj.get("user")
    u = None if not isinstance(user, dict) else tuple(
        typed(user.get(f.name), kinds[f.dataType.typeName()]) for f in USER_TYPE.fields)
    e = tuple(typed(obj["event"].get(f.name), kinds[f.dataType.typeName()]) for f in EVENT_TYPE.fields)
    return u, e


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return Landing(spark, os.path.join(data_root, "sf0.01")).events()


def test_split_and_types_match_python(spark, raw):
    bodies = {r["file_name"]: r["body"] for r in raw.select("file_name", "body").collect()}
    want = {f: expected(b) for f, b in bodies.items()}
    valid, invalid = split_objects(raw)
    got = {r["file_name"]: (None if r["user"] is None else tuple(r["user"]), tuple(r["event"]))
           for r in valid.collect()}
    assert set(got) == {f for f, w in want.items() if w is not None}
    assert {r["file_name"] for r in invalid.collect()} == {f for f, w in want.items() if w is None}
    assert got == {f: w for f, w in want.items() if w is not None}


def test_json_lines_parse_back(spark, raw):
    valid, _ = split_objects(raw)
    bodies = {r["file_name"]: expected(r["body"]) for r in raw.select("file_name", "body").collect()}
    for r in to_json_lines(valid).collect():
        assert "\n" not in r["json"]
        back = json.loads(r["json"])
        u, e = bodies[r["file_name"]]
        assert ("user" in back) == (u is not None)
        assert [back["event"].get(f.name) for f in EVENT_TYPE.fields] == list(e)


def test_object_names_match_python(spark, raw):
    valid, _ = split_objects(raw)
    first, last = -62_135_596_800_000, 253_402_300_799_999  # the years 1 to 9999 in milliseconds

    def millis(t):
        ms = t if t is None or t >= 100_000_000_000 else t * 1000
        return ms if ms is not None and first <= ms <= last else None

    rows = [(r["file_name"], millis(r["event"]["timestamp"])) for r in valid.select("file_name", "event").collect()]
    rows.sort(key=lambda x: (x[1] is None, x[1] or 0, x[0]))
    want = {}
    for i, (f, ms) in enumerate(rows, start=1):
        stamp = "unknown" if ms is None else f"{dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms):%d_%m_%Y_%H_%M_%S}"
        want[f] = f"evento{i}_{stamp}.json"
    got = {r["source_file"]: r["event_name"] for r in object_names(valid).collect()}
    assert got == want


def test_feed_quality_matches_python(spark, raw):
    from vendalake.plans.app_events import feed_quality
    objects = {}
    for r in raw.select("file_name", "landed_at", "body").collect():
        objects[r["file_name"]] = (r["landed_at"], r["body"])
    by_body = {}
    for f, (_, b) in objects.items():
        by_body.setdefault(b, set()).add(f)
    want = dict.fromkeys(["invalid", "null_user", "missing_price", "quantity_not_number", "ms_timestamp",
                          "zero_coordinates", "late_arrival", "duplicate_body"], 0)
    for f, (landed, body) in objects.items():
        if expected(body) is None:
            want["invalid"] += 1
            continue
        obj = json.loads(body)
        ev, user = obj["event"], obj.get("user")
        want["null_user"] += user is None
        want["missing_price"] += ev.get("price") is None
        q = ev.get("quantity")
        want["quantity_not_number"] += q is not None and not (isinstance(q, (int, float)) and not isinstance(q, bool))
        ts = typed(ev.get("timestamp"), "bigint")
        want["ms_timestamp"] += ts is not None and ts >= 100_000_000_000
        if isinstance(user, dict):
            lat, lon = typed(user.get("latitude"), "double"), typed(user.get("longitude"), "double")
            want["zero_coordinates"] += lat == 0 and lon == 0
        if ts is not None and ts < 100_000_000_000:
            landed_s = landed.replace(tzinfo=dt.timezone.utc).timestamp() if landed.tzinfo is None else landed.timestamp()
            want["late_arrival"] += landed_s - ts > 3600
        want["duplicate_body"] += len(by_body[body]) > 1
    got = {r["issue"]: r["n_objects"] for r in feed_quality(raw).collect()}
    assert got == want
