"""Mobile-event parsing, serialisation and naming on made-up objects with odd bodies."""

import json

from pyspark.sql import functions as F

from vendalake.plans.app_events import abandoned_carts, feed_quality, funnel, object_names, to_json_lines
from vendalake.sources.events import split_objects

GOOD = {"user": {"id": 7, "name": "Zé", "sex": "Male", "address": "Rua A, 1\nBloco B", "ip": "10.0.0.1",
                 "state": "SP", "latitude": -23.5, "longitude": -46.6},
        "event": {"timestamp": 1672537208, "page": "cart", "action": "add_to_cart", "product_id": 3,
                  "quantity": 2, "estoque_id": 9, "price": 19.9, "estoque_id_number": 11}}


def body(**over):
    b = json.loads(json.dumps(GOOD))
    for path, value in over.items():
        part, key = path.split("__")
        if value is ...:
            b[part].pop(key)
        else:
            b[part][key] = value
    return json.dumps(b, ensure_ascii=False)


def objects(spark):
    # Made-up uploads: valid, a repeat of one object, a truncated body, a string quantity,
    # an extra key, a null user, an integer price and a body whose event is not an object.
    rows = [("a.json", body()), ("a.json", body()), ("b.json", body()[:40]),
            ("c.json", body(event__quantity="5")), ("d.json", body(event__app_version="2.1")),
            ("e.json", json.dumps({"user": None, "event": GOOD["event"]})),
            ("f.json", body(event__price=20)), ("g.json", json.dumps({"user": GOOD["user"], "event": "x"})),
            ("h.json", body(event__price=...)), ("i.json", body(event__timestamp=1672537208000))]
    return spark.createDataFrame(rows, "file_name string, body string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2023-01-01 02:00:00")))


def test_valid_invalid_split(spark):
    valid, invalid = split_objects(objects(spark))
    assert sorted(r["file_name"] for r in invalid.collect()) == ["b.json", "g.json"]
    v = {r["file_name"]: r for r in valid.collect()}
    assert len(v) == 7
    assert v["c.json"]["event"]["quantity"] is None and v["c.json"]["event"]["price"] == 19.9
    assert v["e.json"]["user"] is None
    assert v["f.json"]["event"]["price"] == 20.0
    assert v["a.json"]["user"]["address"] == "Rua A, 1\nBloco B" and v["a.json"]["user"]["name"] == "Zé"
    assert v["i.json"]["event"]["timestamp"] == 1672537208000


def test_json_lines_round_trip(spark):
    valid, _ = split_objects(objects(spark))
    out = {r["file_name"]: r["json"] for r in to_json_lines(valid).collect()}
    assert "\n" not in out["a.json"]
    assert json.loads(out["a.json"]) == GOOD
    assert "user" not in json.loads(out["e.json"])
    assert "quantity" not in json.loads(out["c.json"])["event"]


def test_object_names(spark):
    valid, _ = split_objects(objects(spark))
    names = {r["source_file"]: r["event_name"] for r in object_names(valid).collect()}
    assert names["a.json"] == "evento1_01_01_2023_01_40_08.json"
    assert sorted(int(n.split("_")[0][6:]) for n in names.values()) == list(range(1, 8))


def test_feed_quality_counts(spark):
    got = {r["issue"]: r["n_objects"] for r in feed_quality(objects(spark)).collect()}
    assert got["invalid"] == 2 and got["null_user"] == 1 and got["quantity_not_number"] == 1
    assert got["missing_price"] == 1 and got["ms_timestamp"] == 1 and got["duplicate_body"] == 0
    assert got["zero_coordinates"] == 0


def test_wrong_json_types_are_null(spark):
    """Made-up bodies that hold a number, an object, a boolean or "NaN" where another type belongs."""
    odd = [("a", body(user__name=123, user__state={"x": 1}, event__page=True, event__price="NaN")),
           ("b", body(user__id="7", event__quantity=2.5, event__price=False, event__timestamp="1672537208")),
           ("c", json.dumps({"user": "x", "event": {}}))]
    raw = spark.createDataFrame(odd, "file_name string, body string").withColumn("landed_at", F.current_timestamp())
    got = {r.file_name: r for r in split_objects(raw)[0].collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.user["name"], a.user.state, a.event.page, a.event.price) == (None, None, None, None)
    assert (b.user.id, b.event.quantity, b.event.price, b.event.timestamp) == (None, None, None, None)
    assert a.user.id == 7 and a.event.quantity == 2 and b.user["name"] == "Zé"
    assert c.user is None and set(c.event) == {None}


def test_names_rank_by_time_in_seconds_or_milliseconds(spark):
    times = [("a", 1672537209), ("b", 1672537208999), ("c", None), ("d", 9_000_000_000_000_000), ("e", 1672537208)]
    events = spark.createDataFrame([(n, (t,)) for n, t in times], "file_name string, event struct<timestamp: bigint>")
    names = {r.source_file: r.event_name for r in object_names(events).collect()}
    assert names == {"e": "evento1_01_01_2023_01_40_08.json", "b": "evento2_01_01_2023_01_40_08.json",
                     "a": "evento3_01_01_2023_01_40_09.json", "c": "evento4_unknown.json", "d": "evento5_unknown.json"}


def test_funnel_steps_follow_each_other(spark):
    """Made-up visits: complete, checkout before the cart addition, and a purchase before the checkout."""
    steps = [(1, "add_to_cart", 1), (1, "checkout", 1), (1, "purchase", 2),
             (2, "checkout", 1), (2, "add_to_cart", 2), (2, "purchase", 3),
             (3, "add_to_cart", 1), (3, "purchase", 2), (3, "checkout", 3), (4, "view_page", 1),
             (5, "purchase", 1), (5, "add_to_cart", 2)]
    tagged = spark.createDataFrame([(u, a, t, 1, 2, 1.5) for u, a, t in steps],
                                   "user_id long, action string, t long, session_start long, quantity long, price double")
    assert [r.n_sessions for r in funnel(tagged).orderBy("step").collect()] == [5, 4, 2, 1]
    left = abandoned_carts(tagged).collect()
    assert [(r.user_id, r.n_cart_adds, r.cart_value) for r in left] == [(5, 1, 3.0)]
    for frame in (funnel(tagged), abandoned_carts(tagged)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("LogicalRDD") + plan.count("LocalRelation") <= 1
