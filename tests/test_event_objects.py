"""Events written as objects of their own are opened by name, never listed as a whole."""

from pyspark.sql import functions as F

from vendalake.plans.app_events import write_event_objects
from vendalake.sources.events import parse_body


def test_objects_are_read_back_without_a_listing(spark, scratch):
    # Made-up events.
    body = '{"user": {"id": %d, "name": "Jo\\u00e3o\\n"}, "event": {"timestamp": 1672531200, "price": 1.5}}'
    bodies = spark.createDataFrame([(f"f{i}", body % i) for i in range(30)], "file_name string, body string")
    events = bodies.select("file_name", parse_body().alias("p")).select("file_name", "p.*")
    back = write_event_objects(events, scratch)
    assert back.inputFiles() == []
    assert back.select("user", "event").exceptAll(events.select("user", "event")).isEmpty()
    assert back.select(F.count_distinct("object_name")).first()[0] == back.count() == 30
