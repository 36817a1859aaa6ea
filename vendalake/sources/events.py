"""Mobile-app event objects: validation, typed parsing and quarantine.

An uploaded object is valid when its body parses as exactly one JSON object
whose ``event`` key holds an object. Validity is decided on Spark's VARIANT
parse (strict JSON, no trailing text, no key twice in one object). Each typed
field takes its value from the same parse if its JSON type fits; a missing key, a
JSON null or a value of another JSON type is null. Unknown keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_TYPE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
])
EVENT_TYPE = T.StructType([
    T.StructField("timestamp", T.LongType()), T.StructField("page", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("estoque_id", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("estoque_id_number", T.LongType()),
])
BODY_TYPE = T.StructType([T.StructField("user", USER_TYPE), T.StructField("event", EVENT_TYPE)])

# Epoch values at or above this are milliseconds, not seconds.
MILLIS_THRESHOLD = 100_000_000_000
# First and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

# Timestamps count microseconds in 64 bits, which is enough for so many seconds.
LAST_TIMESTAMP = 9_223_372_036_853

# JSON types, as VARIANT names them, that fit a field's type. Integers fit double fields.
_FITTING = {T.StringType(): "^STRING$", T.LongType(): "^BIGINT$", T.DoubleType(): "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"}


def body_variant(body: str | Column = "body") -> Column:
    """The body as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def _is_event(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.event", "map<string,variant>").isNotNull()


def is_valid_event(body: str | Column = "body") -> Column:
    """True when the body is one JSON object whose ``event`` is an object."""
    return _is_event(body_variant(body))


def _field(parsed: Column, part: str, field: T.StructField) -> Column:
    path = f"$.{part}.{field.name}"
    fits = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")).rlike(_FITTING[field.dataType])
    return F.when(fits, F.try_variant_get(parsed, path, field.dataType.simpleString()))


def _typed_object(parsed: Column, key: str, fields: T.StructType) -> Column:
    """The object under ``key`` as a struct, or null if there is no object."""
    values = [_field(parsed, key, field).alias(field.name) for field in fields]
    is_object = F.schema_of_variant(F.try_variant_get(parsed, f"$.{key}", "variant")).startswith("OBJECT")
    return F.when(is_object, F.struct(*values))


def parse_body(body: str | Column = "body") -> Column:
    """Typed ``struct<user, event>`` of a body."""
    parsed = body_variant(body)
    return F.struct(_typed_object(parsed, "user", USER_TYPE).alias("user"),
                    _typed_object(parsed, "event", EVENT_TYPE).alias("event"))


def split_objects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed events, invalid objects); one row per distinct file_name each."""
    once = raw.dropDuplicates(["file_name"])
    flagged = once.withColumn("_valid", is_valid_event())
    valid = (flagged.where("_valid").withColumn("_p", parse_body())
             .select("file_name", "landed_at", F.col("_p.user").alias("user"),
                     F.col("_p.event").alias("event")))
    invalid = flagged.where(~F.col("_valid")).select("file_name", "landed_at", "body")
    return valid, invalid


def distinct_events(raw: DataFrame, fields: dict[str, str], key: str | None = None) -> DataFrame:
    """Valid events with identical bodies counted once, as columns: new name -> ``user.<field>`` or ``event.<field>``.

    Only the wanted fields are taken from the bodies, each of which is parsed once, before
    the shuffle. Repeats are then collapsed on the body's SHA-256 digest (equal digests
    stand for equal bodies), so the shuffle carries a 32-byte key and the values rather
    than raw text. With ``key``, the digest is returned under that name.
    """
    types = {"user": USER_TYPE, "event": EVENT_TYPE}
    parsed = raw.select(F.unhex(F.sha2("body", 256)).alias("_key"), body_variant().alias("_v")).where(_is_event(F.col("_v")))
    values = [_field(F.col("_v"), part, types[part][name]).alias(new)
              for new, (part, name) in ((new, field.split(".")) for new, field in fields.items())]
    once = parsed.select("_key", *values).groupBy("_key").agg(F.first(F.struct(*fields)).alias("_e"))
    return once.select(*([F.hex("_key").alias(key)] if key else []), "_e.*")


def event_seconds(c: str | Column = "event.timestamp") -> Column:
    """Event time from epoch seconds, as a timestamp; null where no timestamp can hold it."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.between(-LAST_TIMESTAMP, LAST_TIMESTAMP), F.timestamp_seconds(t))


def event_micros(timestamp: str | Column) -> Column:
    """Microseconds since the epoch of a time in seconds or milliseconds; null outside the years 1 to 9999."""
    t = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return (F.when(t.between(FIRST_SECOND, MILLIS_THRESHOLD - 1), t * 1_000_000)
            .when(t.between(MILLIS_THRESHOLD, LAST_SECOND * 1000 + 999), t * 1000))


def nest_flat(flat: DataFrame) -> DataFrame:
    """Inverse of flattening: user_<field> columns into ``user``, event fields into ``event``.

    ``user`` is null when every user_ column is null.
    """
    user_cols = [F.col(f"user_{f.name}").alias(f.name) for f in USER_TYPE.fields]
    any_user = F.lit(False)
    for f in USER_TYPE.fields:
        any_user = any_user | F.col(f"user_{f.name}").isNotNull()
    user = F.when(any_user, F.struct(*user_cols))
    event = F.struct(*[F.col(f.name) for f in EVENT_TYPE.fields])
    keep = [c for c in flat.columns if not c.startswith("user_") and c not in {f.name for f in EVENT_TYPE.fields}
            and c != "event_time"]
    return flat.select(*keep, user.alias("user"), event.alias("event"))


def write_json_objects(events: DataFrame, folder: str) -> None:
    """Write events as JSON lines (one object per event, null fields left out)."""
    events.select("user", "event").write.mode("errorifexists").json(folder)


def read_json_objects(spark, folder: str) -> DataFrame:
    """Read JSON event lines back with the nested event schema (no inference pass)."""
    return spark.read.schema(BODY_TYPE).json(folder)
