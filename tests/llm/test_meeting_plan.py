"""Fingerprints are filed many times over, so what meets must not be sent whole to every machine."""

from pyspark.sql import functions as F

from vendalake.llm.fingerprints import _meeting


def test_filed_fingerprints_meet_without_broadcast(spark):
    filed = spark.range(100).select(F.col("id").alias("print"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("key"))
    met = _meeting(filed, ["key"])
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.count() == 6400 and met.where("n <> 100").isEmpty()
