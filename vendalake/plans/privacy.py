"""Erasure of personal data that the raw zone still holds of deleted customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators.cdc import VALID_OPS
from vendalake.plans.pipeline import run_zones
from vendalake.sources.landing import Landing
from vendalake.sources.tables import read_table, write_table

PERSONAL_COLUMNS = ["name", "email", "sexo"]


def erase_deleted(log: DataFrame, columns: list[str]) -> DataFrame:
    """All rows of a change log; ``columns`` are null in every row of an id whose latest change is a delete.

    A delete that ties with other latest changes suffices. An id inserted again after its
    delete keeps its data. Erasing twice changes nothing.
    """
    newest = F.max(F.struct("change_ts", (F.col("op") == "D").alias("deleted")))
    gone = (log.where(F.col("op").isin(*VALID_OPS)).groupBy("id").agg(newest.alias("_newest"))
            .where("_newest.deleted").select("id", F.lit(True).alias("_gone")))
    joined = log.join(gone, "id", "left")
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in log.columns])


def run_erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer rows stored anew without personal data of deleted customers.

    Only erased rows are written. The landing files that they replace are the caller's to remove.
    """
    zones = run_zones(spark, "erase-customers")
    path = f"{zones.raw}/customer_landing"
    write_table(erase_deleted(Landing(spark, data_dir).table("customers"), PERSONAL_COLUMNS), path)
    return read_table(spark, path)


ERASE_DELETED_CUSTOMERS_SQL = """
WITH v AS (SELECT id, op, COALESCE(change_ts, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS moment FROM customer_landing
           WHERE op IN ('I', 'U', 'D')),
gone AS (SELECT DISTINCT v.id FROM v JOIN (SELECT id, MAX(moment) AS moment FROM v GROUP BY id) AS m ON m.id = v.id AND m.moment = v.moment
         WHERE v.op = 'D')
SELECT file_name, op, change_ts, id, CASE WHEN id NOT IN (FROM gone) THEN name END AS name,
       CASE WHEN id NOT IN (FROM gone) THEN email END AS email, CASE WHEN id NOT IN (FROM gone) THEN sexo END AS sexo
FROM customer_landing
"""
