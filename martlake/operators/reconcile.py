"""Proof that a landing holds every sale exactly as often as it was sent.

Both sides are digested per hour of the order: the number of rows and a sum of
row hashes, which no order of rows changes.  Only hours whose digests differ
are compared row by row, so a complete landing is proved without a shuffle of
its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.schemas import LANDING


def row_hash() -> Column:
    """A hash of all landing columns; which of them are null counts too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in LANDING.names])
    return F.xxhash64(*LANDING.names, nulls)


def hour_digests(sales: DataFrame) -> DataFrame:
    """Rows and hash sum per order hour: small enough to be stored and compared later."""
    hour = F.date_trunc("hour", "order_date")
    return sales.groupBy(hour.alias("hour")).agg(F.count("*").alias("row_count"), F.sum(row_hash().cast("decimal(38,0)")).alias("digest"))


def reconcile(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Sales that the two sides hold in different numbers, with ``sent`` and ``landed`` as counts.

    Rows are the same when all landing columns are equal, NULL equal to NULL.
    """
    both = hour_digests(sent).unionByName(hour_digests(landed).select("hour", (-F.col("row_count")).alias("row_count"), (-F.col("digest")).alias("digest")))
    differ = both.groupBy("hour").agg(F.sum("row_count").alias("rows"), F.sum("digest").alias("digest")).filter("rows != 0 OR digest != 0").select("hour")

    def suspects(sales: DataFrame, is_sent: int) -> DataFrame:
        rows = sales.select(*LANDING.names).join(differ, F.date_trunc("hour", "order_date").eqNullSafe(F.col("hour")), "left_semi")
        return rows.withColumns({"sent": F.lit(is_sent).cast("long"), "landed": F.lit(1 - is_sent).cast("long")})

    counted = suspects(sent, 1).unionByName(suspects(landed, 0)).groupBy(*LANDING.names)
    return counted.agg(F.sum("sent").alias("sent"), F.sum("landed").alias("landed")).filter("sent != landed")
