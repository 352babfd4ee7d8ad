"""Streaming jobs over a landing zone: each takes (spark, root), runs its stream over
every message available in the broker dump, and returns what the stream wrote.

The streams write below a fresh folder in the cluster's shared checkpoint
folder, with their checkpoints beside the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import feeds
from martlake.schemas import FACT_SALES, FEED_MESSAGES, LANDING
from martlake.session import new_work_dir
from martlake.sinks import feeds as feed_sinks
from martlake.sinks import files
from martlake.sources.feeds import feed_of_root, read_feed_snapshot
from martlake.sources.tables import read_table
from martlake.streaming import board, replay
from martlake.streaming import sales as S

ONCE = S.Trigger(available_now=True)
STOP_AT = dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)


def ingest_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the five sales topics into an (empty) landing folder and return its content."""
    work = new_work_dir(spark, "ingest")
    S.ingest_sales_stream(spark, feed_of_root(root), f"{work}/landing", f"{work}/checkpoint", ONCE)
    return files.read_folder(spark, f"{work}/landing", LANDING)


def land_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged keyed log, then land it as a stream of typed rows."""
    work = new_work_dir(spark, "land-sales")
    msgs = read_feed_snapshot(spark, feed_of_root(root))
    feed_sinks.write_records(feed_sinks.keyed_records(feeds.merge_sales_feeds(msgs)), f"{work}/log", "errorifexists")
    S.land_keyed_sales_stream(spark, f"{work}/log", f"{work}/landing", f"{work}/checkpoint", ONCE)
    return files.read_folder(spark, f"{work}/landing", LANDING)


def export_sales_csv_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "csv-export")
    S.export_sales_csv_stream(spark, feed_of_root(root), f"{work}/csv", f"{work}/checkpoint", ONCE)
    return S.read_sales_csv(spark, f"{work}/csv")


def fan_out_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "fan-out")
    S.fan_out_sales_stream(
        spark, feed_of_root(root), f"{work}/parquet", f"{work}/csv", f"{work}/checkpoint", ONCE
    )
    return S.read_fan_out(spark, f"{work}/parquet", f"{work}/csv")


def land_partitioned_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "partitioned")
    S.land_partitioned_sales_stream(spark, feed_of_root(root), f"{work}/sales", f"{work}/checkpoint", ONCE)
    return S.read_partitioned_sales(spark, f"{work}/sales")


def streaming_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-fact")
    S.streaming_fact_sales(
        spark, feed_of_root(root), read_table(spark, root, "product"), read_table(spark, root, "promotions"),
        f"{work}/fact", f"{work}/checkpoint", ONCE,
    )
    return spark.read.schema(FACT_SALES).parquet(f"{work}/fact")


def live_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """The board of completed sales per branch and hour, once every message has arrived."""
    work = new_work_dir(spark, "live-board")
    board.live_branch_sales_stream(
        spark, feed_of_root(root), read_table(spark, root, "product"), f"{work}/board", f"{work}/checkpoint", ONCE
    )
    return board.read_board(spark, f"{work}/board")


def resume_feed_by_offsets(spark: SparkSession, root: str, moment: dt.datetime = STOP_AT) -> DataFrame:
    """Copy the feed up to the offsets of ``moment``, then go on from where that run stopped; ``run`` tells which one read a message."""
    work, feed = new_work_dir(spark, "resume-feed"), feed_of_root(root)
    stored, stop = f"{work}/offsets.json", replay.offsets_at(read_feed_snapshot(spark, feed), moment)
    replay.copy_feed(spark, feed, f"{work}/run-1", f"{work}/checkpoint-1", stored, end=stop)
    replay.copy_feed(spark, feed, f"{work}/run-2", f"{work}/checkpoint-2", stored, start=replay.stored_offsets(spark, stored))
    first, second = (files.read_folder(spark, f"{work}/run-{n}", FEED_MESSAGES).withColumn("run", F.lit(n)) for n in (1, 2))
    return first.unionByName(second)


# Reference SQL (DuckDB dialect): what each stream has written once every
# available message is processed.
def _fact_over_typed_feed() -> str:
    from martlake.operators.facts import FACT_CTE

    cte = FACT_CTE.replace("FROM landed_sales s", f"FROM ({feeds.TYPE_SALES_SQL}) s")
    return f"WITH {cte}\nSELECT * EXCLUDE (profit) FROM fact"


INGEST_SALES_STREAM_SQL = feeds.TYPE_SALES_SQL
LAND_SALES_STREAM_SQL = feeds.TYPE_SALES_SQL
EXPORT_SALES_CSV_STREAM_SQL = feeds.TYPE_SALES_SQL
FAN_OUT_SALES_STREAM_SQL = (
    f"SELECT 'parquet' AS sink, * FROM ({feeds.TYPE_SALES_SQL})\nUNION ALL\n"
    f"SELECT 'csv' AS sink, * FROM ({feeds.TYPE_SALES_SQL})"
)
LAND_PARTITIONED_SALES_STREAM_SQL = feeds.TAG_AND_BUCKET_SALES_SQL
STREAMING_FACT_SALES_SQL = _fact_over_typed_feed()
LIVE_BRANCH_SALES_SQL = f"""
SELECT s.branch_id, date_trunc('hour', s.order_date) AS order_hour, count(*) AS sales,
       CAST(sum(s.quantity) AS BIGINT) AS unit_sold, CAST(sum(CAST(s.quantity AS BIGINT) * p.price) AS BIGINT) AS gmv
FROM ({feeds.LATEST_SALES_BY_ID_SQL}) s LEFT JOIN product p ON s.product_id = p.id
WHERE s.order_status = 2 AND s.payment_status = 2 AND (s.shipping_status = 2 OR s.shipping_status IS NULL)
GROUP BY 1, 2"""
RESUME_FEED_BY_OFFSETS_SQL = """
WITH stop AS (
  SELECT topic, msg_partition, min(msg_offset) AS at FROM feed_messages
  WHERE msg_time >= TIMESTAMPTZ '2025-12-20 00:00:00+00' GROUP BY ALL)
SELECT m.topic, m.msg_partition, m.msg_offset, m.msg_key, m.msg_value, m.msg_time, CASE WHEN m.msg_offset >= stop.at THEN 2 ELSE 1 END AS run
FROM feed_messages m LEFT JOIN stop USING (topic, msg_partition)"""
