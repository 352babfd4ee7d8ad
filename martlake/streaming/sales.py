"""Structured Streaming jobs over the sales feeds.

Each job reads the feed from its earliest offset, applies the same
per-row normalisation as the batch jobs (no shuffle, no state), and writes
with a checkpoint so that a restart resumes where it stopped:

* sinks that own their folder use Spark's file sink, which commits files
  through its own log and is exactly-once;
* sinks that append to a folder shared with batch writers (the landing
  table) or feed several outputs from one read use ``foreachBatch`` with
  :func:`martlake.sinks.files.append_batch_once`, idempotent per stream and batch id.

``available_now=True`` processes everything available and stops; otherwise
the query runs on a fixed trigger (60 seconds by default) until stopped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from martlake.operators import facts, feeds
from martlake.schemas import LANDING
from martlake.sinks import files, fs
from martlake.sources.feeds import FileFeed, KafkaFeed, read_feed_stream

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: quoted fields may span lines, and only an unquoted empty
# field is NULL (a quoted empty field is empty text).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


@dataclass(frozen=True)
class Trigger:
    available_now: bool = True
    interval: str = "60 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _run(query, trigger: Trigger):
    if trigger.available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def typed_sales_stream(spark: SparkSession, feed: KafkaFeed | FileFeed) -> DataFrame:
    """The five sales topics as a stream of typed landing rows; malformed messages are skipped."""
    messages = read_feed_stream(spark, feed).filter(F.col("topic").isin(*feeds.SALES_TOPICS))
    return feeds.typed_sales(messages)


def ingest_sales_stream(
    spark: SparkSession, feed, landing: str, checkpoint: str, trigger: Trigger = Trigger()
):
    """Normalise, merge and type the five feeds and append them to the landing folder.

    Each micro-batch is committed as one folder of the landing table, so
    batch readers of the landing see earlier files and streamed rows alike,
    and a batch replayed after a restart is not written twice.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        files.append_batch_once(batch.sparkSession, batch, landing, batch_id, files.stream_id(spark, checkpoint))

    writer = typed_sales_stream(spark, feed).writeStream.foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    )
    return _run(trigger.apply(writer).start(), trigger)


def export_sales_csv_stream(spark: SparkSession, feed, target: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Typed sales as headerless CSV files, quoted where needed, NULL as an empty field."""
    writer = typed_sales_stream(spark, feed).writeStream.format("csv").options(**CSV_OPTIONS)
    writer = writer.option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(trigger.apply(writer).start(), trigger)


def read_sales_csv(spark: SparkSession, target: str) -> DataFrame:
    """Read the CSV export back with the landing schema; quoted fields may span lines."""
    return spark.read.schema(LANDING).options(**CSV_READ_OPTIONS).csv(target)


def fan_out_sales_stream(
    spark: SparkSession, feed, parquet_target: str, csv_target: str, checkpoint: str,
    trigger: Trigger = Trigger(),
):
    """One read of each micro-batch feeds the Parquet landing and the CSV export, each once."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        stream = files.stream_id(spark, checkpoint)
        batch.persist()
        try:
            files.append_batch_once(batch.sparkSession, batch, parquet_target, batch_id, f"parquet-{stream}")
            files.append_batch_once(
                batch.sparkSession, batch, csv_target, batch_id, f"csv-{stream}", fmt="csv", **CSV_OPTIONS
            )
        finally:
            batch.unpersist()

    writer = typed_sales_stream(spark, feed).writeStream.foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    )
    return _run(trigger.apply(writer).start(), trigger)


def read_fan_out(spark: SparkSession, parquet_target: str, csv_target: str) -> DataFrame:
    parquet = files.read_folder(spark, parquet_target, LANDING).select(F.lit("parquet").alias("sink"), "*")
    csv = files.read_folder(spark, csv_target, LANDING, fmt="csv", **CSV_READ_OPTIONS).select(
        F.lit("csv").alias("sink"), "*"
    )
    return parquet.unionByName(csv)


PARTITIONS = ["year", "month", "date", "hour"]


def land_partitioned_sales_stream(
    spark: SparkSession, feed, target: str, checkpoint: str, trigger: Trigger = Trigger(),
    delay_hours: int = 1, source: str = "retail_sales", files_per_hour: int = 2,
):
    """Tagged sales into Parquet partitioned by year, month, day and hour of the order time.

    Each micro-batch gathers an hour's rows in at most ``files_per_hour``
    tasks, and so in as many files; raise it where one hour is too much for
    two tasks.

    The stream's progress is the latest order time it has seen (reported by
    the event-time statistics of each micro-batch).  The query is stateless,
    so its watermark drops nothing and late rows still land in their
    partition.  An hour partition gets a ``_SUCCESS`` marker once the
    progress passes the hour's end plus ``delay_hours``; markers are written
    after every micro-batch by a query listener, and once more at the end of
    a bounded run.
    """
    tagged = feeds.tag_and_bucket(typed_sales_stream(spark, feed), source).withWatermark(
        "order_date", f"{delay_hours} hours"
    )
    part = F.pmod(F.xxhash64("id", "order_date", "product_id"), F.lit(files_per_hour))
    writer = (
        tagged.repartition(*PARTITIONS, part).writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    marker = PartitionMarker(spark, target, delay_hours)
    spark.streams.addListener(marker)
    query = trigger.apply(writer).start()
    marker.query_id = str(query.id)
    if trigger.available_now:
        try:
            query.awaitTermination()
            if query.exception():
                raise query.exception()
            marker.mark(max_event_time(query.recentProgress), everything=True)
        finally:
            spark.streams.removeListener(marker)
    return query


def max_event_time(progresses) -> dt.datetime | None:
    """Latest event time reported by a query's micro-batches."""
    latest = None
    for p in progresses or []:
        event_time = p.eventTime if hasattr(p, "eventTime") else p.get("eventTime", {})
        value = (event_time or {}).get("max")
        if value:
            t = dt.datetime.fromisoformat(value.replace("Z", "+00:00")).replace(tzinfo=None)
            latest = t if latest is None or t > latest else latest
    return latest


class PartitionMarker(StreamingQueryListener):
    """Marks closed hour partitions of one query's output after each micro-batch."""

    def __init__(self, spark: SparkSession, target: str, delay_hours: int):
        self.spark, self.target, self.delay = spark, target, dt.timedelta(hours=delay_hours)
        self.query_id: str | None = None
        self.progress: dt.datetime | None = None

    def mark(self, latest: dt.datetime | None, everything: bool = False) -> list[str]:
        """Mark the hours that closed since the last call; all closed hours at first, or if asked for."""
        since = None if everything or self.progress is None else self.progress - self.delay
        if latest is not None and (self.progress is None or latest > self.progress):
            self.progress = latest
        if self.progress is None:
            return []
        return mark_closed_partitions(self.spark, self.target, self.progress - self.delay, since)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        # Other queries report here too, also before this one's id is known.
        if self.query_id is not None and str(event.progress.id) == self.query_id:
            self.mark(max_event_time([event.progress]))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def hour_folder(target: str, hour: dt.datetime) -> str:
    return f"{target.rstrip('/')}/year={hour:%Y}/month={hour:%m}/date={hour:%d}/hour={hour:%H}"


def mark_closed_partitions(
    spark: SparkSession, target: str, closed_before: dt.datetime, since: dt.datetime | None = None
) -> list[str]:
    """Write ``_SUCCESS`` into every hour partition that ended at or before ``closed_before``.

    With ``since``, only the hours that ended after it are looked at, by name;
    without, all partitions are listed.
    """
    if since is None:
        hours = []
        for folder in fs.list_dirs(spark, f"{target.rstrip('/')}/year=*/month=*/date=*/hour=*"):
            values = [part.split("=", 1)[1] for part in folder.rstrip("/").split("/")[-4:]]
            # The partition of rows without an order time never closes.
            if all(v.isdigit() for v in values):
                hours.append(dt.datetime(*map(int, values)))
    else:
        first = since.replace(minute=0, second=0, microsecond=0)
        hours = [first + dt.timedelta(hours=i) for i in range(int((closed_before - first) / dt.timedelta(hours=1)))]
    marked = []
    for hour in hours:
        folder = hour_folder(target, hour)
        if hour + dt.timedelta(hours=1) <= closed_before and fs.exists(spark, folder) and not fs.exists(spark, f"{folder}/_SUCCESS"):
            fs.write_text(spark, f"{folder}/_SUCCESS", "")
            marked.append(folder)
    return marked


def read_partitioned_sales(spark: SparkSession, target: str) -> DataFrame:
    schema = feeds_tagged_schema()
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])


def feeds_tagged_schema() -> T.StructType:
    return T.StructType(
        LANDING.fields + [T.StructField(n, T.StringType(), True) for n in ["source", *PARTITIONS]]
    )


def streaming_fact_sales(
    spark: SparkSession, feed, product: DataFrame, promotions: DataFrame, target: str, checkpoint: str,
    trigger: Trigger = Trigger(),
):
    """Completed-sale fact rows built continuously: stream-static joins with product and promotions."""
    fact = facts.fact_sales(typed_sales_stream(spark, feed), product, promotions)
    writer = (
        fact.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(trigger.apply(writer).start(), trigger)


def land_keyed_sales_stream(
    spark: SparkSession, records_folder: str, landing: str, checkpoint: str,
    trigger: Trigger = Trigger(), preview_rows: int = 20,
):
    """Land the merged keyed sales log as typed Parquet, printing a preview of arriving rows.

    The log is read from its earliest record; keys are not collapsed, so
    replays and updates stay separate rows.
    """
    from martlake.sinks.feeds import RECORD, decode_keyed_sales

    records = spark.readStream.schema(RECORD).json(records_folder)
    typed = feeds.type_sales(decode_keyed_sales(records).drop("key_id"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if files.append_batch_once(batch.sparkSession, batch, landing, batch_id, files.stream_id(spark, checkpoint)):
                batch.show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    writer = typed.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _run(trigger.apply(writer).start(), trigger)
