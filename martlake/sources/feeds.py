"""Broker feeds as DataFrames of messages.

A feed is read either from Kafka or from files holding a dump of the broker
(one row per message, Parquet).  Both give the same columns:
``topic, msg_partition, msg_offset, msg_key, msg_value, msg_time``.

A bounded read stops at the current end of the topics; a streaming read
starts from the earliest offset (or the first file) and keeps going.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import FEED_MESSAGES
from martlake.session import pin_utc
from martlake.sinks import fs


@dataclass(frozen=True)
class KafkaFeed:
    """Topics on a Kafka cluster (needs the Spark Kafka connector on the classpath)."""

    bootstrap_servers: str
    topics: tuple[str, ...]
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileFeed:
    """A broker dump in a folder; ``glob`` selects its files (e.g. one file name)."""

    folder: str
    glob: str = "*.parquet"
    format: str = "parquet"

    @classmethod
    def from_path(cls, path: str) -> FileFeed:
        path = path.rstrip("/")
        if path.endswith(".parquet") and os.path.isfile(path):
            folder, name = path.rsplit("/", 1)
            return cls(folder, name)
        return cls(path)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def _kafka_reader(reader, feed: KafkaFeed):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", feed.bootstrap_servers)
        .option("subscribe", ",".join(feed.topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in feed.options.items():
        reader = reader.option(k, v)
    return reader


def _files_of(spark: SparkSession, feed: FileFeed) -> tuple[str, str]:
    """Folder and file pattern of a feed; a name that turns out to be a folder stands for the files in it."""
    inner = f"{feed.folder.rstrip('/')}/{feed.glob}"
    if "*" not in feed.glob and fs.is_dir(spark, inner):
        return inner, "*.parquet"
    return feed.folder, feed.glob


def read_feed_snapshot(spark: SparkSession, feed: KafkaFeed | FileFeed) -> DataFrame:
    """Bounded read: every message from the earliest offset to the current end."""
    pin_utc(spark)
    if isinstance(feed, KafkaFeed):
        return _from_kafka(_kafka_reader(spark.read, feed).option("endingOffsets", "latest").load())
    folder, pattern = _files_of(spark, feed)
    return spark.read.format(feed.format).schema(FEED_MESSAGES).option("pathGlobFilter", pattern).load(folder)


def read_feed_stream(spark: SparkSession, feed: KafkaFeed | FileFeed, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read from the earliest offset; new files or records arrive as micro-batches."""
    pin_utc(spark)
    if isinstance(feed, KafkaFeed):
        return _from_kafka(_kafka_reader(spark.readStream, feed).load())
    folder, pattern = _files_of(spark, feed)
    reader = spark.readStream.format(feed.format).schema(FEED_MESSAGES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def feed_of_root(root: str) -> FileFeed:
    """The broker dump kept beside the landed tables, one file or a folder of them."""
    return FileFeed(root.rstrip("/"), "feed_messages.parquet")
