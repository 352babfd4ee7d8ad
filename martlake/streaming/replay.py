"""Reading a feed from and up to chosen offsets, so that it can be stopped, resumed or replayed.

Offsets are kept as ``{topic: {partition: offset}}``: the next offset to read
of each partition.  There is one number per partition of the broker, so they
are held by the job itself and stored as one small JSON file.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import FEED_MESSAGES
from martlake.sinks import files, fs
from martlake.sources.feeds import read_feed_stream
from martlake.streaming.sales import Trigger, _run

Offsets = dict[str, dict[int, int]]


def _by_partition(messages: DataFrame, offset: Column) -> Offsets:
    found: Offsets = {}
    for topic, partition, value in messages.groupBy("topic", "msg_partition").agg(offset).collect():
        found.setdefault(topic, {})[partition] = value
    return found


def offsets_at(messages: DataFrame, moment: dt.datetime) -> Offsets:
    """The first offset of each partition whose message arrived at ``moment`` or later; partitions without one are left out."""
    return _by_partition(messages.filter(F.col("msg_time") >= F.lit(moment)), F.min("msg_offset"))


def _any_of(conditions: list[Column]) -> Column:
    """``OR`` over a list as a shallow tree, since there may be thousands of partitions."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _outside(offsets: Offsets, wrong: str) -> Column:
    """Whether a message lies on the wrong side (``<`` or ``>=``) of its partition's offset."""
    side = (lambda at: F.col("msg_offset") < at) if wrong == "<" else (lambda at: F.col("msg_offset") >= at)
    return _any_of([
        (F.col("topic") == topic) & (F.col("msg_partition") == partition) & side(at)
        for topic, partitions in offsets.items() for partition, at in partitions.items()
    ] or [F.lit(False)])


def between(messages: DataFrame, start: Offsets, end: Offsets) -> DataFrame:
    """Messages from ``start`` up to, not including, ``end``; a partition missing there has no such bound.

    The bounds are plain comparisons, which reach the file scan: parts of a
    dump that lie outside are skipped by their statistics.
    """
    return messages.filter(~_outside(start, "<") & ~_outside(end, ">="))


def copy_feed(
    spark: SparkSession, feed, target: str, checkpoint: str, stored: str, start: Offsets | None = None, end: Offsets | None = None,
    max_files_per_trigger: int | None = None,
) -> Offsets:
    """Stream the messages between two sets of offsets into ``target``, and store the offsets reached in the file ``stored``.

    Messages pass unchanged, malformed ones too.  A run that breaks off goes on
    with the same checkpoint.  The offsets are stored only when the run is
    complete, because the files of a dump need not be in the order of their
    offsets; a partition without new messages keeps its start.
    """
    start, once = start or {}, Trigger(available_now=True)
    fs.mkdirs(spark, target)
    messages = between(read_feed_stream(spark, feed, max_files_per_trigger), start, end or {})

    def commit(batch: DataFrame, batch_id: int) -> None:
        files.append_batch_once(batch.sparkSession, batch, target, batch_id, files.stream_id(batch.sparkSession, checkpoint))

    _run(once.apply(messages.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)).start(), once)
    read = _by_partition(files.read_folder(spark, target, FEED_MESSAGES), F.max("msg_offset") + 1)
    reached = {topic: start.get(topic, {}) | read.get(topic, {}) for topic in start | read}
    fs.replace_file(spark, stored, json.dumps(reached))
    return reached


def stored_offsets(spark: SparkSession, stored: str) -> Offsets:
    """The offsets that a run has stored; none if no run has ended yet."""
    text = fs.read_text(spark, stored)
    return {topic: {int(p): at for p, at in partitions.items()} for topic, partitions in json.loads(text or "{}").items()}
