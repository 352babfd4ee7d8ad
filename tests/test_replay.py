"""A feed that is stopped at offsets and resumed later gives every message once."""

from __future__ import annotations

import os

import pytest

from martlake.plans import streams
from martlake.schemas import FEED_MESSAGES
from martlake.sinks import files
from martlake.sources.feeds import FileFeed
from martlake.streaming import replay
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql


@pytest.mark.parametrize("files_at_once", [1, None])
def test_runs_meet_at_the_offsets(spark, scratch, files_at_once):
    # Made-up messages: offsets have gaps and are spread over files in no order, and one topic has none after the stop.
    def dump(number: int, rows: list[tuple]) -> None:
        B.messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

    dump(0, [("a", 9, "{broken"), ("a", 1, "x"), ("b", 4, "y")])
    dump(1, [("a", 3, "x"), ("a", 20, "z"), ("c", 50, "w")])
    feed = FileFeed(f"{scratch}/feed")

    def copy(run: str, **bounds) -> tuple[dict, list]:
        reached = replay.copy_feed(
            spark, feed, f"{scratch}/{run}", f"{scratch}/{run}-checkpoint", f"{scratch}/offsets.json", max_files_per_trigger=files_at_once, **bounds)
        assert replay.stored_offsets(spark, f"{scratch}/offsets.json") == reached
        return reached, sorted((r["topic"], r["msg_offset"]) for r in files.read_folder(spark, f"{scratch}/{run}", FEED_MESSAGES).collect())

    assert replay.stored_offsets(spark, f"{scratch}/offsets.json") == {}
    reached, first = copy("first", end={"a": {0: 9}, "c": {0: 50}})
    assert (reached, first) == ({"a": {0: 4}, "b": {0: 5}}, [("a", 1), ("a", 3), ("b", 4)])
    reached, second = copy("second", start=reached)
    assert (reached, second) == ({"a": {0: 21}, "b": {0: 5}, "c": {0: 51}}, [("a", 9), ("a", 20), ("c", 50)])
    # Nothing new: the offsets stay.  After that a late file is picked up where the last run stopped.
    assert copy("third", start=reached) == (reached, [])
    dump(2, [("a", 21, "late"), ("b", 5, "late")])
    assert copy("fourth", start=reached)[1] == [("a", 21), ("b", 5)]


def test_bounds_reach_the_scan(spark, small_root):
    messages = spark.read.parquet(f"{small_root}/feed_messages.parquet")
    plan = replay.between(messages, {"t": {0: 5}}, {"t": {0: 9}})._jdf.queryExecution().toString()
    assert "LessThan(msg_offset,5)" in plan or "GreaterThanOrEqual(msg_offset,5)" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_runs_equal_their_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    assert check_against_sql(streams.resume_feed_by_offsets(spark, root), root, streams.RESUME_FEED_BY_OFFSETS_SQL) > 0
