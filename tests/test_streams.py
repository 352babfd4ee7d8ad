"""Streaming jobs equal their batch counterparts and restart without loss or repeats."""

from __future__ import annotations

import datetime as dt
import json
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from martlake.operators import facts, feeds
from martlake.schemas import LANDING
from martlake.sinks import feeds as feed_sinks
from martlake.sinks import files
from martlake.sources.feeds import FileFeed, feed_of_root, read_feed_snapshot
from martlake.sources.tables import read_table
from martlake.streaming import sales as S
from tests import builders as B

ONCE = S.Trigger(available_now=True)


def bag(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_feed(spark, root, folder):
    """The broker dump split into two files by offset parity (the second arrives later)."""
    msgs = read_feed_snapshot(spark, feed_of_root(root))
    msgs.filter(F.col("msg_offset") % 2 == 0).coalesce(1).write.parquet(f"{folder}/_first")
    msgs.filter(F.col("msg_offset") % 2 == 1).coalesce(1).write.parquet(f"{folder}/_second")
    os.makedirs(f"{folder}/feed")
    for name in ("_first", "_second"):
        (part,) = [f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")]
        yield f"{folder}/{name}/{part}", f"{folder}/feed/{name[1:]}.parquet"


def test_ingest_equals_batch_and_restart_adds_only_new_input(spark, small_root, scratch):
    (first_src, first), (second_src, second) = list(_split_feed(spark, small_root, scratch))
    feed = FileFeed(f"{scratch}/feed")
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    os.rename(first_src, first)
    S.ingest_sales_stream(spark, feed, landing, ckpt, ONCE)
    S.ingest_sales_stream(spark, feed, landing, ckpt, ONCE)
    after_first = files.read_folder(spark, landing, LANDING).count()
    os.rename(second_src, second)
    S.ingest_sales_stream(spark, feed, landing, ckpt, ONCE)
    expected = feeds.typed_sales(read_feed_snapshot(spark, feed_of_root(small_root)))
    got = files.read_folder(spark, landing, LANDING)
    assert 0 < after_first < got.count()
    assert bag(got) == bag(expected)


def test_fan_out_writes_each_row_once_per_sink(spark, small_root, scratch):
    feed = feed_of_root(small_root)
    args = (f"{scratch}/pq", f"{scratch}/csv", f"{scratch}/ckpt")
    S.fan_out_sales_stream(spark, feed, *args, ONCE)
    S.fan_out_sales_stream(spark, feed, *args, ONCE)
    out = S.read_fan_out(spark, f"{scratch}/pq", f"{scratch}/csv")
    expected = bag(feeds.typed_sales(read_feed_snapshot(spark, feed)))
    assert bag(out.filter("sink = 'parquet'").drop("sink")) == expected
    assert bag(out.filter("sink = 'csv'").drop("sink")) == expected


def test_csv_export_round_trips_awkward_text(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    # Made-up sale ids holding a comma, a quote and a line break.
    rows = [(feeds.POSTGRES, i, json.dumps({"payload": {"id": sid, "quantity": 1, "order_date": "2025-03-08 10:45:30"}}))
            for i, sid in enumerate(['TX,1', 'TX "2"', "TX\n3", "", None])]
    B.messages(spark, rows).coalesce(1).write.parquet(f"{scratch}/feed/part")
    feed = FileFeed(f"{scratch}/feed/part")
    S.export_sales_csv_stream(spark, feed, f"{scratch}/csv", f"{scratch}/ckpt", ONCE)
    got = S.read_sales_csv(spark, f"{scratch}/csv")
    ids = sorted((r.id is None, r.id or "") for r in got.collect())
    assert ids == sorted([(False, "TX,1"), (False, 'TX "2"'), (False, "TX\n3"), (False, ""), (True, "")])
    assert got.filter("order_date = timestamp'2025-03-08 10:45:30'").count() == 5


def test_partitioned_landing_and_completion_markers(spark, small_root, scratch):
    feed = feed_of_root(small_root)
    S.land_partitioned_sales_stream(spark, feed, f"{scratch}/out", f"{scratch}/ckpt", ONCE)
    got = S.read_partitioned_sales(spark, f"{scratch}/out")
    expected = feeds.tag_and_bucket(feeds.typed_sales(read_feed_snapshot(spark, feed)))
    assert bag(got) == bag(expected)
    latest = expected.agg(F.max("order_date")).first()[0]
    marked = [d for d, _, names in os.walk(f"{scratch}/out") if "_SUCCESS" in names and "hour=" in d]
    assert marked
    for folder in marked:
        parts = dict(p.split("=") for p in folder.split("/")[-4:])
        start = B.ts(f"{parts['year']}-{parts['month']}-{parts['date']} {parts['hour']}:00:00")
        assert start.timestamp() + 7200 <= latest.timestamp()


    parts = [n for d, _, names in os.walk(f"{scratch}/out") for n in names if "hour=" in d and n.endswith(".parquet")]
    hours = expected.select("year", "month", "date", "hour").distinct().count()
    assert len(parts) <= 2 * hours


def test_markers_follow_their_own_stream_only(spark, scratch):
    def event(query: str, latest: str) -> SimpleNamespace:
        return SimpleNamespace(progress=SimpleNamespace(id=query, eventTime={"max": latest}))

    for hour in range(5):
        os.makedirs(S.hour_folder(f"{scratch}/out", dt.datetime(2025, 3, 8, hour)))
    marker = S.PartitionMarker(spark, f"{scratch}/out", delay_hours=1)
    marker.onQueryProgress(event("other", "2025-03-09T00:00:00.000Z"))
    marker.query_id = "own"
    marker.onQueryProgress(event("other", "2025-03-09T00:00:00.000Z"))
    marked = lambda: [h for h in range(5) if os.path.exists(f"{S.hour_folder(f'{scratch}/out', dt.datetime(2025, 3, 8, h))}/_SUCCESS")]
    assert marked() == []
    marker.onQueryProgress(event("own", "2025-03-08T03:10:00.000Z"))
    assert marked() == [0, 1]
    marker.onQueryProgress(event("own", "2025-03-08T05:00:00.000Z"))
    assert marked() == [0, 1, 2, 3]


def test_streaming_fact_equals_batch_fact(spark, small_root, scratch):
    feed = feed_of_root(small_root)
    product, promos = read_table(spark, small_root, "product"), read_table(spark, small_root, "promotions")
    S.streaming_fact_sales(spark, feed, product, promos, f"{scratch}/fact", f"{scratch}/ckpt", ONCE)
    expected = facts.fact_sales(feeds.typed_sales(read_feed_snapshot(spark, feed)), product, promos)
    assert bag(spark.read.parquet(f"{scratch}/fact")) == bag(expected)


def test_keyed_log_lands_every_record(spark, small_root, scratch):
    msgs = read_feed_snapshot(spark, feed_of_root(small_root))
    wire = feeds.merge_sales_feeds(msgs)
    feed_sinks.write_records(feed_sinks.keyed_records(wire), f"{scratch}/log")
    decoded = feed_sinks.decode_keyed_sales(feed_sinks.read_records(spark, f"{scratch}/log"))
    assert decoded.filter("key_id is distinct from id").count() == 0
    assert bag(decoded.drop("key_id")) == bag(wire)
    S.land_keyed_sales_stream(spark, f"{scratch}/log", f"{scratch}/landing", f"{scratch}/ckpt", ONCE)
    assert bag(files.read_folder(spark, f"{scratch}/landing", LANDING)) == bag(feeds.type_sales(wire))


def test_json_values_to_csv_lines(spark):
    # Made-up record values.
    values = [
        json.dumps({"id": "a,b", "product_id": 5, "payment_status": 2.0, "is_online_transaction": True,
                    "is_free_delivery_fee": None, "order_date": 'say "hi"'}),
        json.dumps({"id": "x\ny"}),
    ]
    records = spark.createDataFrame([(None, v) for v in values], feed_sinks.RECORD)
    lines = [r.line for r in feed_sinks.json_values_to_csv_lines(records).collect()]
    assert lines[0] == '"a,b",5,,,,,"say ""hi""",,2.0,,true,,,,'
    assert lines[1] == '"x\ny"' + "," * 14


def test_document_feed_round_trip(spark, mid_root, scratch):
    docs = feeds.flatten_mongo_documents(read_feed_snapshot(spark, feed_of_root(mid_root)))
    feed_sinks.write_records(feed_sinks.unkeyed_records(docs), f"{scratch}/docs")
    raw = feed_sinks.read_records(spark, f"{scratch}/docs").collect()
    assert raw and all(r.key is None and len(json.loads(r.value)) == 16 for r in raw)
    assert any('"shipping_status":null' in r.value for r in raw)
    from martlake.schemas import DOCUMENT_SALES

    back = feed_sinks.read_records(spark, f"{scratch}/docs").select(
        F.from_json("value", DOCUMENT_SALES).alias("v")).select("v.*")
    assert bag(back) == bag(docs) and docs.count() > 0


def test_daily_cycle_rerun_changes_nothing(spark, small_root, scratch):
    from martlake.plans.refresh import incremental_daily_refresh

    landing, ckpt = f"{scratch}/landed_sales", f"{scratch}/ckpt"
    read_table(spark, small_root, "landed_sales").write.parquet(landing)
    first = bag(incremental_daily_refresh(spark, small_root, landing, ckpt))
    rows_after_first = files.read_folder(spark, landing, LANDING).count()
    second = bag(incremental_daily_refresh(spark, small_root, landing, ckpt))
    assert first == second
    assert files.read_folder(spark, landing, LANDING).count() == rows_after_first
    fed = feeds.typed_sales(read_feed_snapshot(spark, feed_of_root(small_root))).count()
    assert rows_after_first == read_table(spark, small_root, "landed_sales").count() + fed


def test_two_streams_share_a_landing(spark, scratch):
    # Made-up sales, one per feed.
    for name in ("one", "two"):
        row = (feeds.POSTGRES, 0, json.dumps({"payload": {"id": name, "quantity": 1}}))
        B.messages(spark, [row]).write.parquet(f"{scratch}/{name}")
        S.ingest_sales_stream(spark, FileFeed(f"{scratch}/{name}"), f"{scratch}/landing", f"{scratch}/ckpt-{name}", ONCE)
    assert sorted(r.id for r in files.read_folder(spark, f"{scratch}/landing", LANDING).collect()) == ["one", "two"]


def test_daily_cycle_without_a_checkpoint_lands_each_message_once(spark, small_root, scratch):
    from martlake.plans.refresh import incremental_daily_refresh

    for table in ("product", "promotions", "employee", "branch", "customers"):
        os.symlink(f"{small_root}/{table}.parquet", f"{scratch}/{table}.parquet")
    landing = f"{scratch}/landing/landed_sales"
    read_table(spark, small_root, "landed_sales").limit(50).write.parquet(landing)
    os.makedirs(f"{scratch}/feed_messages.parquet")
    for i in range(2):
        row = (feeds.POSTGRES, i, json.dumps({"payload": {"id": f"new-{i}", "quantity": 1}}))
        B.messages(spark, [row]).coalesce(1).write.parquet(f"{scratch}/part-{i}")
        (part,) = [f for f in os.listdir(f"{scratch}/part-{i}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/part-{i}/{part}", f"{scratch}/feed_messages.parquet/{part}")
        incremental_daily_refresh(spark, scratch, landing)
        landed = files.read_folder(spark, landing, LANDING)
        assert sorted(r.id for r in landed.filter("id LIKE 'new-%'").collect()) == [f"new-{k}" for k in range(i + 1)]
        assert landed.count() == 51 + i


def test_odd_numbers_do_not_stop_a_stream(spark, scratch):
    # Made-up messages with values that no column can hold, trailing text, and an object for a text.
    payloads = ['{"id": "a", "payment_status": 1e20}', '{"id": "b", "shipping_status": "NaN", "payment_status": "Infinity"}']
    rows = [(feeds.POSTGRES, i, f'{{"payload": {p}}}') for i, p in enumerate(payloads)]
    rows += [(feeds.SQLSERVER, 0, '{"payload": {"id": "c", "order_date": -9223372036854775808}}')]
    rows += [(feeds.POSTGRES, 9, '{"payload": {"id": "x"}} xyz'), (feeds.MONGO_DOCUMENTS, 0, '{"payload": {"_id": {"$oid": "1"}}}')]
    messages = B.messages(spark, rows)
    messages.write.parquet(f"{scratch}/feed")
    S.ingest_sales_stream(spark, FileFeed(f"{scratch}/feed"), f"{scratch}/landing", f"{scratch}/ckpt", ONCE)
    landed = {r.id: r for r in files.read_folder(spark, f"{scratch}/landing", LANDING).collect()}
    assert set(landed) == {"a", "b", "c"} and landed["a"].payment_status is None and landed["b"].shipping_status is None
    assert str(landed["c"].order_date) == "1677-09-21 00:12:43"
    assert bag(feeds.typed_sales(messages)) == bag(files.read_folder(spark, f"{scratch}/landing", LANDING))
    assert [r.msg_value for r in feeds.quarantine_malformed(messages).collect()] == [rows[3][2]]
    assert feeds.flatten_mongo_documents(messages).count() == 0
