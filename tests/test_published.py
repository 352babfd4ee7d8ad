"""Mart jobs load their serving table, and feed jobs the merged sales log."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.operators import feeds as ops
from martlake.plans import feeds, marts, published
from martlake.plans.refresh import SORT_KEYS, fill_values_for
from martlake.sinks import feeds as feed_sinks
from martlake.sinks.serving import ParquetServingStore, fill_keys, parse_sort_key


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_mart_overwrites_its_serving_table(spark, small_root, scratch):
    store = ParquetServingStore(f"{scratch}/serving")
    for name, key in SORT_KEYS.items():
        returned = getattr(published, name)(spark, small_root, store)
        assert same(returned, getattr(marts, name)(spark, small_root)), name
        served = store.read(spark, name)
        assert same(served, fill_keys(returned, parse_sort_key(key), fill_values_for(returned, key))), name


def test_feed_jobs_write_keyed_records(spark, small_root, scratch):
    msgs = feeds.messages(spark, small_root)
    for source in ("postgres", "oracle"):
        wire = getattr(ops, f"normalize_{source}_sales")(msgs)
        assert same(getattr(feeds, f"normalize_{source}_sales")(spark, small_root), wire)
        feeds.publish_wire_sales(spark, wire, f"{scratch}/log")
    log = feed_sinks.decode_keyed_sales(feed_sinks.read_records(spark, f"{scratch}/log"))
    assert same(log.drop("key_id"), ops.normalize_feeds(msgs, (ops.POSTGRES, ops.ORACLE)))
    assert log.filter(~F.col("key_id").eqNullSafe(F.col("id"))).isEmpty()
