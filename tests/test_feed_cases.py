"""Feed decoding, normalisation, typing, versions and dimension snapshots on made-up messages."""

from __future__ import annotations

import json

import pytest

from martlake.operators import dimensions, feeds, versions
from martlake.schemas import SALES_FIELDS
from tests import builders as B


def _payload(**over):
    base = {
        "id": "TX-9", "product_id": 5, "customer_id": 6, "branch_id": 7, "quantity": 2,
        "payment_method": 3, "order_date": "2025-03-08 10:45:30", "order_status": 2,
        "payment_status": 2.0, "shipping_status": None, "is_online_transaction": False,
        "delivery_fee": 0, "is_free_delivery_fee": None, "created_at": "2025-03-08 10:45:30",
        "modified_at": None,
    }
    base.update(over)
    return base


def _msg(payload, upper=False):
    if upper:
        payload = {k.upper(): v for k, v in payload.items()}
    return json.dumps({"payload": payload})


def test_five_encodings_give_one_wire_row(spark):
    times = ["order_date", "created_at"]
    rows = [
        (feeds.POSTGRES, 0, _msg(_payload())),
        (feeds.MONGO, 0, _msg(_payload(payment_status="2"))),
        (feeds.MYSQL, 0, _msg(_payload(**{t: "2025-03-08T10:45:30.9+07:00" for t in times}))),
        (feeds.ORACLE, 0, _msg(_payload(**{t: 1741430730123456 for t in times}), upper=True)),
        (feeds.SQLSERVER, 0, _msg(_payload(order_date=1741430730999999999, created_at="1741430730999999999"))),
    ]
    wire = feeds.merge_sales_feeds(B.messages(spark, rows))
    got = {tuple(r) for r in wire.collect()}
    assert len(got) == 1 and wire.count() == 5
    (row,) = got
    assert row[SALES_FIELDS.index("order_date")] == "2025-03-08 10:45:30"
    assert row[SALES_FIELDS.index("payment_status")] == 2.0


def test_lenient_decoding_drops_and_quarantines_malformed(spark):
    rows = [
        (feeds.POSTGRES, 0, _msg(_payload())),
        (feeds.POSTGRES, 1, '{"payload": {"id": "TX-'),           # truncated
        (feeds.POSTGRES, 2, "not-json"),
        (feeds.POSTGRES, 3, '{"payload": "text"}'),
        (feeds.POSTGRES, 4, '{"other": {}}'),
        (feeds.POSTGRES, 5, json.dumps({"payload": {"quantity": "x"}})),  # valid shape, bad field
        ("dim.retail.branch", 0, "not-json"),                      # not a sales topic
    ]
    msgs = B.messages(spark, rows)
    wire = feeds.normalize_postgres_sales(msgs)
    assert wire.count() == 2
    assert sorted(r.msg_offset for r in feeds.quarantine_malformed(msgs).collect()) == [1, 2, 3, 4]
    odd = wire.filter("id is null").collect()
    assert len(odd) == 1 and odd[0].quantity is None
    assert feeds.audit_null_sale_ids(wire).count() == 1


def test_field_names_match_exactly(spark):
    rows = [(feeds.POSTGRES, 0, _msg(_payload(), upper=True)), (feeds.ORACLE, 0, _msg(_payload()))]
    wire = feeds.merge_sales_feeds(B.messages(spark, rows)).collect()
    assert len(wire) == 2 and all(r.id is None and r.quantity is None for r in wire)


def test_typing_statuses_flags_and_times(spark):
    rows = [
        (feeds.POSTGRES, i, _msg(_payload(id=f"t{i}", is_free_delivery_fee=flag, shipping_status=ship,
                                          order_date=when)))
        for i, (flag, ship, when) in enumerate([
            ("true", 2.0, "2025-03-08 10:45:30"), (" 1 ", "2", "2025-02-30 10:00:00"),
            ("FALSE", None, "bad"), ("0", 3.0, None), ("yes", 1.0, "2025-03-08 10:45:30"),
        ])
    ]
    typed = {r.id: r for r in feeds.typed_sales(B.messages(spark, rows)).collect()}
    assert [typed[f"t{i}"].is_free_delivery_fee for i in range(5)] == [True, True, False, False, None]
    assert [typed[f"t{i}"].shipping_status for i in range(5)] == [2, 2, None, 3, 1]
    assert typed["t0"].order_date == B.ts("2025-03-08 10:45:30")
    assert typed["t1"].order_date is None and typed["t2"].order_date is None


def test_sqlserver_nanos_are_floored_exactly(spark):
    rows = [
        (feeds.SQLSERVER, 0, _msg(_payload(id="a", order_date="1741430730999999999"))),
        (feeds.SQLSERVER, 1, _msg(_payload(id="b", order_date=-1))),
        (feeds.SQLSERVER, 2, _msg(_payload(id="c", order_date="17414.5"))),
    ]
    got = {r.id: r.order_date for r in feeds.normalize_sqlserver_sales(B.messages(spark, rows)).collect()}
    assert got == {"a": "2025-03-08 10:45:30", "b": "1969-12-31 23:59:59", "c": None}


def test_latest_version_per_id(spark):
    rows = [
        (feeds.POSTGRES, 0, _msg(_payload(id="x", payment_status=1.0)), B.ts("2025-12-12 00:00:00")),
        (feeds.POSTGRES, 1, _msg(_payload(id="x", payment_status=2.0)), B.ts("2025-12-12 00:00:05")),
        (feeds.MYSQL, 0, _msg(_payload(id="x", payment_status=3.0)), B.ts("2025-12-12 00:00:01")),
        (feeds.POSTGRES, 2, _msg(_payload(id=None)), B.ts("2025-12-12 00:00:09")),
    ]
    typed = feeds.typed_sales(B.messages(spark, rows), keep_meta=True)
    assert typed.count() == 4
    (row,) = versions.latest_sales_by_id(typed).collect()
    assert row.id == "x" and row.payment_status == 2


def test_upsert_prefers_later_versions_and_keeps_null_ids(spark):
    landed = B.sales(spark, [
        dict(id="a", payment_status=1, created_at=B.ts("2025-03-08 10:00:00")),
        dict(id="a", payment_status=1, created_at=B.ts("2025-03-08 10:00:00")),
        dict(id="b", payment_status=2, modified_at=B.ts("2025-03-09 00:00:00")),
        dict(id=None, quantity=4),
    ])
    rows = [
        (feeds.POSTGRES, 0, _msg(_payload(id="a", payment_status=2.0, created_at="2025-03-08 10:00:00"))),
        (feeds.POSTGRES, 1, _msg(_payload(id="b", payment_status=3.0, modified_at="2025-03-08 00:00:00"))),
        (feeds.POSTGRES, 2, _msg(_payload(id=None, quantity=5))),
    ]
    feed = feeds.typed_sales(B.messages(spark, rows), keep_meta=True)
    merged = versions.upsert_landed_sales(landed, feed)
    got = sorted((r.id or "", r.payment_status, r.quantity) for r in merged.collect())
    assert got == [("", 2, 4), ("", 2, 5), ("a", 2, 2), ("b", 2, 1)]


def test_upsert_job_rerun_changes_nothing(spark, scratch):
    from martlake.plans.feeds import upsert_landing

    landing = f"{scratch}/landed_sales"
    B.sales(spark, [dict(id="a", payment_status=1), dict(id=None, quantity=4)]).write.parquet(landing)
    rows = [
        (feeds.POSTGRES, 0, _msg(_payload(id="a", payment_status=2.0, modified_at="2025-03-09 00:00:00"))),
        (feeds.POSTGRES, 1, _msg(_payload(id=None, quantity=5))),
    ]
    msgs = B.messages(spark, rows)
    first = sorted(map(tuple, upsert_landing(spark, landing, msgs).collect()), key=str)
    assert len(first) == 3
    second = sorted(map(tuple, upsert_landing(spark, landing, msgs).collect()), key=str)
    assert first == second
    more = B.messages(spark, rows + [(feeds.POSTGRES, 2, _msg(_payload(id="c")))])
    assert len(upsert_landing(spark, landing, more).collect()) == 4


def test_flatten_documents_gives_real_nulls(spark):
    doc = {"_id": {"$oid": "abc"}, "id": "TX-D", "quantity": 3, "payment_status": "2", "order_date": "2025-03-08 10:45:30"}
    rows = [
        (feeds.MONGO_DOCUMENTS, 0, json.dumps({"schema": {}, "payload": json.dumps(doc)})),
        (feeds.MONGO_DOCUMENTS, 1, json.dumps({"schema": {}, "payload": "{broken"})),
        (feeds.MONGO_DOCUMENTS, 2, "not-json"),
    ]
    (row,) = feeds.flatten_mongo_documents(B.messages(spark, rows)).collect()
    assert row.oid == "abc" and row.quantity == 3 and row.payment_status == "2"
    assert row.shipping_status is None and row.modified_at is None


def test_tag_and_bucket(spark):
    rows = [(feeds.POSTGRES, 0, _msg(_payload(order_date="2025-03-08 09:05:00"))),
            (feeds.POSTGRES, 1, _msg(_payload(order_date=None)))]
    tagged = feeds.tag_and_bucket(feeds.typed_sales(B.messages(spark, rows)))
    got = sorted([(r.source, r.year, r.month, r.date, r.hour) for r in tagged.collect()], key=str)
    assert got == sorted([("retail_sales", "2025", "03", "08", "09"), ("retail_sales", None, None, None, None)], key=str)


def test_dimension_snapshot_refresh(spark):
    snap = B.table(spark, "branch", [dict(id=1, name="Old"), dict(id=2, name="Kept")])
    rows = [
        ("dim.retail.branch", 0, json.dumps({"payload": {"id": 1, "name": "New", "created_time": "2024-01-02 03:04:05"}}),
         B.ts("2025-12-12 00:00:00")),
        ("dim.retail.branch", 1, json.dumps({"payload": {"id": 1, "name": "Stale"}}), B.ts("2025-12-11 00:00:00")),
        ("dim.retail.branch", 2, json.dumps({"payload": {"id": 3, "name": "Added"}}), B.ts("2025-12-12 00:00:00")),
        ("dim.retail.branch", 3, json.dumps({"payload": {"id": 3, "name": "Added"}}), B.ts("2025-12-12 00:00:00")),
    ]
    out = {r.id: r for r in dimensions.land_dimension(B.messages(spark, rows), "branch", snap).collect()}
    assert {k: v.name for k, v in out.items()} == {1: "New", 2: "Kept", 3: "Added"}
    assert out[1].created_time == B.ts("2024-01-02 03:04:05") and out[3].location is None


def test_dimension_decoding_is_strict(spark):
    rows = [
        ("dim.retail.order_status", 0, json.dumps({"payload": {"id": 1, "name": "In Progress"}})),
        ("dim.retail.order_status", 1, '{"payload": {"id": 2'),
    ]
    with pytest.raises(Exception, match="malformed message"):
        dimensions.land_dimension(B.messages(spark, rows), "order_status").collect()


def test_kafka_records_map_to_message_columns(spark):
    from martlake.sources.feeds import _from_kafka

    # A made-up record in the shape a Kafka source yields.
    record = spark.createDataFrame(
        [(bytearray(b'{"id": "TX-9"}'), bytearray(_msg(_payload()).encode()), feeds.POSTGRES, 3, 17,
          B.ts("2025-12-12 00:00:00"))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    msgs = _from_kafka(record)
    assert msgs.columns == ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_time"]
    (row,) = feeds.normalize_postgres_sales(msgs).collect()
    assert row.id == "TX-9" and row.order_date == "2025-03-08 10:45:30"
