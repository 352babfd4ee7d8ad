"""Small hand-made tables for edge cases.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from martlake.schemas import DIMENSIONS, FEED_MESSAGES, LANDING

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SALE_DEFAULTS = dict(
    id="TX-1", product_id=1, customer_id=10, branch_id=1, quantity=1, payment_method=1,
    order_date=ts("2025-03-08 10:45:30"), order_status=2, payment_status=2, shipping_status=None,
    is_online_transaction=False, delivery_fee=0, is_free_delivery_fee=None,
    created_at=ts("2025-03-08 10:45:30"), modified_at=None,
)


def sales(spark, rows: list[dict]):
    data = [tuple({**SALE_DEFAULTS, **r}[f.name] for f in LANDING.fields) for r in rows]
    return spark.createDataFrame(data, LANDING)


def table(spark, name: str, rows: list[dict]):
    schema = DIMENSIONS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def product(spark, rows=None):
    rows = rows or [dict(id=1, product_name="Lamp", category="Home", sub_category="Light", price=999, profit=10)]
    return table(spark, "product", rows)


def promotions(spark, rows=None):
    return table(spark, "promotions", rows or [])


def branch(spark, rows=None):
    return table(spark, "branch", rows or [dict(id=1, name="Toko A")])


def employee(spark, rows=None):
    return table(spark, "employee", rows or [])


def messages(spark, rows: list[tuple]):
    """(topic, offset, value[, time]) tuples as broker messages on partition 0."""
    data = []
    for r in rows:
        topic, offset, value = r[0], r[1], r[2]
        when = r[3] if len(r) > 3 else ts("2025-12-12 00:00:00") + dt.timedelta(seconds=offset)
        data.append((topic, 0, offset, None, value, when))
    return spark.createDataFrame(data, FEED_MESSAGES)
