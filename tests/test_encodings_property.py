"""Property: every sale normalises to the same wire row from all five encodings."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlake.operators import feeds
from martlake.schemas import SALES_FIELDS
from tests import builders as B

EPOCH = dt.datetime(1970, 1, 1)

# Made-up sales: ids with awkward text, statuses as floats or text, whole-second times.
sale = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12)),
    "product_id": st.one_of(st.none(), st.integers(1, 10**6)),
    "quantity": st.one_of(st.none(), st.integers(0, 199)),
    "payment_status": st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0, "2", "3"])),
    "is_online_transaction": st.one_of(st.none(), st.booleans()),
    "is_free_delivery_fee": st.one_of(st.none(), st.sampled_from(["true", "false", "1", "0"])),
    "seconds": st.integers(1_500_000_000, 1_900_000_000),
    "micros": st.integers(0, 999_999),
    "nanos": st.integers(0, 999),
    "offset": st.sampled_from(["Z", "+07:00", "-03:30", ""]),
    "nanos_as_text": st.booleans(),
})


def encodings(s: dict) -> list[tuple[str, dict]]:
    when = EPOCH + dt.timedelta(seconds=s["seconds"])
    text = when.strftime("%Y-%m-%d %H:%M:%S")
    iso = when.strftime("%Y-%m-%dT%H:%M:%S") + f".{s['micros']:06d}" + s["offset"]
    micros = s["seconds"] * 1_000_000 + s["micros"]
    nanos = micros * 1000 + s["nanos"]
    base = {k: s[k] for k in ("id", "product_id", "quantity", "payment_status",
                              "is_online_transaction", "is_free_delivery_fee")}

    def at(t):
        return {**base, "order_date": t, "created_at": t, "modified_at": None}

    return [
        (feeds.POSTGRES, at(text)),
        (feeds.MONGO, at(text)),
        (feeds.MYSQL, at(iso)),
        (feeds.ORACLE, {k.upper(): v for k, v in at(micros).items()}),
        (feeds.SQLSERVER, at(str(nanos) if s["nanos_as_text"] else nanos)),
    ]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sale, min_size=1, max_size=25))
def test_all_encodings_agree(spark, sales):
    rows, expected = [], []
    for i, s in enumerate(sales):
        for topic, payload in encodings(s):
            rows.append((topic, i, json.dumps({"payload": payload})))
        expected.append(i)
    wire = feeds.merge_sales_feeds(B.messages(spark, rows), keep_meta=True).collect()
    by_sale: dict[int, set] = {}
    for r in wire:
        by_sale.setdefault(r.msg_offset, set()).add(tuple(r[f] for f in SALES_FIELDS))
    assert sorted(by_sale) == expected
    for i, versions in by_sale.items():
        assert len(versions) == 1, versions
        (row,) = versions
        when = (EPOCH + dt.timedelta(seconds=sales[i]["seconds"])).strftime("%Y-%m-%d %H:%M:%S")
        assert row[SALES_FIELDS.index("order_date")] == when
        assert row[SALES_FIELDS.index("id")] == sales[i]["id"]
