"""Reconciliation, payroll and percentiles on hand-made rows and against exact results."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from martlake.operators.percentiles import SHARES
from martlake.operators.reconcile import reconcile
from martlake.plans import landing, marts, reports
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql


def test_reconcile_names_rows_lost_doubled_and_altered(spark):
    # Made-up sales: exact copies, a row without an order date, and an empty text where there was none.
    rows = [dict(id="a"), dict(id="a"), dict(id="b"), dict(id="c", order_date=None), dict(id=None, quantity=7), dict(id="d", order_date=B.ts("2025-05-01 00:00:00"))]
    sent = B.sales(spark, rows)
    assert reconcile(sent, sent.repartition(3)).isEmpty()
    landed = B.sales(spark, [rows[0], rows[2], rows[2], rows[4] | dict(id=""), rows[5]])
    found = {(r["id"], r["quantity"]): (r["sent"], r["landed"]) for r in reconcile(sent, landed).collect()}
    assert found == {("a", 1): (2, 1), ("b", 1): (1, 2), ("c", 1): (1, 0), (None, 7): (1, 0), ("", 7): (0, 1)}


def test_a_raise_changes_only_later_paydays(spark):
    t = B.ts
    rows = [
        (1, "A", 10, True, 1, None, t("2025-06-01 00:00:00")), (1, "A", 20, True, 2, t("2025-06-01 00:00:00"), t("2025-06-01 00:00:01")),
        (1, "A", 30, True, 3, t("2025-06-01 00:00:01"), t("2025-09-15 12:00:00")), (1, "A", 30, False, 4, t("2025-09-15 12:00:00"), None),
        (2, "B", None, True, 1, t("2025-12-01 00:00:01"), None), (3, "C", 5, None, 1, None, None), (4, "D", 5, True, 1, t("2030-01-01 00:00:00"), None),
    ]
    history = spark.createDataFrame(rows, "id long, name string, salary long, active boolean, version int, valid_from timestamp, valid_to timestamp")
    paid = landing.payroll(history.withColumn("branch_id", F.lit(1)), dt.date(2025, 1, 1), 13).orderBy("employee_id", "date").collect()
    assert [(r["employee_id"], r["date"].month, r["salary"]) for r in paid] == (
        [(1, m, 10) for m in range(1, 6)] + [(1, 6, 20)] + [(1, m, 30) for m in (7, 8, 9)] + [(2, 1, None)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_payroll_equal_their_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    check_against_sql(landing.employee_history(spark, root), root, landing.EMPLOYEE_HISTORY_SQL)
    check_against_sql(landing.payroll_in_force(spark, root), root, landing.PAYROLL_IN_FORCE_SQL)


def test_percentiles_are_within_a_hundredth(spark, mid_root):
    fact = marts.fact_sales(spark, mid_root).filter("order_date IS NOT NULL")
    delay = (F.unix_seconds("created_at") - F.unix_seconds("order_date")).alias("delay")
    exact = fact.select(F.to_date("order_date").alias("day"), "amount", delay).toPandas()
    found = reports.sales_percentiles(spark, mid_root).collect()
    days = set(exact["day"])
    assert len(found) == len(days) + len({(d.year, d.month) for d in days}) + 1 == len({(r["first_day"], r["last_day"]) for r in found})
    for r in found:
        rows = exact[(exact["day"] >= r["first_day"]) & (exact["day"] <= r["last_day"])]
        assert len(rows) == r["sales"]
        for value in ("amount", "delay"):
            values = sorted(rows[value].dropna())
            for name, share in SHARES.items():
                got = r[f"{value}_{name}"]
                assert (got is None) == (not values)
                if values:
                    assert bisect_left(values, got) <= (share + 0.01) * len(values) and bisect_right(values, got) >= (share - 0.01) * len(values)
