"""Reconciliation and watch reports agree with reference SQL on whole landed tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from martlake.operators import audits, finance, ledger, quality
from martlake.plans import marts, reports
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "finance_cells": finance.FINANCE_CELLS_SQL,
    "ledger_by_branch_month": ledger.LEDGER_BY_BRANCH_MONTH_SQL,
    "late_sales_audit": audits.LATE_SALES_AUDIT_SQL,
    "unfinished_sales": audits.UNFINISHED_SALES_SQL,
    "stock_cover": audits.STOCK_COVER_SQL,
    "check_landed_sales": quality.FAULTY_SALES_SQL,
    "promotion_uplift": audits.PROMOTION_UPLIFT_SQL,
    "branch_staffing": audits.BRANCH_STAFFING_SQL,
    "products_bought_together": audits.PRODUCTS_BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_its_sql(spark, name):
    root = os.path.join(data_dir(), "sf0.01")
    assert check_against_sql(getattr(reports, name)(spark, root), root, CASES[name]) > 0


def test_cells_add_up_to_the_company_totals(spark, small_root):
    cells = reports.finance_cells(spark, small_root).groupBy().sum("unit_sold", "gmv", "outcome", "revenue").first()
    total = marts.finance_performance(spark, small_root).first()
    assert tuple(cells) == pytest.approx((total["unit_sold"], total["gmv"], total["outcome"], total["revenue"]))


def test_shift_hours(spark):
    texts = ["22:00-06:00", " 08:30-17:00 ", "8", "7.5", "day", None, "10:00-10:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(audits.shift_hours(rows["t"])).collect()] == [8.0, 8.5, 8.0, 7.5, None, None, 24.0]


def test_stock_cover_counts_latest_versions(spark):
    product = B.product(spark, [dict(id=1, stock=10), dict(id=2, stock=None), dict(id=3, stock=5)])
    sales = B.sales(spark, [
        dict(id="a", quantity=4), dict(id="a", quantity=4), dict(id="b", quantity=9), dict(id="b", quantity=9, order_status=1, modified_at=B.ts("2025-03-09 00:00:00")),
        dict(id=None, quantity=3), dict(id=None, quantity=None), dict(id="c", product_id=2, quantity=1), dict(id="d", order_date=B.ts("2025-04-05 00:00:00"), quantity=50),
    ])
    found = {r["product_id"]: (r["unit_sold"], r["days_left"]) for r in audits.stock_cover(sales, product, dt.date(2025, 3, 8)).collect()}
    assert found == {1: (7, 40.0), 2: (1, None), 3: (0, None)}


def test_faulty_sales_name_every_broken_rule(spark):
    customers = B.table(spark, "customers", [dict(id=10)])
    sales = B.sales(spark, [
        dict(id="fine"), dict(id="codes may be missing", order_status=None, payment_status=None, payment_method=None),
        dict(id=None, product_id=9, branch_id=None, customer_id=9, quantity=0, payment_method=5, delivery_fee=3, order_date=None),
        dict(id="late", created_at=B.ts("2025-03-01 00:00:00")), dict(id="late", created_at=B.ts("2025-03-01 00:00:00")),
        dict(id="online", is_online_transaction=True, shipping_status=2, delivery_fee=3),
    ])
    found = sorted((r["id"] or "", r["reasons"]) for r in quality.faulty_sales(sales, B.product(spark), B.branch(spark), customers).collect())
    every = ["no_id", "no_product", "no_branch", "no_customer", "no_quantity", "bad_code", "store_delivery", "bad_time"]
    assert found == [("", every), ("late", ["bad_time"]), ("late", ["bad_time"])]


def test_open_and_late_sales_by_hand(spark):
    sales = B.sales(spark, [
        dict(id="PG-1", order_status=1, quantity=2), dict(id="PG-1", order_status=1, quantity=2), dict(id="MY-1", created_at=B.ts("2025-03-11 10:45:29")),
        dict(id="MY-1", created_at=B.ts("2025-03-11 10:45:29")), dict(id=None, order_status=1, quantity=1, created_at=B.ts("2025-03-09 10:45:30")),
    ])
    assert [tuple(r)[4:7] for r in audits.unfinished_sales(sales, B.product(spark)).collect()] == [(2, 3, 2997)]
    assert sorted((r[0] or "", *r[1:]) for r in audits.late_sales_audit(sales).collect()) == [("", 1, 1, 0, 1), ("MY", 2, 2, 1, 2), ("PG", 2, 0, 0, None)]


def test_products_bought_together_by_hand(spark):
    # Customer 1 is the walk-in; the repeated sale and those without a customer or product count for nothing.
    baskets = [(10, 1), (10, 2), (10, 3), (11, 2), (11, 1), (11, 1), (12, 2), (1, 3), (1, 4), (None, 1), (None, 4), (12, None)]
    found = audits.products_bought_together(B.sales(spark, [dict(customer_id=c, product_id=p) for c, p in baskets])).collect()
    assert sorted(map(tuple, found)) == [
        (1, 2, 1, 2, 1.0), (1, 3, 2, 1, 1.5), (2, 1, 1, 2, 1.0), (2, 3, 2, 1, 1.0), (3, 1, 1, 1, 1.5), (3, 2, 2, 1, 1.0),
    ]


def test_a_pair_of_products_is_counted_once(spark, small_root):
    plan = reports.products_bought_together(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join .*\(product_id#\d+L < companion_id#\d+L\)", plan)
