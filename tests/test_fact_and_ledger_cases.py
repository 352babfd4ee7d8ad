"""Hand-computed cases of the fact, the ledger and the reports."""

from __future__ import annotations

import datetime as dt

from martlake.operators import customers as C
from martlake.operators import facts, finance, ledger, performance
from martlake.policy import Policy
from tests import builders as B


def test_net_amount_truncates_and_discount_expense_does_not(spark):
    promos = B.promotions(spark, [dict(id=1, event_name="Promo", disc=5, time=dt.date(2025, 3, 8))])
    sales = B.sales(spark, [
        dict(id="in-store", is_online_transaction=False),
        dict(id="online", is_online_transaction=True, shipping_status=2, delivery_fee=12000,
             is_free_delivery_fee=True),
    ])
    fact = facts.fact_sales(sales, B.product(spark), promos)
    amounts = {r.id: r.amount for r in fact.collect()}
    assert amounts == {"in-store": 949, "online": 949}
    rows = ledger.sum_transactions(fact, B.employee(spark), B.branch(spark).limit(0)).collect()
    got = sorted((r.sales_id, r.type, r.description, r.amount) for r in rows)
    assert got == [
        ("in-store", "income", "Sales Lamp totalling 1", 949.0),
        ("in-store", "outcome", "expenses for discon discount Promo", 49.95),
        ("online", "income", "Sales Lamp totalling 1", 999.0),
        ("online", "outcome", "expenses for discon discount Promo", 49.95),
        ("online", "outcome", "expenses for shipping costs", 12000.0),
    ]


def test_shipping_status_filter_and_unknown_product(spark):
    sales = B.sales(spark, [
        dict(id="s-null", shipping_status=None),
        dict(id="s1", shipping_status=1),
        dict(id="s2", shipping_status=2),
        dict(id="s3", shipping_status=3),
        dict(id="unknown", product_id=999),
        dict(id="unpaid", payment_status=1),
        dict(id="open", order_status=1),
    ])
    fact = facts.fact_sales(sales, B.product(spark), B.promotions(spark))
    rows = {r.id: r for r in fact.collect()}
    assert set(rows) == {"s-null", "s2", "unknown"}
    assert rows["unknown"].price is None and rows["unknown"].amount is None
    income = ledger.sales_legs(fact).filter("sales_id = 'unknown'").collect()
    assert len(income) == 1 and income[0].description is None and income[0].amount is None


def test_two_promotions_on_one_date_duplicate_the_sale(spark):
    promos = B.promotions(spark, [
        dict(id=1, event_name="A", disc=5, time=dt.date(2025, 3, 8)),
        dict(id=2, event_name="B", disc=10, time=dt.date(2025, 3, 8)),
    ])
    fact = facts.fact_sales(B.sales(spark, [{}]), B.product(spark), promos)
    assert sorted((r.disc_name, r.amount) for r in fact.collect()) == [("A", 949), ("B", 899)]


def _cells(spark, sales, branch=None, employees=None):
    fact = facts.fact_sales(sales, B.product(spark), B.promotions(spark), extra_product_columns=("profit",))
    branch = branch if branch is not None else B.branch(spark).limit(0)
    fixed = ledger.fixed_cost_legs(employees if employees is not None else B.employee(spark), branch)
    return finance.finance_cells(fact, fixed), branch


def test_null_channel_and_null_id_stay_out_of_revenue(spark):
    sales = B.sales(spark, [
        dict(id="a", is_online_transaction=None),
        dict(id=None, is_online_transaction=False),
    ])
    cells, branch = _cells(spark, sales)
    (total,) = finance.finance_report(cells, branch).collect()
    assert total.unit_sold == 2 and total.gmv == 1998
    assert total.revenue is None
    assert total.gross_profit == 199.8 and total.net_profit is None


def test_days_with_only_expenses_or_only_sales(spark):
    sales = B.sales(spark, [dict(order_date=B.ts("2025-01-02 10:00:00"))])
    branch = B.branch(spark, [dict(id=7, name="Other")])
    cells, _ = _cells(spark, sales, branch)
    daily = {r.date: r for r in finance.finance_report(cells, branch, "date").collect()}
    assert list(daily) == [dt.date(2025, 1, 2)]
    assert daily[dt.date(2025, 1, 2)].outcome == 400000.0
    (total,) = finance.finance_report(cells, branch).collect()
    assert total.outcome == 391 * 0 + 364 * 400000 + 12 * 2000000 + 12 * 6000000 + 3 * 7000000
    alone, _ = _cells(spark, sales)
    (day,) = finance.finance_report(alone, B.branch(spark).limit(0), "date").collect()
    assert day.outcome is None and day.nett_profit is None and day.gross_profit == 99.9


def test_namesake_and_unknown_branches(spark):
    branch = B.branch(spark, [dict(id=1, name="Toko"), dict(id=2, name="Toko")])
    sales = B.sales(spark, [dict(branch_id=1), dict(branch_id=2), dict(branch_id=3)])
    fact = facts.fact_sales(sales, B.product(spark), B.promotions(spark), extra_product_columns=("profit",))
    assert performance.branch_performance(fact, branch).count() == 3
    cells = finance.finance_cells(fact, ledger.fixed_cost_legs(B.employee(spark), branch))
    by_name = {r.name: r for r in finance.finance_report(cells, branch, None, True).collect()}
    assert set(by_name) == {"Toko", None}
    assert by_name["Toko"].gmv == 1998
    assert all(by_name[None][c] is None for c in ["outcome", "gmv", "revenue", "gross_profit", "net_profit"])
    daily = {r.name: r for r in finance.finance_report(cells, branch, "date", True).collect()}
    assert daily[None].unit_sold == 1 and daily[None].gmv is None and daily[None].outcome is None


def test_empty_fact(spark):
    cells, branch = _cells(spark, B.sales(spark, []), B.branch(spark))
    (total,) = finance.finance_report(cells, branch).collect()
    assert total.unit_sold is None and total.outcome > 0
    for grain in ("date", "week", "month"):
        assert finance.finance_report(cells, branch, grain).count() == 0
        assert finance.finance_report(cells, branch, grain, True).count() == 0


def test_sunday_weeks(spark):
    sales = B.sales(spark, [
        dict(id="a", order_date=B.ts("2025-01-04 23:59:59")),
        dict(id="b", order_date=B.ts("2025-01-05 00:00:00")),
        dict(id="c", order_date=B.ts("2024-12-28 12:00:00")),
    ])
    cells, branch = _cells(spark, sales)
    weeks = sorted(r.week for r in finance.finance_report(cells, branch, "week").collect())
    assert weeks == [dt.date(2024, 12, 22), dt.date(2024, 12, 29), dt.date(2025, 1, 5)]


def test_retention_needs_the_following_month(spark):
    sales = B.sales(spark, [
        dict(id="j", customer_id=5, order_date=B.ts("2025-01-10 00:00:00")),
        dict(id="m", customer_id=5, order_date=B.ts("2025-03-10 00:00:00")),
        dict(id="j2", customer_id=6, order_date=B.ts("2025-01-11 00:00:00")),
        dict(id="f2", customer_id=6, order_date=B.ts("2025-02-11 00:00:00")),
        dict(id="n", customer_id=None, order_date=B.ts("2025-04-01 00:00:00")),
    ])
    fact = facts.fact_sales(sales, B.product(spark), B.promotions(spark))
    got = {r.bulan.month: (r.total_customers, r.retained_customers, r.retention_rate_percent)
           for r in C.customers_retention(fact).collect()}
    assert got == {1: (2, 1, 50.0), 2: (1, 0, 0.0), 3: (1, 0, 0.0), 4: (0, 0, None)}


def test_rfm_unknown_customers_merge_into_one_row(spark):
    sales = B.sales(spark, [
        dict(id="a", customer_id=77, order_date=B.ts("2025-12-30 00:00:00")),
        dict(id="b", customer_id=78, order_date=B.ts("2025-12-01 00:00:00")),
        dict(id="c", customer_id=10, order_date=B.ts("2025-12-31 00:00:00")),
        dict(id=None, customer_id=10, order_date=B.ts("2025-12-31 00:00:00")),
        dict(id="old", customer_id=10, order_date=B.ts("2025-01-01 00:00:00")),
    ])
    people = B.table(spark, "customers", [dict(id=10, name="Ana")])
    fact = facts.fact_sales(sales, B.product(spark), B.promotions(spark))
    rows = {r.customer_id: r for r in C.rfm_segmented(fact, people, Policy()).collect()}
    assert set(rows) == {10, None}
    assert (rows[None].frequency, rows[None].monetary, rows[None].recency) == (2, 1998, 1)
    assert (rows[10].frequency, rows[10].monetary, rows[10].recency) == (1, 1998, 0)
    # F = ceil(1.5) = 2 and M = ceil(1998) = 1998.
    assert rows[None].segment == "Perfect Customers"
    assert rows[10].segment == "Big Spenders"


def test_rfm_segments_follow_rule_order(spark):
    day = B.ts
    rows = []
    # Customer 1: three recent orders, high spend -> Perfect.
    rows += [dict(id=f"p{i}", customer_id=1, quantity=5, order_date=day("2025-12-30 00:00:00")) for i in range(3)]
    # Customer 2: three old orders, high spend, 100 days ago -> Good (rule 2 before rule 3).
    rows += [dict(id=f"g{i}", customer_id=2, quantity=5, order_date=day("2025-09-22 00:00:00")) for i in range(3)]
    # Customer 3: three cheap orders 100 days ago -> Loyal But inactive.
    rows += [dict(id=f"l{i}", customer_id=3, quantity=1, order_date=day("2025-09-22 00:00:00")) for i in range(3)]
    # Customer 4: three cheap orders 40 days ago -> Loyal Customers.
    rows += [dict(id=f"c{i}", customer_id=4, quantity=1, order_date=day("2025-11-21 00:00:00")) for i in range(3)]
    # Customer 5: one big order 40 days ago -> Big Spenders.
    rows += [dict(id="b", customer_id=5, quantity=50, order_date=day("2025-11-21 00:00:00"))]
    # Customer 6: one cheap recent order -> New Customers.
    rows += [dict(id="n", customer_id=6, quantity=1, order_date=day("2025-12-25 00:00:00"))]
    # Customer 7: one cheap order 40 days ago -> Just Customers.
    rows += [dict(id="j", customer_id=7, quantity=1, order_date=day("2025-11-21 00:00:00"))]
    people = B.table(spark, "customers", [dict(id=i, name=f"c{i}") for i in range(1, 8)])
    fact = facts.fact_sales(B.sales(spark, rows), B.product(spark), B.promotions(spark))
    got = {r.customer_id: r.segment for r in C.rfm_segmented(fact, people, Policy()).collect()}
    assert got == {
        1: "Perfect Customers", 2: "Good Customers", 3: "Loyal But inactive", 4: "Loyal Customers",
        5: "Big Spenders", 6: "New Customers", 7: "Just Customers",
    }


def test_fixed_costs_per_branch(spark):
    entries = ledger.branch_cost_legs(B.branch(spark, [dict(id=3, name="Toko C")])).collect()
    assert len(entries) == 391
    visits = sorted(r.date.date() for r in entries if r.description.startswith("Maintenance"))
    offsets = [(3 * 7919 + n * 104729) % 364 for n in (1, 2, 3)]
    assert visits == sorted(dt.date(2025, 1, 1) + dt.timedelta(days=o) for o in offsets)
    days = [r.date.date() for r in entries if r.description.startswith("Expenses Operational")]
    assert min(days) == dt.date(2025, 1, 2) and max(days) == dt.date(2025, 12, 31)


def test_salary_rows_for_active_employees_only(spark):
    staff = B.employee(spark, [
        dict(id=1, branch_id=4, name="Budi", salary=3000000, active=True),
        dict(id=2, branch_id=4, name="Sari", salary=4000000, active=False),
        dict(id=3, branch_id=4, name="Tono", salary=5000000, active=None),
    ])
    rows = ledger.salary_legs(staff).collect()
    assert len(rows) == 12 and {r.employee_id for r in rows} == {1}
    assert {r.date.month for r in rows} == set(range(1, 13)) and rows[0].description == "Monthly Salary Budi"
    assert facts.fact_employee(staff).count() == 1
