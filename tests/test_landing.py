"""Compaction keeps every sale, the history every version, and views answer by name."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from martlake.operators import feeds
from martlake.plans import dimensions, landing, marts
from martlake.plans.feeds import upsert_landed_sales
from martlake.schemas import LANDING
from martlake.sinks import files, monthly
from martlake.sources.tables import read_table
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_compaction_keeps_rows_and_bounds_files(spark, small_root, scratch):
    sales, table = read_table(spark, small_root, "landed_sales"), f"{scratch}/landed"
    sales.repartition(50).write.parquet(table)
    monthly.compact(spark, table, rows_per_file=100)
    first = monthly.read_by_month(spark, table)
    assert same(first.drop("order_month"), sales)
    months = {r["order_month"]: r["count"] for r in first.groupBy("order_month").count().collect()}
    for folder, names in month_files(spark, table).items():
        assert len(names) <= -(-months[monthly.month_of(folder)] // 100)
    monthly.compact(spark, table)
    assert same(monthly.read_by_month(spark, table), first)
    some = [None, "2025-03"]
    assert same(monthly.read_by_month(spark, table, some), first.filter("order_month IS NULL OR order_month = '2025-03'"))


def month_files(spark, table: str) -> dict[str, list[str]]:
    found = {}
    for folder in files.current(spark, table).folders:
        found[folder] = sorted(n for n in os.listdir(f"{table}/{folder}") if n.endswith(".parquet"))
    return found


# Made-up sales: one per month, one without an id, and messages that change them.
def landing_of_three_months(spark, table: str) -> None:
    when = [B.ts(f"2025-0{m}-10 10:00:00") for m in (1, 2, 3)]
    rows = [dict(id=f"S{i}", order_date=t, created_at=t) for i, t in enumerate(when)]
    B.sales(spark, [*rows, dict(id=None, order_date=when[0])]).write.parquet(table)


def update(sale: str | None, offset: int, day: str, **changed):
    payload = dict(id=sale, quantity=5, order_date=f"{day} 10:00:00", created_at=f"{day} 10:00:00", modified_at="2025-06-01 00:00:00") | changed
    return feeds.POSTGRES, offset, json.dumps({"payload": payload})


def test_a_merge_rewrites_only_months_that_change(spark, scratch):
    table = f"{scratch}/landed"
    landing_of_three_months(spark, table)
    monthly.collapse(spark, table)
    before = month_files(spark, table)
    # S0 moves from January to March, where a sale without an id arrives too.
    fed = feeds.typed_sales(B.messages(spark, [update("S0", 0, "2025-03-05"), update(None, 1, "2025-03-06")]), keep_meta=True)
    report = {r["order_month"]: tuple(r)[1:] for r in monthly.merge_report(spark, table, fed).collect()}
    assert report == {"2025-01": (2, 1, True), "2025-02": (1, 1, False), "2025-03": (1, 3, True)}
    after = month_files(spark, table)
    assert [k for k in after if "2025-02" in k] == [k for k in before if "2025-02" in k] and {k: after[k] for k in after if k in before}.items() <= before.items()
    assert sorted(str(r["id"]) for r in files.read_folder(spark, table, LANDING).collect()) == ["None", "None", "S0", "S1", "S2"]
    assert monthly.merge(spark, table, fed) == [] and month_files(spark, table) == after
    monthly.compact(spark, table)
    assert monthly.merge(spark, table, fed) == [] and files.read_folder(spark, table, LANDING).count() == 5


def test_a_first_merge_writes_the_landing_once(spark, scratch, monkeypatch):
    table, written, write = f"{scratch}/landed", [], monthly.write_months
    monkeypatch.setattr(monthly, "write_months", lambda *args: written.append(args) or write(*args))
    # Landed versions of one time are told apart by order date, then by their other columns.
    when = [B.ts(f"2025-0{m}-10 10:00:00") for m in (1, 2, 3)]
    landed = [dict(id="tie", order_date=t, created_at=when[2], product_id=9 - i) for i, t in enumerate(when)]
    unknown = [dict(id="no time", order_date=t, created_at=None, quantity=q) for t, q in ((None, 9), (when[0], 1), (when[0], 2))]
    B.sales(spark, [*landed, *unknown, dict(id="S1"), dict(id=None), dict(id=None)]).write.parquet(table)
    files.append_batch_once(spark, B.sales(spark, [dict(id="S1", quantity=7, modified_at=when[2])]), table, 0, "s")
    fed = feeds.typed_sales(B.messages(spark, [update("new", 0, "2025-03-05"), update("S1", 1, "2025-02-05"), update(None, 2, "2025-03-06")]), keep_meta=True)
    assert set(monthly.merge(spark, table, fed)) == {"2025-01", "2025-02", "2025-03"} and len(written) == 1
    expected = [("", 1, 1), ("", 1, 1), ("", None, 5), ("S1", None, 5), ("new", None, 5), ("no time", 1, 2), ("tie", 7, 1)]
    found = files.read_folder(spark, table, LANDING).collect()
    assert sorted((r["id"] or "", r["product_id"] or 0, r["quantity"]) for r in found) == sorted((i, p or 0, q) for i, p, q in expected)
    assert monthly.merge(spark, table, fed) == [] and len(written) == 1


@pytest.mark.parametrize("rewrite", ["compact", "merge"])
def test_a_batch_that_arrives_during_a_rewrite_is_kept_once(spark, scratch, monkeypatch, rewrite):
    table = f"{scratch}/landed"
    landing_of_three_months(spark, table)
    late = B.sales(spark, [dict(id="late", order_date=B.ts("2025-02-20 00:00:00"))])
    fed = feeds.typed_sales(B.messages(spark, [update("S1", 0, "2025-02-10")]), keep_meta=True)
    run = {"compact": lambda: monthly.compact(spark, table), "merge": lambda: monthly.merge(spark, table, fed)}[rewrite]
    files.append_batch_once(spark, B.sales(spark, [dict(id="early")]), table, 0, "s")
    switch = files.switch

    def commit_first(*args):
        files.append_batch_once(spark, late, table, 1, "s")
        switch(*args)

    with monkeypatch.context() as patched:
        patched.setattr(files, "switch", commit_first)
        run()
    ids = ["None", "S0", "S1", "S2", "early", "late"]
    for _ in range(2):
        assert sorted(str(r["id"]) for r in files.read_folder(spark, table, LANDING).collect()) == ids
        assert not files.append_batch_once(spark, late, table, 1, "s")
        run()
    assert files.batches(spark, table, files.current(spark, table)) == []


def test_two_rewrites_at_once_do_not_undo_each_other(spark, scratch, monkeypatch):
    table = f"{scratch}/landed"
    landing_of_three_months(spark, table)
    move_in = files.move_in

    def compact_first(*args):
        monkeypatch.setattr(files, "move_in", move_in)
        monthly.compact(spark, table)
        return move_in(*args)

    monkeypatch.setattr(files, "move_in", compact_first)
    with pytest.raises(RuntimeError, match="meanwhile"):
        monthly.compact(spark, table)
    assert files.read_folder(spark, table, LANDING).count() == 4


def test_a_collapse_chooses_each_version_once(spark, scratch, monkeypatch):
    table, chosen, choose = f"{scratch}/landed", spark.sparkContext.accumulator(0), monthly.versions.latest_by_key
    landing_of_three_months(spark, table)

    def count(batches):
        for batch in batches:
            chosen.add(len(batch))
            yield batch

    monkeypatch.setattr(monthly.versions, "latest_by_key", lambda *args: choose(*args).mapInPandas(count, LANDING))
    monthly.collapse(spark, table)
    assert files.read_folder(spark, table, LANDING).count() == 4 and chosen.value == 3


def test_a_new_landing_starts_with_the_latest_versions(spark, scratch):
    table, first = f"{scratch}/landed", B.sales(spark, [dict(id="a", quantity=q, modified_at=B.ts(f"2025-01-0{q} 00:00:00")) for q in (1, 2)])
    monthly.collapse(spark, table, first)
    assert [(r["id"], r["quantity"]) for r in files.read_folder(spark, table, LANDING).collect()] == [("a", 2)]
    with pytest.raises(ValueError, match="holds sales already"):
        monthly.collapse(spark, table, first)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_by_month_equals_its_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    found = landing.merge_sales_by_month(spark, root)
    check_against_sql(found, root, landing.MERGE_SALES_BY_MONTH_SQL)
    assert found.agg(F.sum("rows_after")).first()[0] == upsert_landed_sales(spark, root).count()


def test_employee_history(spark, small_root):
    employee = B.employee(spark, [dict(id=1, name="A", salary=1), dict(id=2, name="B", salary=1)])
    # Made-up updates: a replay, a raise, and a return to the first salary.
    updates = [dict(id=1, name="A", salary=s) for s in (1, 2, 2, 1)] + [dict(id=3, name="C", salary=5)]
    feed = B.messages(spark, [("dim.retail.employee", i, json.dumps({"payload": u})) for i, u in enumerate(updates)])
    rows = landing.employee_versions(employee, feed).orderBy("id", "version").collect()
    assert [(r["id"], r["salary"], r["version"], r["is_current"]) for r in rows] == [
        (1, 1, 1, False), (1, 2, 2, False), (1, 1, 3, True), (2, 1, 1, True), (3, 5, 1, True),
    ]
    assert rows[0]["valid_from"] is None and rows[0]["valid_to"] == rows[1]["valid_from"]
    current = landing.employee_history(spark, small_root).filter("is_current")
    assert same(current.drop("version", "valid_from", "valid_to", "is_current"), dimensions.land_employee(spark, small_root))


def test_views_answer_by_name(spark, small_root):
    profile = {(r["view_name"], r["column_name"]): r for r in landing.catalog_named_views(spark, small_root).collect()}
    assert {view for view, _ in profile} == set(landing.VIEWS)
    assert same(spark.sql("SELECT * FROM fact_sales"), marts.fact_sales(spark, small_root))
    branch = spark.sql("SELECT count(*) n, count(email) e, count(DISTINCT name) d FROM tbl_branch").first()
    row = profile["tbl_branch", "name"]
    assert (row["row_count"], profile["tbl_branch", "email"]["null_count"]) == (branch["n"], branch["n"] - branch["e"])
    assert abs(row["distinct_count"] - branch["d"]) <= max(1, branch["d"] / 10)
