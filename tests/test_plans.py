"""Plan properties: filters and column pruning reach the scan, no Python in the plans,
one shuffle per aggregation level, and results that do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from martlake.operators import customers, facts, performance
from martlake.operators import feeds as feed_ops
from martlake.plans import feeds, marts, refresh
from martlake.schemas import FACT_SALES
from martlake.sinks.serving import ParquetServingStore
from tests import builders as B
from tests.oracle import assert_same_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_status_filters_and_pruning_reach_the_landing_scan(spark, small_root):
    text = plan_text(marts.product_performance(spark, small_root))
    scan = text[text.index("landed_sales.parquet"):]
    assert "EqualTo(order_status,2)" in scan and "EqualTo(payment_status,2)" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "customer_id" not in read_schema and "delivery_fee" not in read_schema


def test_topic_filter_reaches_the_feed_scan(spark, small_root):
    text = plan_text(feed_ops.normalize_oracle_sales(feeds.messages(spark, small_root)))
    assert "EqualTo(topic,orasrc.RETAIL.SALES)" in text


def test_all_sales_topics_are_read_and_parsed_once(spark, small_root):
    plan = feeds.type_sales(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("from_json") == 1


@pytest.mark.parametrize("name", [
    "fact_sales", "sum_transactions", "rfm_segmented", "customers_retention",
    "branch_weekly_finance_performance", "finance_performance",
])
def test_no_python_in_plans(spark, small_root, name):
    text = plan_text(getattr(marts, name)(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_finance_report_shuffles_twice(spark, small_root):
    text = plan_text(marts.branch_daily_finance_performance(spark, small_root))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 2


@pytest.mark.parametrize("name", ["finance_performance", "branch_weekly_finance_performance", "rfm_segmented"])
def test_results_do_not_depend_on_partitioning(spark, mid_root, name):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results.append([tuple(r) for r in getattr(marts, name)(spark, mid_root).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_rows(results[0], results[1], rel_tol=0.0)


def test_segments_read_the_fact_once(spark, small_root):
    fact, read = marts.fact_sales(spark, small_root), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    people = B.table(spark, "customers", [dict(id=10, name="A")])
    customers.rfm_segmented(fact.mapInPandas(count, FACT_SALES), people).collect()
    assert read.value == fact.count() > 0


def test_branch_reports_of_a_refresh_share_one_scan_of_the_fact(spark, small_root, scratch):
    tables = refresh.derive_tables(spark, refresh.RefreshInputs.from_root(spark, small_root), scratch)
    assert "fact_sales" in plan_text(tables["product_performance"])
    for name in ("branch_performance", "monthly_branch_performance"):
        assert "fact_sales" not in plan_text(tables[name])


def test_branch_months_add_up_like_sales(spark):
    march, april = B.ts("2025-03-31 23:59:59"), B.ts("2025-04-01 00:00:00")
    sales = [
        dict(order_date=march, quantity=2), dict(order_date=march, quantity=2), dict(order_date=april, quantity=3), dict(order_date=None, quantity=4),
        dict(branch_id=None, quantity=5), dict(branch_id=7, quantity=None), dict(branch_id=1, product_id=9, quantity=6),
    ]
    fact, branch = facts.fact_sales(B.sales(spark, sales), B.product(spark), B.promotions(spark)), B.branch(spark)
    for report in (performance.branch_performance, performance.monthly_branch_performance):
        direct, added = report(fact, branch), report(performance.branch_months(fact), branch)
        assert added.schema == direct.schema
        assert_same_rows([tuple(r) for r in added.collect()], [tuple(r) for r in direct.collect()], rel_tol=0.0)


def test_units_agree_across_reports(spark, mid_root):
    units = [
        marts.product_performance(spark, mid_root).groupBy().sum("jumlah_terjual").first()[0],
        marts.branch_performance(spark, mid_root).groupBy().sum("total_sales").first()[0],
        marts.finance_performance(spark, mid_root).first().unit_sold,
    ]
    assert units[0] == units[1] == units[2] > 0


def test_failed_table_keeps_its_serving_table(spark, scratch):
    from pyspark.sql import functions as F

    store = ParquetServingStore(f"{scratch}/serving")
    old = spark.createDataFrame([(1,)], "product_id bigint")
    refresh.publish_all(spark, {"product_performance": old}, store, f"{scratch}/staging")
    good = spark.createDataFrame([(7,)], "branch_id bigint")
    bad = spark.range(3).select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("product_id")
    )
    with pytest.raises(RuntimeError, match="product_performance"):
        refresh.publish_all(spark, {"product_performance": bad, "branch_performance": good}, store,
                            f"{scratch}/staging")
    assert [r.product_id for r in store.read(spark, "product_performance").collect()] == [1]
    assert [r.branch_id for r in store.read(spark, "branch_performance").collect()] == [7]
