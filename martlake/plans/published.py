"""Mart jobs that publish: each takes (spark, root), computes its table once and overwrites its serving table.

The rows are written as a Parquet snapshot in the shared work folder; the
serving table is loaded from that copy, and the job returns it.  In the
serving table a NULL in a sort-key column is replaced by a stand-in; the copy
keeps it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlake.plans import marts
from martlake.plans.refresh import SORT_KEYS, fill_values_for
from martlake.session import new_work_dir
from martlake.sinks import files
from martlake.sinks.serving import ParquetServingStore, publish_table


def publish_mart(spark: SparkSession, root: str, name: str, build: Callable[..., DataFrame], store=None) -> DataFrame:
    """Build one mart, keep a snapshot of it, overwrite its serving table, and return the snapshot."""
    work = new_work_dir(spark, name)
    files.write_snapshot(build(spark, root), f"{work}/{name}", mode="errorifexists")
    table = spark.read.parquet(f"{work}/{name}")
    key = SORT_KEYS[name]
    publish_table(
        spark, table, store or ParquetServingStore(f"{work}/serving"), name, key,
        mode="overwrite", fill_values=fill_values_for(table, key), staging_root=f"{work}/staging",
    )
    return table


def fact_sales(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Completed sales with product, promotion and net amount."""
    return publish_mart(spark, root, "fact_sales", marts.fact_sales, store)


def fact_employee(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Active employees."""
    return publish_mart(spark, root, "fact_employee", marts.fact_employee, store)


def sum_transactions(spark: SparkSession, root: str, store=None) -> DataFrame:
    """The income and expense ledger."""
    return publish_mart(spark, root, "sum_transactions", marts.sum_transactions, store)


def product_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Units sold per product."""
    return publish_mart(spark, root, "product_performance", marts.product_performance, store)


def branch_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Units and net amount per branch."""
    return publish_mart(spark, root, "branch_performance", marts.branch_performance, store)


def monthly_branch_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Units and net amount per branch and month."""
    return publish_mart(spark, root, "monthly_branch_performance", marts.monthly_branch_performance, store)


def customers_retention(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Monthly customer retention."""
    return publish_mart(spark, root, "customers_retention", marts.customers_retention, store)


def rfm_segmented(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Recency-frequency-monetary segments."""
    return publish_mart(spark, root, "rfm_segmented", marts.rfm_segmented, store)


def finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """All-time company finance totals."""
    return publish_mart(spark, root, "finance_performance", marts.finance_performance, store)


def daily_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Company finance per day."""
    return publish_mart(spark, root, "daily_finance_performance", marts.daily_finance_performance, store)


def weekly_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Company finance per week."""
    return publish_mart(spark, root, "weekly_finance_performance", marts.weekly_finance_performance, store)


def monthly_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Company finance per month."""
    return publish_mart(spark, root, "monthly_finance_performance", marts.monthly_finance_performance, store)


def branch_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """All-time finance per branch name."""
    return publish_mart(spark, root, "branch_finance_performance", marts.branch_finance_performance, store)


def branch_daily_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Finance per branch name and day."""
    return publish_mart(spark, root, "branch_daily_finance_performance", marts.branch_daily_finance_performance, store)


def branch_weekly_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Finance per branch name and week."""
    return publish_mart(spark, root, "branch_weekly_finance_performance", marts.branch_weekly_finance_performance, store)


def branch_monthly_finance_performance(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Finance per branch name and month."""
    return publish_mart(spark, root, "branch_monthly_finance_performance", marts.branch_monthly_finance_performance, store)
