"""Batch jobs over a landing zone: each takes (spark, root) and returns its table.

``root`` is the landing folder holding one Parquet table per name.  Every
job reads the whole landed tables and builds its result declaratively, so
Catalyst pushes the status filters into the landing scan and prunes unread
columns.  Nothing here writes; ``published`` and ``refresh`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import customers as C
from martlake.operators import facts, finance, ledger, performance
from martlake.policy import DEFAULT_POLICY, Policy
from martlake.sources.tables import read_table


def _fact(spark: SparkSession, root: str, with_profit: bool = False) -> DataFrame:
    return facts.fact_sales(
        read_table(spark, root, "landed_sales"),
        read_table(spark, root, "product"),
        read_table(spark, root, "promotions"),
        extra_product_columns=("profit",) if with_profit else (),
    )


def sales_with_profit(spark: SparkSession, root: str) -> DataFrame:
    """The fact with each product's margin percent beside it."""
    return _fact(spark, root, with_profit=True)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales with product, promotion and net amount."""
    return _fact(spark, root)


def fact_employee(spark: SparkSession, root: str) -> DataFrame:
    """Active employees."""
    return facts.fact_employee(read_table(spark, root, "employee"))


def sum_transactions(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The income and expense ledger."""
    return ledger.sum_transactions(
        _fact(spark, root), read_table(spark, root, "employee"), read_table(spark, root, "branch"), policy
    )


def branch_monthly_statement(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly income statement per branch from the ledger."""
    branch = read_table(spark, root, "branch")
    entries = ledger.ledger_entries(_fact(spark, root), read_table(spark, root, "employee"), branch, policy)
    return ledger.branch_monthly_statement(entries, branch)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product."""
    return performance.product_performance(_fact(spark, root))


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units and net amount per branch."""
    return performance.branch_performance(_fact(spark, root), read_table(spark, root, "branch"))


def monthly_branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units and net amount per branch and month."""
    return performance.monthly_branch_performance(_fact(spark, root), read_table(spark, root, "branch"))


def customers_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customer retention."""
    return C.customers_retention(_fact(spark, root))


def rfm_segmented(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recency-frequency-monetary segments."""
    return C.rfm_segmented(_fact(spark, root), read_table(spark, root, "customers"), policy)


def _finance(spark: SparkSession, root: str, report: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    fact = sales_with_profit(spark, root)
    branch = read_table(spark, root, "branch")
    fixed = ledger.fixed_cost_legs(read_table(spark, root, "employee"), branch, policy)
    grain, by_branch = finance.REPORTS[report]
    return finance.finance_report(finance.finance_cells(fact, fixed), branch, grain, by_branch)


def finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time company finance totals (one row)."""
    return _finance(spark, root, "finance_performance")


def daily_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Company finance per day."""
    return _finance(spark, root, "daily_finance_performance")


def weekly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Company finance per Sunday-start week."""
    return _finance(spark, root, "weekly_finance_performance")


def monthly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Company finance per month."""
    return _finance(spark, root, "monthly_finance_performance")


def branch_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time finance per branch name."""
    return _finance(spark, root, "branch_finance_performance")


def branch_daily_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance per branch name and day."""
    return _finance(spark, root, "branch_daily_finance_performance")


def branch_weekly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance per branch name and week."""
    return _finance(spark, root, "branch_weekly_finance_performance")


def branch_monthly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance per branch name and month."""
    return _finance(spark, root, "branch_monthly_finance_performance")
