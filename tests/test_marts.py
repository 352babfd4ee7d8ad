"""The fact, ledger and report jobs agree with reference SQL on whole landed tables."""

from __future__ import annotations

import os

import pytest

from martlake.operators import customers, facts, finance, ledger, performance
from martlake.plans import marts
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "fact_sales": facts.FACT_SALES_SQL,
    "fact_employee": facts.FACT_EMPLOYEE_SQL,
    "sum_transactions": ledger.SUM_TRANSACTIONS_SQL,
    "product_performance": performance.PRODUCT_PERFORMANCE_SQL,
    "branch_performance": performance.BRANCH_PERFORMANCE_SQL,
    "monthly_branch_performance": performance.MONTHLY_BRANCH_PERFORMANCE_SQL,
    "customers_retention": customers.CUSTOMERS_RETENTION_SQL,
    "rfm_segmented": customers.RFM_SEGMENTED_SQL,
    "finance_performance": finance.FINANCE_PERFORMANCE_SQL,
    "daily_finance_performance": finance.DAILY_FINANCE_PERFORMANCE_SQL,
    "weekly_finance_performance": finance.WEEKLY_FINANCE_PERFORMANCE_SQL,
    "monthly_finance_performance": finance.MONTHLY_FINANCE_PERFORMANCE_SQL,
    "branch_finance_performance": finance.BRANCH_FINANCE_PERFORMANCE_SQL,
    "branch_daily_finance_performance": finance.BRANCH_DAILY_FINANCE_PERFORMANCE_SQL,
    "branch_weekly_finance_performance": finance.BRANCH_WEEKLY_FINANCE_PERFORMANCE_SQL,
    "branch_monthly_finance_performance": finance.BRANCH_MONTHLY_FINANCE_PERFORMANCE_SQL,
    "branch_monthly_statement": ledger.BRANCH_MONTHLY_STATEMENT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_mart_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = getattr(marts, name)(spark, root)
    n = check_against_sql(df, root, CASES[name])
    assert n > 0
