"""Product and branch performance: units and net sales per product, branch and month.

Each report aggregates the fact by its id first (partial aggregation before
the shuffle absorbs hot products and branches) and only then attaches the
dimension name, so the join sees one row per group instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.periods import month_of


def product_performance(fact: DataFrame) -> DataFrame:
    """Units sold per product id; the fact already carries the product's name."""
    return fact.groupBy("product_id", "product_name").agg(
        F.sum("quantity").cast("long").alias("jumlah_terjual")
    )


def branch_months(fact: DataFrame) -> DataFrame:
    """Units and net amount per branch id and month: few rows that the branch reports add up like sales."""
    return fact.groupBy("branch_id", month_of(F.col("order_date")).alias("order_date")).agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )


def _branch_totals(fact: DataFrame, branch: DataFrame, keys: list) -> DataFrame:
    totals = fact.groupBy(*keys).agg(
        F.sum("quantity").cast("long").alias("total_sales"),
        F.sum("amount").alias("amount"),
    )
    names = branch.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return totals.join(names, "branch_id", "left")


def branch_performance(fact: DataFrame, branch: DataFrame) -> DataFrame:
    """Units (``total_sales``) and net amount per branch id; namesakes stay separate."""
    return _branch_totals(fact, branch, ["branch_id"]).select(
        "branch_id", "branch_name", "total_sales", "amount"
    )


def monthly_branch_performance(fact: DataFrame, branch: DataFrame) -> DataFrame:
    """Units and net amount per branch id and calendar month (``bulan``, a date)."""
    with_month = fact.withColumn("bulan", month_of(F.col("order_date")))
    return _branch_totals(with_month, branch, ["branch_id", "bulan"]).select(
        "branch_id", "branch_name", "bulan", "total_sales", "amount"
    )


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.
def _with_fact(body: str) -> str:
    from martlake.operators.facts import FACT_CTE

    return f"WITH {FACT_CTE}\n{body}"


PRODUCT_PERFORMANCE_SQL = _with_fact("""
SELECT f.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS jumlah_terjual
FROM fact f LEFT JOIN product p ON f.product_id = p.id
GROUP BY f.product_id, p.product_name
""")

BRANCH_PERFORMANCE_SQL = _with_fact("""
SELECT f.branch_id, b.name AS branch_name, CAST(sum(f.quantity) AS BIGINT) AS total_sales,
       CAST(sum(f.amount) AS BIGINT) AS amount
FROM fact f LEFT JOIN branch b ON f.branch_id = b.id
GROUP BY f.branch_id, b.name
""")

MONTHLY_BRANCH_PERFORMANCE_SQL = _with_fact("""
SELECT f.branch_id, b.name AS branch_name,
       CAST(date_trunc('month', CAST(timezone('UTC', f.order_date) AS DATE)) AS DATE) AS bulan,
       CAST(sum(f.quantity) AS BIGINT) AS total_sales, CAST(sum(f.amount) AS BIGINT) AS amount
FROM fact f LEFT JOIN branch b ON f.branch_id = b.id
GROUP BY 1, 2, 3
""")
