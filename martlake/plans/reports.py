"""Reports and checks beside the published marts: each takes (spark, root) and returns its table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import audits, finance, forecast, ledger, percentiles, presence, quality
from martlake.plans import marts
from martlake.policy import DEFAULT_POLICY, Policy
from martlake.session import checkpoint_root, new_work_dir
from martlake.sinks import files
from martlake.sinks.staged import materialise
from martlake.sources.tables import read_table


def finance_cells(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fact and ledger measures per branch id and day, which all finance reports add up."""
    branch = read_table(spark, root, "branch")
    fixed = ledger.fixed_cost_legs(read_table(spark, root, "employee"), branch, policy)
    return finance.published_cells(finance.finance_cells(marts.sales_with_profit(spark, root), fixed))


def ledger_by_branch_month(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger amounts per branch, month and description."""
    branch = read_table(spark, root, "branch")
    entries = ledger.ledger_entries(marts.fact_sales(spark, root), read_table(spark, root, "employee"), branch, policy)
    return ledger.ledger_by_branch_month(entries, branch)


def late_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales created a day or more after their order, per source."""
    return audits.late_sales_audit(read_table(spark, root, "landed_sales"))


def unfinished_sales(spark: SparkSession, root: str) -> DataFrame:
    """Value held up in sales that are not completed."""
    return audits.unfinished_sales(read_table(spark, root, "landed_sales"), read_table(spark, root, "product"))


def stock_cover(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 11, 20)) -> DataFrame:
    """Days that each product's stock will last at its rate of sale in the four weeks from ``first``."""
    return audits.stock_cover(read_table(spark, root, "landed_sales"), read_table(spark, root, "product"), first)


def check_landed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Copy faulty landed sales to a quarantine table and print how many rows break each rule; the landing stays as it is."""
    tables = (read_table(spark, root, t) for t in ("landed_sales", "product", "branch", "customers"))
    faulty = materialise(quality.faulty_sales(*tables), "quarantined-sales")
    faulty.select(F.explode("reasons").alias("rule")).groupBy("rule").count().orderBy("rule").show()
    return faulty


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Each promotion's day against quiet days before it."""
    tables = (read_table(spark, root, t) for t in ("landed_sales", "product", "promotions"))
    return audits.promotion_uplift(*tables)


def branch_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Shift hours against sales per branch and day."""
    return audits.branch_staffing(read_table(spark, root, "employee_schedule"), marts.fact_sales(spark, root))


def staff_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Employees present and units sold per branch and hour."""
    return presence.staff_by_hour(read_table(spark, root, "employee_schedule"), marts.fact_sales(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten companions of each product."""
    return audits.products_bought_together(marts.fact_sales(spark, root))


def forecast_branch_demand(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 11, 20)) -> DataFrame:
    """Daily units per branch for four weeks, forecast from the sales before them."""
    checkpoint_root(spark)
    return forecast.forecast_branch_demand(marts.fact_sales(spark, root), read_table(spark, root, "promotions"), start)


def sales_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per day, and answer each day, each month and the year 2025 from the summaries."""
    target = f"{new_work_dir(spark, 'percentiles')}/daily_summaries"
    files.replace_table(spark, percentiles.daily_summaries(marts.fact_sales(spark, root)), target)
    return percentiles.percentiles(files.read_folder(spark, target), percentiles.spans_of(F.col("day"), 2025))
