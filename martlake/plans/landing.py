"""Upkeep of the landing and its catalog: compaction by month, employee history, named views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.operators.dimensions import conform_dimension, decoded_sql
from martlake.operators.feeds import typed_sales
from martlake.plans import marts
from martlake.plans.feeds import UPSERT_LANDED_SALES_SQL, messages
from martlake.schemas import DIMENSIONS, LANDING
from martlake.session import new_work_dir
from martlake.sinks import files, monthly
from martlake.sources.tables import read_table

def copy_landing(spark: SparkSession, root: str, name: str) -> str:
    """A copy of the landed sales in a fresh folder, for jobs that change the landing."""
    landing = f"{new_work_dir(spark, name)}/landed_sales"
    read_table(spark, root, "landed_sales").write.parquet(landing)
    return landing


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed sales, rewritten into few files per order month."""
    landing = copy_landing(spark, root, "compact")
    monthly.compact(spark, landing)
    return monthly.read_by_month(spark, landing)


def merge_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into a landing of each sale's latest version, and tell what happened to each month."""
    landing = f"{new_work_dir(spark, 'merge-months')}/landed_sales"
    monthly.collapse(spark, landing, read_table(spark, root, "landed_sales"))
    return monthly.merge_report(spark, landing, typed_sales(messages(spark, root), keep_meta=True))


def employee_versions(employee: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each employee with its period of validity.

    The table's row comes first, then the messages by broker time; of
    messages at one time the last offset counts, and a version equal to the
    one before it is dropped.
    """
    columns = DIMENSIONS["employee"].names
    updates = conform_dimension(feed, "employee", keep_meta=True).filter("id IS NOT NULL")
    updates = updates.groupBy("id", "msg_time").agg(F.max_by(F.struct(*columns), "msg_offset").alias("row")).select("msg_time", "row")
    first = employee.select(F.lit(None).cast("timestamp").alias("msg_time"), F.struct(*columns).alias("row"))
    by_time = Window.partitionBy("row.id").orderBy(F.col("msg_time").asc_nulls_first())
    changed = (
        first.unionByName(updates).withColumn("before", F.lag("row").over(by_time))
        .filter(F.col("before").isNull() | ~F.col("row").eqNullSafe(F.col("before")))
    )
    until = F.lead("msg_time").over(by_time)
    return changed.select(
        "row.*", F.row_number().over(by_time).alias("version"), F.col("msg_time").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all employees and return it; a malformed message fails the job before it writes."""
    target = f"{new_work_dir(spark, 'history')}/employee_history"
    files.replace_table(spark, employee_versions(read_table(spark, root, "employee"), messages(spark, root)), target)
    return files.read_folder(spark, target)


def payroll(history: DataFrame, first: dt.date, months: int) -> DataFrame:
    """The salary of every employee on each payday, as the version in force that day has it.

    Paydays are the first of ``months`` months from ``first``.  Each version
    lists the paydays in its own period, so no table of dates is joined.
    """
    start, last = F.lit(first), F.add_months(F.lit(first), months - 1)
    # The first payday at or after the start of the version, and the last one before its end.
    begins = F.to_date("valid_from")
    next_month = F.add_months(F.trunc("valid_from", "month"), 1)
    from_ = F.when(F.col("valid_from") == F.trunc("valid_from", "month").cast("timestamp"), begins).otherwise(next_month)
    until = F.trunc(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), "month")
    # Both ends skip NULLs: such a version is open on that side.
    from_, until = F.greatest(from_, start), F.least(until, last)
    paydays = F.when(from_ <= until, F.sequence(from_, until, F.expr("INTERVAL 1 MONTH")))
    return history.filter("active").select(F.explode(paydays).alias("date"), F.col("id").alias("employee_id"), "version", "branch_id", "name", "salary")


def payroll_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Salaries on the paydays of 2025 and 2026."""
    history = employee_versions(read_table(spark, root, "employee"), messages(spark, root))
    return payroll(history, dt.date(2025, 1, 1), 24)


def _landed(table: str) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, root: read_table(spark, root, table)


VIEWS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "tbl_sales": _landed("landed_sales"),
    "tbl_product": _landed("product"),
    "tbl_promotions": _landed("promotions"),
    "tbl_branch": _landed("branch"),
    "tbl_employee": _landed("employee"),
    "tbl_customers": _landed("customers"),
    "fact_sales": marts.fact_sales,
    "fact_employee": marts.fact_employee,
    "sum_transactions": marts.sum_transactions,
}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Make the landed and derived tables readable by name in the session's SQL."""
    for name, table in VIEWS.items():
        table(spark, root).createOrReplaceTempView(name)
    return list(VIEWS)


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """A row per column: rows, NULLs and about how many different values, in one pass over the table."""
    profiles = [
        F.struct(
            F.lit(name).alias("view_name"), F.lit(column).alias("column_name"), F.lit(i).alias("position"),
            F.count("*").alias("row_count"), (F.count("*") - F.count(F.col(f"`{column}`"))).alias("null_count"),
            F.approx_count_distinct(F.col(f"`{column}`"), 0.02).alias("distinct_count"),
        )
        for i, column in enumerate(table.columns, start=1)
    ]
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def catalog_named_views(spark: SparkSession, root: str) -> DataFrame:
    """Register all views and profile every column of each."""
    return reduce(DataFrame.unionByName, (profile_columns(spark.table(v), v) for v in register_views(spark, root)))


# Reference SQL (DuckDB dialect): the collapsed landing, the merged one, and each month's rows in both.
_ROW = ", ".join(LANDING.names)
MERGE_SALES_BY_MONTH_SQL = f"""
WITH old AS (
  SELECT {_ROW} FROM landed_sales WHERE id IS NULL
  UNION ALL
  SELECT {_ROW} FROM (SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY coalesce(modified_at, created_at) DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM landed_sales WHERE id IS NOT NULL) WHERE rn = 1),
new AS (SELECT {_ROW} FROM ({UPSERT_LANDED_SALES_SQL.replace("FROM landed_sales", "FROM old")})),
changed AS (
  (SELECT * FROM old EXCEPT ALL SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT ALL SELECT * FROM old)),
months AS (
  SELECT order_date, 1 AS b, 0 AS a, 0 AS c FROM old UNION ALL SELECT order_date, 0, 1, 0 FROM new UNION ALL SELECT order_date, 0, 0, 1 FROM changed)
SELECT strftime(timezone('UTC', order_date), '%Y-%m') AS order_month, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after,
       sum(c) > 0 AS rewritten
FROM months GROUP BY 1"""

# Versions of each employee: the table's row, then the messages by time, without those equal to the one before.
_EMPLOYEE = ", ".join(DIMENSIONS["employee"].names)
EMPLOYEE_HISTORY_SQL = f"""
WITH known AS (
  SELECT {_EMPLOYEE}, CAST(NULL AS TIMESTAMPTZ) AS t FROM employee
  UNION ALL
  SELECT {_EMPLOYEE}, msg_time FROM (
    SELECT *, row_number() OVER (PARTITION BY id, msg_time ORDER BY msg_offset DESC) AS rn FROM ({decoded_sql("employee")}) WHERE id IS NOT NULL)
  WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER by_time AS rn, lag(row({_EMPLOYEE})) OVER by_time AS before
  FROM known WINDOW by_time AS (PARTITION BY id ORDER BY t NULLS FIRST))
SELECT {_EMPLOYEE}, CAST(row_number() OVER by_time AS INTEGER) AS version, t AS valid_from, lead(t) OVER by_time AS valid_to,
       lead(t) OVER by_time IS NULL AS is_current
FROM compared WHERE rn = 1 OR row({_EMPLOYEE}) IS DISTINCT FROM before
WINDOW by_time AS (PARTITION BY id ORDER BY t NULLS FIRST)"""
PAYROLL_IN_FORCE_SQL = f"""
SELECT CAST(timezone('UTC', p.payday) AS DATE) AS date, h.id AS employee_id, h.version, h.branch_id, h.name, h.salary
FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00', INTERVAL 1 MONTH)) AS payday) p
JOIN ({EMPLOYEE_HISTORY_SQL}) h
  ON (h.valid_from IS NULL OR h.valid_from <= p.payday) AND (h.valid_to IS NULL OR h.valid_to > p.payday)
WHERE h.active"""
