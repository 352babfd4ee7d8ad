"""Data-quality reports over the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schedule_conflicts(schedule: DataFrame, employee: DataFrame) -> DataFrame:
    """Schedule rows whose day name is not the weekday of their date, or whose
    branch is not the scheduled employee's branch.

    The day name is compared without case or surrounding spaces; a row with
    no date, no day name or an unknown employee is not judged on that point.
    """
    staff = employee.select(F.col("id").alias("employee_id"), F.col("branch_id").alias("employee_branch_id"))
    weekday = F.date_format("date", "EEEE")
    day_mismatch = F.coalesce(F.lower(F.trim(F.col("day"))) != F.lower(weekday), F.lit(False))
    branch_mismatch = F.coalesce(F.col("branch_id") != F.col("employee_branch_id"), F.lit(False))
    return (
        schedule.join(staff, "employee_id", "left")
        .select(
            "id", "employee_id", "branch_id", "employee_branch_id", "day", "date",
            weekday.alias("weekday"), day_mismatch.alias("day_mismatch"), branch_mismatch.alias("branch_mismatch"),
        )
        .filter(F.col("day_mismatch") | F.col("branch_mismatch"))
    )


def known(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` with a flag ``known_<key>``: whether the key is an id of ``table``."""
    ids = table.select(F.col("id").alias("known_id")).distinct()
    return rows.join(ids, F.col(key) == F.col("known_id"), "left").withColumn(f"known_{key}", F.col("known_id").isNotNull()).drop("known_id")


def faulty_sales(sales: DataFrame, product: DataFrame, branch: DataFrame, customers: DataFrame) -> DataFrame:
    """Landed rows that would distort reports, unchanged, with the names of all rules that they break."""
    rows = known(known(known(sales, "product_id", product), "branch_id", branch), "customer_id", customers)
    rules = {
        "no_id": "id IS NULL",
        "no_product": "NOT known_product_id",
        "no_branch": "NOT known_branch_id",
        "no_customer": "NOT known_customer_id",
        "no_quantity": "quantity IS NULL OR quantity < 1",
        "bad_code": "order_status NOT IN (1, 2) OR payment_status NOT IN (1, 2, 3) OR shipping_status NOT IN (1, 2, 3) OR payment_method NOT IN (1, 2, 3, 4)",
        "store_delivery": "NOT is_online_transaction AND (shipping_status IS NOT NULL OR is_free_delivery_fee IS NOT NULL OR delivery_fee <> 0)",
        "bad_time": "order_date IS NULL OR created_at < order_date OR modified_at < created_at",
    }
    reasons = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]))
    return rows.select(*sales.columns, reasons.alias("reasons")).filter(F.size("reasons") > 0)


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.
SCHEDULE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT s.id, s.employee_id, s.branch_id, e.branch_id AS employee_branch_id, s.day, s.date,
         dayname(s.date) AS weekday,
         coalesce(lower(trim(s.day)) <> lower(dayname(s.date)), false) AS day_mismatch,
         coalesce(s.branch_id <> e.branch_id, false) AS branch_mismatch
  FROM employee_schedule s LEFT JOIN employee e ON s.employee_id = e.id)
WHERE day_mismatch OR branch_mismatch
"""
FAULTY_SALES_SQL = """
SELECT * FROM (
  SELECT s.*, list_filter([
    CASE WHEN id IS NULL THEN 'no_id' END,
    CASE WHEN product_id IS NULL OR NOT EXISTS (FROM product p WHERE p.id = s.product_id) THEN 'no_product' END,
    CASE WHEN branch_id IS NULL OR NOT EXISTS (FROM branch b WHERE b.id = s.branch_id) THEN 'no_branch' END,
    CASE WHEN customer_id IS NULL OR NOT EXISTS (FROM customers c WHERE c.id = s.customer_id) THEN 'no_customer' END,
    CASE WHEN coalesce(quantity, 0) < 1 THEN 'no_quantity' END,
    CASE WHEN coalesce(order_status, 1) NOT BETWEEN 1 AND 2 OR coalesce(payment_status, 1) NOT BETWEEN 1 AND 3
           OR coalesce(shipping_status, 1) NOT BETWEEN 1 AND 3 OR coalesce(payment_method, 1) NOT BETWEEN 1 AND 4 THEN 'bad_code' END,
    CASE WHEN is_online_transaction = false
          AND (shipping_status IS NOT NULL OR is_free_delivery_fee IS NOT NULL OR coalesce(delivery_fee, 0) <> 0) THEN 'store_delivery' END,
    CASE WHEN order_date IS NULL OR created_at < order_date OR modified_at < created_at THEN 'bad_time' END
  ], lambda x: x IS NOT NULL) AS reasons FROM landed_sales s)
WHERE len(reasons) > 0"""
