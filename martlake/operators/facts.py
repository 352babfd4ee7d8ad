"""The sales fact and the employee fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.money import net_amount
from martlake.schemas import FACT_SALES, SALES_FIELDS

SUCCESS = 2


def is_completed() -> Column:
    """Whether a sale's order and payment succeeded and its shipping succeeded or does not apply."""
    return (
        (F.col("order_status") == SUCCESS)
        & (F.col("payment_status") == SUCCESS)
        & ((F.col("shipping_status") == SUCCESS) | F.col("shipping_status").isNull())
    )


def completed(sales: DataFrame) -> DataFrame:
    return sales.filter(is_completed())


def fact_sales(
    sales: DataFrame,
    product: DataFrame,
    promotions: DataFrame,
    extra_product_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Completed sales with product details, the day's promotion and the net amount.

    Every landed row counts, repeats included.  The product is matched on its
    id and every promotion dated on the order's UTC calendar date is attached,
    so a day with two promotions yields two rows per sale.  ``amount`` is
    price x quantity less the discount percent, truncated toward zero.

    ``extra_product_columns`` carries further product columns (the finance
    reports need ``profit``) so that downstream jobs need not join again.
    """
    products = product.select(
        F.col("id").alias("_product_id"),
        F.col("product_name"),
        F.col("category").alias("product_category"),
        F.col("sub_category").alias("sub_category_product"),
        F.col("price"),
        *[F.col(c) for c in extra_product_columns],
    )
    promos = promotions.filter(F.col("time").isNotNull()).select(
        F.col("time").alias("_promo_date"),
        F.col("disc"),
        F.col("event_name").alias("disc_name"),
    )
    joined = (
        completed(sales.select(*SALES_FIELDS))
        .withColumn("_order_day", F.to_date("order_date"))
        .join(products, F.col("product_id") == F.col("_product_id"), "left")
        .join(promos, F.col("_order_day") == F.col("_promo_date"), "left")
    )
    return joined.select(
        *[F.col(f.name) for f in FACT_SALES.fields if f.name != "amount"],
        net_amount().alias("amount"),
        *[F.col(c) for c in extra_product_columns],
    )


def fact_employee(employee: DataFrame) -> DataFrame:
    """Employees whose active flag is true, all columns unchanged; NULL counts as inactive."""
    return employee.filter(F.col("active") == F.lit(True))


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the DataFrame plans.  ``FACT_CTE`` is the fact with the product's
# profit beside it, for reuse by the ledger and finance statements.
FACT_CTE = """
fact AS (
  SELECT s.id, s.product_id, s.customer_id, s.branch_id, s.quantity, s.payment_method,
         s.order_date, s.order_status, s.payment_status, s.shipping_status,
         s.is_online_transaction, s.delivery_fee, s.is_free_delivery_fee,
         s.created_at, s.modified_at,
         p.product_name, p.category AS product_category, p.sub_category AS sub_category_product,
         p.price, pr.disc, pr.event_name AS disc_name,
         CAST((CAST(p.price AS HUGEINT) * s.quantity * (100 - coalesce(pr.disc, 0))) // 100 AS BIGINT) AS amount,
         p.profit
  FROM landed_sales s
  LEFT JOIN product p ON s.product_id = p.id
  LEFT JOIN promotions pr ON CAST(timezone('UTC', s.order_date) AS DATE) = pr.time
  WHERE s.order_status = 2 AND s.payment_status = 2
    AND (s.shipping_status = 2 OR s.shipping_status IS NULL)
)"""

FACT_SALES_SQL = f"""
WITH {FACT_CTE}
SELECT * EXCLUDE (profit) FROM fact
"""

FACT_EMPLOYEE_SQL = """
SELECT * FROM employee WHERE active
"""
