"""Customer reports: monthly retention and recency-frequency-monetary segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.policy import DEFAULT_POLICY, Policy


def customers_retention(fact: DataFrame) -> DataFrame:
    """Share of a month's buyers who buy again in the next calendar month.

    Distinct (customer, month) pairs are formed first, which bounds every
    customer's group by the number of months, however hot the customer; a
    ``lead`` over each customer's months then tells whether the next calendar
    month follows, so no self-join is needed.
    """
    pairs = fact.select(
        F.col("customer_id"), F.date_trunc("month", F.col("order_date")).alias("bulan")
    ).distinct()
    following = F.lead("bulan").over(Window.partitionBy("customer_id").orderBy("bulan"))
    flagged = pairs.withColumn(
        "retained",
        F.when(
            F.col("customer_id").isNotNull() & (following == F.add_months(F.col("bulan"), 1)), 1
        ).otherwise(0),
    )
    per_month = flagged.groupBy("bulan").agg(
        F.count("customer_id").alias("total_customers"),
        F.sum("retained").cast("long").alias("retained_customers"),
    )
    return per_month.select(
        "bulan",
        "total_customers",
        "retained_customers",
        (F.col("retained_customers") * 100.0 / F.nullif(F.col("total_customers"), F.lit(0)))
        .cast("double")
        .alias("retention_rate_percent"),
    )


def rfm_segmented(fact: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Segment customers by recency, frequency and monetary value of recent completed sales.

    Rows dated on or after ``as_of - lookback_days`` are aggregated per sale
    customer id before the customer table is joined, so the walk-in customer
    never concentrates raw rows in one task.  Unknown customers then merge
    into one group with a NULL id and name.  The thresholds are the ceilings
    of the mean frequency and mean monetary value over groups, computed in
    one scalar subquery.
    """
    as_of = F.lit(policy.as_of)
    since = policy.as_of - dt.timedelta(days=policy.lookback_days)
    recent = fact.filter(F.to_date("order_date") >= F.lit(since))
    per_sale_customer = recent.groupBy("customer_id").agg(
        F.count("id").alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.max("order_date").alias("last_ts"),
    )
    people = customers.select(F.col("id").alias("_cid"), F.col("name"))
    groups = (
        per_sale_customer.join(people, F.col("customer_id") == F.col("_cid"), "left")
        .groupBy(F.col("_cid").alias("customer_id"), F.col("name"))
        .agg(
            F.sum("frequency").cast("long").alias("frequency"),
            F.sum("monetary").alias("monetary"),
            F.to_date(F.max("last_ts")).alias("last_order"),
        )
        .withColumn("recency", F.datediff(as_of, F.col("last_order")))
    )
    # Both thresholds come from one scalar subquery, evaluated once.  It takes every measure
    # of the groups, so that it shares their scan of the fact instead of making its own.
    cuts = groups.select(
        F.struct(
            F.ceil(F.avg("frequency")).alias("f"), F.ceil(F.avg("monetary")).alias("m"), F.max("last_order").alias("last_order")
        )
    ).scalar()
    groups = groups.withColumn("_cuts", cuts)
    f_cut, m_cut = F.col("_cuts.f"), F.col("_cuts.m")
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    # The first rule that holds names the segment.
    segment = (
        F.when((r <= 30) & (f >= f_cut) & (m >= m_cut), "Perfect Customers")
        .when((f >= f_cut) & (m >= m_cut), "Good Customers")
        .when((f >= f_cut) & (r >= 90), "Loyal But inactive")
        .when(f >= f_cut, "Loyal Customers")
        .when(m >= m_cut, "Big Spenders")
        .when((r <= 30) & (f == 1), "New Customers")
        .otherwise("Just Customers")
    )
    return groups.select(
        "customer_id",
        "name",
        F.col("recency").cast("int").alias("recency"),
        "frequency",
        "monetary",
        "last_order",
        segment.alias("segment"),
    )


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.
# Retention is stated as a self-join on the following month.
def _with_fact(body: str) -> str:
    from martlake.operators.facts import FACT_CTE

    return f"WITH {FACT_CTE},\n{body}"


CUSTOMERS_RETENTION_SQL = _with_fact("""
pairs AS (
  SELECT DISTINCT customer_id, timezone('UTC', date_trunc('month', timezone('UTC', order_date))) AS bulan FROM fact
),
months AS (SELECT DISTINCT bulan FROM pairs)
SELECT m.bulan,
       CAST(count(DISTINCT p.customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT n.customer_id) AS BIGINT) AS retained_customers,
       CAST(count(DISTINCT n.customer_id) * 100.0 / nullif(count(DISTINCT p.customer_id), 0) AS DOUBLE)
         AS retention_rate_percent
FROM months m
LEFT JOIN pairs p ON p.bulan IS NOT DISTINCT FROM m.bulan AND p.customer_id IS NOT NULL
LEFT JOIN pairs n ON n.customer_id = p.customer_id AND n.bulan = p.bulan + INTERVAL 1 MONTH
GROUP BY m.bulan
""")

RFM_SEGMENTED_SQL = _with_fact("""
g AS (
  SELECT c.id AS customer_id, c.name, count(f.id) AS frequency, CAST(sum(f.amount) AS BIGINT) AS monetary,
         CAST(max(timezone('UTC', f.order_date)) AS DATE) AS last_order
  FROM fact f LEFT JOIN customers c ON f.customer_id = c.id
  WHERE CAST(timezone('UTC', f.order_date) AS DATE) >= DATE '2025-12-31' - INTERVAL 120 DAY
  GROUP BY c.id, c.name
),
s AS (SELECT *, CAST(DATE '2025-12-31' - last_order AS INTEGER) AS recency FROM g),
t AS (SELECT ceil(avg(frequency)) AS fc, ceil(avg(monetary)) AS mc FROM g)
SELECT customer_id, name, recency, CAST(frequency AS BIGINT) AS frequency, monetary, last_order,
  CASE WHEN recency <= 30 AND frequency >= (SELECT fc FROM t) AND monetary >= (SELECT mc FROM t) THEN 'Perfect Customers'
       WHEN frequency >= (SELECT fc FROM t) AND monetary >= (SELECT mc FROM t) THEN 'Good Customers'
       WHEN frequency >= (SELECT fc FROM t) AND recency >= 90 THEN 'Loyal But inactive'
       WHEN frequency >= (SELECT fc FROM t) THEN 'Loyal Customers'
       WHEN monetary >= (SELECT mc FROM t) THEN 'Big Spenders'
       WHEN recency <= 30 AND frequency = 1 THEN 'New Customers'
       ELSE 'Just Customers' END AS segment
FROM s
""")
