"""Reports that watch the landing: late arrivals, unfinished sales, promotions, staffing and companions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.facts import SUCCESS, completed
from martlake.operators.versions import latest_by_key

WALK_IN_CUSTOMER = 1
COMPANIONS = 10
BASELINE_WEEKS = 4


def late_sales_audit(sales: DataFrame) -> DataFrame:
    """Per source (the sale id before its first hyphen): rows landed, and those created a day or more after the order.

    Rows are counted per id first, so that the distinct late sales of a large
    source need no second pass.
    """
    # Microseconds, since whole days are full periods of 24 hours.
    days = F.expr("(unix_micros(created_at) - unix_micros(order_date)) div 86400000000")
    late = F.when(days >= 1, days)
    per_id = sales.select("id", late.alias("late")).groupBy("id").agg(
        F.count("*").alias("landed_rows"), F.count("late").alias("late_rows"), F.max("late").alias("max_days_late")
    )
    return per_id.groupBy(F.substring_index("id", "-", 1).alias("source_prefix")).agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count(F.when((F.col("late_rows") > 0) & F.col("id").isNotNull(), 1)).alias("late_sales"),
        F.max("max_days_late").alias("max_days_late"),
    )


def current_sales(sales: DataFrame) -> DataFrame:
    """The latest version of each sale id, and every row without an id, with the columns that tell versions apart."""
    version = F.coalesce("modified_at", "created_at")
    ties = ["order_status", "payment_status", "shipping_status", "order_date", "branch_id", "product_id", "quantity"]
    columns = ["id", *ties]
    versions = sales.select(*columns, version.alias("version"))
    latest = latest_by_key(versions, "id", [F.col("version"), *map(F.col, ties)], columns)
    return latest.unionByName(versions.filter("id IS NULL").select(*columns))


def unfinished_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Units and value held up in sales that are not completed, per branch and statuses.

    Of each sale id only the latest version counts; every row without an id does.
    """
    current = current_sales(sales)
    done = (
        F.col("order_status").eqNullSafe(SUCCESS) & F.col("payment_status").eqNullSafe(SUCCESS)
        & (F.col("shipping_status").isNull() | (F.col("shipping_status") == SUCCESS))
    )
    groups = ["branch_id", "order_status", "payment_status", "shipping_status"]
    by_product = current.filter(~done).groupBy(*groups, "product_id").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.min("order_date").alias("oldest_order")
    )
    prices = product.select(F.col("id").alias("product_id"), "price")
    return by_product.join(prices, "product_id", "left").groupBy(*groups).agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("value"), F.min("oldest_order").alias("oldest_order"),
    )


def stock_cover(sales: DataFrame, product: DataFrame, first: dt.date, days: int = 28) -> DataFrame:
    """How long each product's stock lasts at its rate of sale over ``days`` days from ``first``.

    Repeated and updated sales count once, in their latest version.  The days
    left are NULL without a stock figure or a sale.
    """
    day = F.to_date("order_date")
    sold = (
        completed(current_sales(sales)).filter((day >= F.lit(first)) & (day < F.date_add(F.lit(first), days)))
        .groupBy("product_id").agg(F.sum("quantity").alias("unit_sold"))
    )
    units = F.coalesce("unit_sold", F.lit(0))
    return product.join(sold, F.col("id") == F.col("product_id"), "left").select(
        F.col("id").alias("product_id"), "product_name", "stock", units.alias("unit_sold"),
        (F.col("stock") * F.lit(float(days)) / F.nullif(units, F.lit(0).cast("long"))).alias("days_left"),
    )


def promotion_uplift(sales: DataFrame, product: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each promotion's day against the same weekday in the four weeks before, promoted days left out."""
    day = F.to_date("order_date")
    sold = completed(sales).groupBy(day.alias("day"), "product_id").agg(F.sum("quantity").alias("units"))
    days = sold.join(product.select(F.col("id").alias("product_id"), "price"), "product_id", "left").groupBy("day").agg(
        F.sum("units").alias("unit_sold"), F.sum(F.col("units") * F.col("price")).alias("gmv")
    )
    weeks = promotions.select(F.col("id").alias("promotion_id"), F.explode(F.sequence(F.lit(1), F.lit(BASELINE_WEEKS))).alias("week"), "time")
    quiet = days.join(promotions.select(F.col("time").alias("day")), "day", "left_anti")
    baseline = (
        weeks.select("promotion_id", F.expr("date_sub(time, 7 * week)").alias("day")).join(quiet, "day").groupBy("promotion_id")
        .agg(F.avg("unit_sold").alias("baseline_units"), F.avg("gmv").alias("baseline_gmv"))
    )
    gain = (F.col("gmv") - F.col("baseline_gmv")) * 100 / F.nullif("baseline_gmv", F.lit(0.0))
    return (
        promotions.select(F.col("id").alias("promotion_id"), "event_name", "disc", F.col("time").alias("day"))
        .join(days, "day", "left").join(baseline, "promotion_id", "left")
        .select(
            "promotion_id", "event_name", "disc", "day", "unit_sold", "gmv", (F.col("gmv") * F.col("disc") / 100).alias("discount"),
            "baseline_units", "baseline_gmv", gain.alias("uplift_percent"),
        )
    )


def shift_hours(text: Column) -> Column:
    """Hours of a shift: ``HH:mm-HH:mm`` (overnight if it ends no later than it starts) or a bare number."""
    clean = F.trim(text)
    times = r"^([01]?\d|2[0-4]):([0-5]\d)\s*-\s*([01]?\d|2[0-4]):([0-5]\d)$"
    part = [F.regexp_extract(clean, times, i).try_cast("int") for i in range(1, 5)]
    minutes = part[2] * 60 + part[3] - part[0] * 60 - part[1]
    return F.when(clean.rlike(times), F.when(minutes > 0, minutes).otherwise(minutes + 1440) / 60).when(
        clean.rlike(r"^\d+(\.\d+)?$"), clean.try_cast("double")
    )


def branch_staffing(schedule: DataFrame, fact: DataFrame) -> DataFrame:
    """Scheduled staff and shift hours against sales, per branch and day with either."""
    shifts = schedule.groupBy("branch_id", "date").agg(
        F.count_distinct("employee_id").alias("employees"), F.sum(shift_hours(F.col("jam_shift"))).alias("shift_hours")
    )
    sold = fact.groupBy("branch_id", F.to_date("order_date").alias("date")).agg(
        F.sum("quantity").alias("unit_sold"), F.sum("amount").alias("amount")
    )
    same = shifts["branch_id"].eqNullSafe(sold["branch_id"]) & shifts["date"].eqNullSafe(sold["date"])
    return shifts.join(sold, same, "full").select(
        F.coalesce(shifts["branch_id"], sold["branch_id"]).alias("branch_id"), F.coalesce(shifts["date"], sold["date"]).alias("date"),
        F.coalesce("employees", F.lit(0)).alias("employees"), "shift_hours", "unit_sold", "amount",
        (F.col("amount") / F.nullif("shift_hours", F.lit(0.0))).alias("amount_per_hour"),
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """For each product the ten others that most of its buyers also bought.

    The walk-in customer stands for many people and is left out, so a
    customer's basket of distinct products is small and pairing it is cheap;
    pair counts are summed before the shuffle.  A pair is counted under its
    lower id and listed for both products afterwards, so that tasks hold and
    shuffle each pair once.
    """
    bought = fact.filter(
        F.col("product_id").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER)
    ).select("customer_id", "product_id").distinct()
    counted = bought.join(bought.select("customer_id", F.col("product_id").alias("companion_id")), "customer_id").filter(
        "product_id < companion_id"
    ).groupBy("product_id", "companion_id").agg(F.count("*").alias("shared_customers"))
    both_ways = F.stack(F.lit(2), "product_id", "companion_id", "companion_id", "product_id")
    pairs = counted.select(both_ways.alias("product_id", "companion_id"), "shared_customers")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "companion_id"))
    top = pairs.withColumn("place", place).filter(F.col("place") <= COMPANIONS)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("customers"))
    lift = F.col("shared_customers") * F.col("customers") / (F.col("buyers") * F.col("companion_buyers"))
    return (
        top.join(buyers, "product_id")
        .join(buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("companion_buyers")), "companion_id")
        .join(F.broadcast(everyone), F.lit(True))
        .select("product_id", "companion_id", "place", "shared_customers", lift.alias("lift"))
    )


# Reference SQL (DuckDB dialect).
_DONE = "order_status = 2 AND payment_status = 2 AND (shipping_status = 2 OR shipping_status IS NULL)"
LATE_SALES_AUDIT_SQL = """
WITH d AS (
  SELECT id, CASE WHEN id IS NULL THEN NULL ELSE split_part(id, '-', 1) END AS source_prefix,
         CASE WHEN epoch_us(created_at) - epoch_us(order_date) >= 86400000000
              THEN (epoch_us(created_at) - epoch_us(order_date)) // 86400000000 END AS late
  FROM landed_sales)
SELECT source_prefix, count(*) AS landed_rows, count(late) AS late_rows,
       count(DISTINCT CASE WHEN late IS NOT NULL THEN id END) AS late_sales, max(late) AS max_days_late
FROM d GROUP BY 1"""
UNFINISHED_SALES_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(modified_at, created_at) DESC NULLS LAST,
    order_status DESC NULLS LAST, payment_status DESC NULLS LAST, shipping_status DESC NULLS LAST, order_date DESC NULLS LAST,
    branch_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn FROM landed_sales)
SELECT branch_id, order_status, payment_status, shipping_status, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price) AS BIGINT) AS value, min(order_date) AS oldest_order
FROM v LEFT JOIN product p ON p.id = v.product_id
WHERE (rn = 1 OR v.id IS NULL) AND ({_DONE}) IS NOT TRUE GROUP BY ALL"""
STOCK_COVER_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(modified_at, created_at) DESC NULLS LAST,
    order_status DESC NULLS LAST, payment_status DESC NULLS LAST, shipping_status DESC NULLS LAST, order_date DESC NULLS LAST,
    branch_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn FROM landed_sales),
s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS n FROM v WHERE (rn = 1 OR id IS NULL) AND {_DONE}
        AND CAST(timezone('UTC', order_date) AS DATE) BETWEEN DATE '2025-11-20' AND DATE '2025-12-17' GROUP BY 1)
SELECT p.id AS product_id, product_name, stock, coalesce(n, 0) AS unit_sold, stock * 28 / nullif(n, 0) AS days_left
FROM product p LEFT JOIN s ON s.product_id = p.id"""
PROMOTION_UPLIFT_SQL = f"""
WITH days AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS day, sum(quantity) AS unit_sold, sum(quantity * price) AS gmv
  FROM landed_sales s LEFT JOIN product p ON p.id = s.product_id WHERE {_DONE} GROUP BY 1),
base AS (
  SELECT m.id, avg(unit_sold) AS baseline_units, avg(gmv) AS baseline_gmv FROM promotions m, days d
  WHERE d.day IN (m.time - 7, m.time - 14, m.time - 21, m.time - 28)
    AND d.day NOT IN (SELECT time FROM promotions WHERE time IS NOT NULL) GROUP BY 1)
SELECT m.id AS promotion_id, event_name, disc, m.time AS day, CAST(unit_sold AS BIGINT) AS unit_sold, CAST(gmv AS BIGINT) AS gmv,
       CAST(gmv * disc AS DOUBLE) / 100 AS discount, baseline_units, baseline_gmv,
       (gmv - baseline_gmv) * 100 / nullif(baseline_gmv, 0) AS uplift_percent
FROM promotions m LEFT JOIN days ON days.day = m.time LEFT JOIN base ON base.id = m.id"""


def _staffing_sql() -> str:
    from martlake.operators.facts import FACT_SALES_SQL

    time = "(CAST(regexp_extract(trim(jam_shift), '^(\\d+):(\\d+)-(\\d+):(\\d+)$', {}) AS INTEGER) * 60 + CAST(regexp_extract(trim(jam_shift), '^(\\d+):(\\d+)-(\\d+):(\\d+)$', {}) AS INTEGER))"
    start, end = time.format(1, 2), time.format(3, 4)
    return f"""
WITH s AS (
  SELECT branch_id, date, count(DISTINCT employee_id) AS employees,
         sum(CASE WHEN regexp_matches(trim(jam_shift), '^\\d+:\\d+-\\d+:\\d+$')
                  THEN ({end} - {start} + CASE WHEN {end} <= {start} THEN 1440 ELSE 0 END) / 60.0
                  ELSE TRY_CAST(trim(jam_shift) AS DOUBLE) END) AS shift_hours
  FROM employee_schedule GROUP BY 1, 2),
f AS (SELECT branch_id, CAST(timezone('UTC', order_date) AS DATE) AS date, CAST(sum(quantity) AS BIGINT) AS unit_sold,
             CAST(sum(amount) AS BIGINT) AS amount FROM ({FACT_SALES_SQL}) GROUP BY 1, 2)
SELECT coalesce(s.branch_id, f.branch_id) AS branch_id, coalesce(s.date, f.date) AS date, coalesce(employees, 0) AS employees,
       shift_hours, unit_sold, amount, amount / nullif(shift_hours, 0) AS amount_per_hour
FROM s FULL JOIN f ON s.branch_id IS NOT DISTINCT FROM f.branch_id AND s.date IS NOT DISTINCT FROM f.date"""


BRANCH_STAFFING_SQL = _staffing_sql()


def _bought_together_sql() -> str:
    from martlake.operators.facts import FACT_SALES_SQL

    return f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({FACT_SALES_SQL})
           WHERE customer_id <> 1 AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_customers
      FROM b x JOIN b y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, companion_id) AS place FROM p)
SELECT r.product_id, companion_id, CAST(place AS INTEGER) AS place, shared_customers,
       shared_customers * (SELECT count(DISTINCT customer_id) FROM b) / (n.buyers * m.buyers) AS lift
FROM r JOIN n ON n.product_id = r.product_id JOIN n m ON m.product_id = companion_id WHERE place <= 10"""


PRODUCTS_BOUGHT_TOGETHER_SQL = _bought_together_sql()
