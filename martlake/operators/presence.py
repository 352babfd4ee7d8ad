"""Staff present at each branch hour by hour, next to what the branch sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.facts import FACT_SALES_SQL

SHIFT = r"^([01]\d|2[0-3]):([0-5]\d)-([01]\d|2[0-3]):([0-5]\d)\z"


def minutes_present(schedule: DataFrame) -> DataFrame:
    """One row per branch, employee and hour of presence; the bits of ``minutes`` are the minutes of the hour.

    A shift ends on the next day unless its end is later than its start.  Shifts
    without a date, an employee or both times are left out.  Overlapping shifts
    set the same bits, so they need no sorting, and Spark merges them before the
    shuffle.
    """
    text = F.trim("jam_shift")
    hour, minute, end_hour, end_minute = (F.regexp_extract(text, SHIFT, i).try_cast("long") for i in range(1, 5))
    length = F.pmod(end_hour * 60 + end_minute - hour * 60 - minute, F.lit(1440))
    start = F.unix_date("date") * 1440 + hour * 60 + minute
    shifts = schedule.filter(text.rlike(SHIFT) & F.col("date").isNotNull() & F.col("employee_id").isNotNull()).select(
        "branch_id", "employee_id", start.alias("start"), (start + F.when(length > 0, length).otherwise(1440)).alias("end")
    )
    hours = shifts.withColumn("hour", F.explode(F.expr("sequence(floor(start / 60), floor((end - 1) / 60))")))
    bits = F.expr("shiftleft(1L, int(least(end - hour * 60, 60))) - shiftleft(1L, int(greatest(start - hour * 60, 0)))")
    return hours.groupBy("branch_id", "employee_id", "hour").agg(F.bit_or(bits).alias("minutes"))


def staff_by_hour(schedule: DataFrame, fact: DataFrame) -> DataFrame:
    """Employees present and units sold, for each branch and hour with either.

    ``staff`` counts everyone present during the hour, ``peak_staff`` the most
    at one moment, and ``staff_minutes`` adds up their minutes.
    """
    at_minute = [F.sum(F.expr(f"shiftright(minutes, {m}) & 1")) for m in range(60)]
    staff = minutes_present(schedule).groupBy("branch_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour")).agg(
        F.count("*").alias("staff"), F.greatest(*at_minute).alias("peak_staff"), F.sum(F.bit_count("minutes")).alias("staff_minutes")
    )
    sold = fact.groupBy("branch_id", F.date_trunc("hour", "order_date").alias("hour")).agg(F.sum("quantity").alias("unit_sold"))
    same = staff["branch_id"].eqNullSafe(sold["branch_id"]) & staff["hour"].eqNullSafe(sold["hour"])
    return staff.join(sold, same, "full").select(
        *[F.coalesce(staff[key], sold[key]).alias(key) for key in ("branch_id", "hour")],
        *[F.coalesce(count, F.lit(0)).alias(count) for count in ("staff", "peak_staff", "staff_minutes")], "unit_sold",
    )


# Reference SQL (DuckDB dialect): lists every minute of every shift.
STAFF_BY_HOUR_SQL = rf"""
WITH t AS (
  SELECT branch_id, employee_id, date, regexp_extract(trim(jam_shift), '^([01]\d|2[0-3]):([0-5]\d)-([01]\d|2[0-3]):([0-5]\d)$', ['a', 'b', 'c', 'd']) AS p
  FROM employee_schedule WHERE date IS NOT NULL AND employee_id IS NOT NULL
    AND regexp_matches(trim(jam_shift), '^([01]\d|2[0-3]):[0-5]\d-([01]\d|2[0-3]):[0-5]\d$')),
s AS (SELECT branch_id, employee_id, date, CAST(p.a AS INTEGER) * 60 + CAST(p.b AS INTEGER) AS a, CAST(p.c AS INTEGER) * 60 + CAST(p.d AS INTEGER) AS b FROM t),
m AS (SELECT DISTINCT branch_id, employee_id, CAST(epoch(date) AS BIGINT) // 60 + unnest(range(a, CASE WHEN b > a THEN b ELSE b + 1440 END)) AS minute FROM s),
c AS (SELECT branch_id, minute, count(*) AS present FROM m GROUP BY ALL),
h AS (SELECT branch_id, minute // 60 AS hour, count(DISTINCT employee_id) AS staff FROM m GROUP BY ALL),
k AS (SELECT branch_id, minute // 60 AS hour, max(present) AS peak_staff, sum(present) AS staff_minutes FROM c GROUP BY ALL),
f AS (SELECT branch_id, date_trunc('hour', order_date) AS hour, sum(quantity) AS unit_sold FROM ({FACT_SALES_SQL}) GROUP BY ALL),
p AS (SELECT h.branch_id, to_timestamp(h.hour * 3600) AS hour, staff, peak_staff, staff_minutes
      FROM h JOIN k ON h.branch_id IS NOT DISTINCT FROM k.branch_id AND h.hour = k.hour)
SELECT coalesce(p.branch_id, f.branch_id) AS branch_id, coalesce(p.hour, f.hour) AS hour, coalesce(staff, 0) AS staff,
       coalesce(peak_staff, 0) AS peak_staff, CAST(coalesce(staff_minutes, 0) AS BIGINT) AS staff_minutes, CAST(unit_sold AS BIGINT) AS unit_sold
FROM p FULL JOIN f ON p.branch_id IS NOT DISTINCT FROM f.branch_id AND p.hour IS NOT DISTINCT FROM f.hour"""
