"""Staff by hour: hand-computed shifts, and whole tables against a count of every minute."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from martlake.operators import presence
from martlake.plans import reports
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql

DAY = dt.date(2025, 3, 8)


def test_overnight_and_overlapping_shifts(spark):
    shifts = [
        (1, 7, "22:30-00:15"), (1, 7, " 22:40-23:00 "), (1, 8, "22:00-22:30"), (None, 8, "09:59-10:01"),
        (1, 9, "8"), (1, 9, "24:00-08:00"), (1, None, "08:00-16:00"), (1, 9, None),
    ]
    schedule = B.table(spark, "employee_schedule", [
        dict(id=i, branch_id=b, employee_id=e, date=DAY, jam_shift=s) for i, (b, e, s) in enumerate(shifts)
    ] + [dict(id=99, branch_id=1, employee_id=9, date=None, jam_shift="08:00-16:00")])
    fact = spark.createDataFrame(
        [(1, B.ts("2025-03-08 22:59:59"), 3), (1, B.ts("2025-03-08 22:00:00"), None), (2, B.ts("2025-03-08 05:10:00"), None), (None, None, 4)],
        "branch_id long, order_date timestamp, quantity int",
    )
    found = {(r[0], r[1] and (r[1].day, r[1].hour)): tuple(r)[2:] for r in presence.staff_by_hour(schedule, fact).collect()}
    assert found == {
        (1, (8, 22)): (2, 1, 60, 3), (1, (8, 23)): (1, 1, 60, None), (1, (9, 0)): (1, 1, 15, None),
        (None, (8, 9)): (1, 1, 1, None), (None, (8, 10)): (1, 1, 1, None), (2, (8, 5)): (0, 0, 0, None), (None, None): (0, 0, 0, 4),
    }


def test_a_shift_around_the_clock(spark):
    schedule = B.table(spark, "employee_schedule", [dict(id=1, branch_id=1, employee_id=1, date=DAY, jam_shift="10:20-10:20")])
    hours = presence.minutes_present(schedule).selectExpr("bit_count(minutes)").collect()
    assert sorted(r[0] for r in hours) == [20, 40] + [60] * 23


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_by_hour_matches_its_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    assert check_against_sql(reports.staff_by_hour(spark, root), root, presence.STAFF_BY_HOUR_SQL) > 0
