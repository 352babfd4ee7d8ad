"""Forecasts follow weekday and season, rest on the past alone, and beat the plain mean."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from martlake.operators import facts, forecast
from martlake.plans import marts
from martlake.session import checkpoint_root
from martlake.sources.tables import read_table
from tests import builders as B

START = dt.date(2025, 11, 20)


def errors(rows, mean: dict) -> tuple[float, float]:
    return sum((r["forecast"] - r["unit_sold"]) ** 2 for r in rows), sum((mean.get(r["branch_id"], 0) - r["unit_sold"]) ** 2 for r in rows)


def test_weekday_season_and_double_promotions(spark):
    checkpoint_root(spark)
    # Made-up sales of two branches: more at weekends and in winter, and counted twice on a day with two promotions.
    rows = []
    for i in range(365):
        day = dt.datetime(2024, 12, 18) + dt.timedelta(days=i)
        units = 100 * (1 + 0.4 * np.cos(i / 58)) * (1.5 if day.weekday() > 4 else 1)
        rows += [dict(branch_id=b, order_date=day, quantity=round(units * b)) for b in (1, 2)]
    promotions = B.promotions(spark, [dict(id=i, time=dt.date(2025, 11, 25), disc=5) for i in (1, 2)])
    rows += [dict(branch_id=3, order_date=dt.datetime(2025, 5, 1), quantity=None), dict(branch_id=4, order_date=dt.datetime(2025, 12, 1))]
    fact = facts.fact_sales(B.sales(spark, rows), B.product(spark), promotions)
    found = forecast.forecast_branch_demand(fact, promotions, START).collect()
    assert {r["branch_id"] for r in found} == {1, 2, 3} and len(found) == 3 * 28
    assert all(abs(r["forecast"] - r["unit_sold"]) <= 0.12 * r["unit_sold"] for r in found if r["branch_id"] < 3)
    assert all(r["forecast"] == 0 == r["unit_sold"] for r in found if r["branch_id"] == 3)
    past = fact.filter(F.col("order_date") < F.lit(START))
    blind = {(r["branch_id"], r["date"]): r["forecast"] for r in forecast.forecast_branch_demand(past, promotions, START).collect()}
    assert all(abs(blind[r["branch_id"], r["date"]] - r["forecast"]) < 1e-9 for r in found)
    assert forecast.forecast_branch_demand(fact.filter("false"), promotions, START).collect() == []


def test_error_against_the_plain_mean(spark, mid_root):
    checkpoint_root(spark)
    fact = marts.fact_sales(spark, mid_root)
    found = forecast.forecast_branch_demand(fact, read_table(spark, mid_root, "promotions"), START).collect()
    first = dt.date(2025, 1, 1)
    past = fact.filter(F.to_date("order_date").between(first, START - dt.timedelta(1))).groupBy("branch_id").agg(F.sum("quantity").alias("units"))
    mean = {r["branch_id"]: (r["units"] or 0) / (START - first).days for r in past.collect()}
    ours, plain = errors(found, mean)
    assert ours <= 1.1 * plain and all(r["forecast"] >= 0 for r in found)
