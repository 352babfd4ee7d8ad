"""Daily demand per branch, forecast from the shape of the past year.

All branches share a shape: the weekday and the season move their sales alike.
It is fitted to the company's daily units by a Poisson regression, and each
branch has its own level on it.  Only daily sums enter the fit, so its cost does
not depend on the number of sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = [f"weekday_{i}" for i in range(6)]
SEASON = ["year_sin", "year_cos"]
# Pulls the shape towards a flat one where there are few sales.
RIDGE = 0.01


def features(days: DataFrame) -> DataFrame:
    """The model's view of each ``day``: its weekday and its place in the year."""
    angle = F.dayofyear("day") * (2 * 3.141592653589793 / 365.25)
    named = {name: (F.weekday("day") == i).cast("double") for i, name in enumerate(WEEKDAYS)}
    named |= {"year_sin": F.sin(angle), "year_cos": F.cos(angle)}
    return VectorAssembler(inputCols=[*WEEKDAYS, *SEASON], outputCol="features").transform(days.withColumns(named))


def day_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last)).alias("day")


def rows_per_sale(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """How often a day's sales count: once per promotion of the day, as in the fact."""
    several = promotions.filter("time IS NOT NULL").groupBy(F.col("time").alias("day")).agg(F.count("*").alias("times"))
    return days.join(several, "day", "left").withColumn("times", F.coalesce("times", F.lit(1)))


def forecast_branch_demand(
    fact: DataFrame, promotions: DataFrame, start: dt.date, days: int = 28, history_days: int = 730
) -> DataFrame:
    """Units expected per branch and day from ``start``, next to the units sold.

    The forecast rests on fact rows ordered before ``start``.  Promotions are
    known ahead.  Branches without such rows, and sales without a branch, are
    left out; a branch that sold nothing is expected to sell nothing.
    """
    first, start_, last = F.lit(start - dt.timedelta(history_days)), F.lit(start), F.lit(start + dt.timedelta(days - 1))
    sold = (
        fact.withColumn("day", F.to_date("order_date")).filter((F.col("day") <= last) & F.col("branch_id").isNotNull())
        .groupBy("branch_id", "day").agg(F.sum("quantity").alias("units"))
    )
    # One row per branch and day; written once for the fit, the levels and the comparison.
    sold = sold.checkpoint()
    past = sold.filter(F.col("day") < start_)
    recent = past.filter(F.col("day") >= first)

    total = recent.groupBy("day").agg(F.sum("units").alias("units"))
    span = recent.agg(F.min("day").alias("first")).filter("first IS NOT NULL").select(day_range(F.col("first"), F.date_sub(start_, 1)))
    history = features(rows_per_sale(span.join(total, "day", "left"), promotions))
    history = history.withColumn("label", F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)) / F.col("times")).checkpoint()
    ahead = features(rows_per_sale(fact.sparkSession.range(1).select(day_range(start_, last)), promotions))
    if history.filter("label > 0").isEmpty():
        shaped = ahead.select("day", F.lit(0.0).alias("shape"))
        known = past.select("branch_id").distinct().withColumn("level", F.lit(0.0))
    else:
        model = GeneralizedLinearRegression(family="poisson", link="log", regParam=RIDGE, maxIter=50).fit(history)
        shaped = model.transform(ahead).select("day", (F.col("prediction") * F.col("times")).alias("shape"))
        # The shape over the whole history: one number.
        weight = model.transform(history).agg(F.sum(F.col("prediction") * F.col("times"))).first()[0]
        units = F.sum(F.when(F.col("day") >= first, F.col("units")))
        known = past.groupBy("branch_id").agg((F.greatest(F.coalesce(units, F.lit(0)), F.lit(0)) / weight).alias("level"))
    # As many days as asked for, so they fit into the query itself.
    calendar = F.array(*[F.struct(F.lit(r["day"]).alias("day"), F.lit(r["shape"]).alias("shape")) for r in shaped.collect()])
    expected = known.select("branch_id", "level", F.inline(calendar))
    return expected.join(sold, ["branch_id", "day"], "left").select(
        "branch_id", F.col("day").alias("date"), F.coalesce("units", F.lit(0)).alias("unit_sold"),
        (F.col("level") * F.col("shape")).alias("forecast"),
    )
