"""Percentiles of sale amounts and recording delays for any span of days.

Each day is summed up in two small sketches, which are stored.  Sketches of
several days merge into one, so a span of any length is answered from its
days' sketches, without the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a sketch: the share of values below a result is then off by about 0.3 % at most.
SKETCH_SIZE = 2000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
VALUES = ["amount", "delay"]


def daily_summaries(fact: DataFrame) -> DataFrame:
    """One row per order day: its sales, and sketches of amounts and of seconds from order to record."""
    delay = F.unix_seconds("created_at") - F.unix_seconds("order_date")
    days = fact.filter("order_date IS NOT NULL").select(F.to_date("order_date").alias("day"), "amount", delay.alias("delay"))
    sketches = [F.kll_sketch_agg_bigint(v, SKETCH_SIZE).alias(v) for v in VALUES]
    return days.groupBy("day").agg(F.count("*").alias("sales"), *sketches)


def spans_of(day: Column, *years: int) -> Column:
    """The day itself, its month, and its year if it is one of ``years``."""
    first = F.trunc(day, "month")
    spans = [F.struct(day.alias("first_day"), day.alias("last_day")), F.struct(first.alias("first_day"), F.last_day(day).alias("last_day"))]
    for year in years:
        whole = F.struct(F.make_date(F.lit(year), F.lit(1), F.lit(1)).alias("first_day"), F.make_date(F.lit(year), F.lit(12), F.lit(31)).alias("last_day"))
        spans.append(F.when(F.year(day) == year, whole))
    return F.filter(F.array(*spans), lambda s: s.isNotNull())


def percentiles(summaries: DataFrame, spans: Column) -> DataFrame:
    """Percentiles per span, from stored summaries; ``spans`` lists those that a ``day`` belongs to."""
    by_span = summaries.select(F.explode(spans).alias("span"), "sales", *VALUES).groupBy("span.first_day", "span.last_day")
    merged = by_span.agg(F.sum("sales").alias("sales"), *[F.kll_merge_agg_bigint(v, SKETCH_SIZE).alias(v) for v in VALUES])

    def quantile(value: str, share: float) -> Column:
        return F.when(F.kll_sketch_get_n_bigint(value) > 0, F.kll_sketch_get_quantile_bigint(value, F.lit(share))).cast("double")

    return merged.select(
        "first_day", "last_day", "sales", *[quantile(v, share).alias(f"{v}_{name}") for v in VALUES for name, share in SHARES.items()]
    )
