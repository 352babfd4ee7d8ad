"""Finance reports: one computation at four time grains, with or without the branch.

Fact rows (units, gross merchandise value, gross profit) and ledger rows
(expenses, revenue) are projected onto shared measure columns and
aggregated once per (branch_id, day) into a small table of cells; the
ledger rows a sale books are derived in the same scan of the fact.  Every
report then re-aggregates those cells: sums compose across grains, so the
large inputs are scanned and shuffled once, and the partial aggregation
before the shuffle absorbs skewed branches and days.  Money is summed as
exact decimals and converted to double at the end.

A report keeps only groups that hold at least one fact row.  Where a group
key (branch name or period) is NULL, every measure but ``unit_sold`` is NULL,
since such a group can match no expense or revenue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.money import EXACT, discount_amount
from martlake.functions.periods import GRAINS
from martlake.operators import ledger as L


def _measures(fact_rows: int, **given: Column) -> list[Column]:
    """The measure columns of a row; a measure that is not given is NULL."""
    types = {"unit_sold": "long", "gmv": "long", "gross_x100": "decimal(38,0)", "outcome": EXACT, "revenue": EXACT}
    measures = [given.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in types.items()]
    return [*measures, F.lit(fact_rows).cast("long").alias("fact_rows")]


def finance_cells(fact: DataFrame, fixed_costs: DataFrame) -> DataFrame:
    """Per (branch_id, day) sums of every finance measure, and the number of fact rows.

    ``fact`` needs ``profit`` beside the fact columns.  Each fact row holds
    its own measures and those of the ledger rows it books (income, a
    free-delivery expense, a discount expense), by the same rules as the
    ledger; ``fixed_costs`` holds the ledger rows that do not come from sales
    (salaries, branch costs) with exact decimal amounts.
    """
    quantity, price = F.col("quantity").cast("long"), F.col("price")
    delivery = F.when(L.books_shipping_expense(), F.col("delivery_fee")).cast(EXACT)
    discount = F.when(L.books_discount_expense(), discount_amount()).cast(EXACT)
    from_sales = fact.select(
        "branch_id",
        F.to_date("order_date").alias("day"),
        *_measures(
            fact_rows=1,
            unit_sold=quantity,
            gmv=quantity * price,
            gross_x100=price * F.col("profit") * quantity,
            outcome=F.coalesce(delivery + discount, delivery, discount),
            revenue=F.when(L.books_income() & F.col("id").isNotNull(), L.income_amount()),
        ),
    )
    from_costs = fixed_costs.select("branch_id", F.to_date("date").alias("day"), *_measures(fact_rows=0, outcome=F.col("amount")))
    return sum_measures(from_sales.unionByName(from_costs), ["branch_id", "day"])


def sum_measures(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("unit_sold").alias("unit_sold"),
        F.sum("gmv").alias("gmv"),
        F.sum("gross_x100").alias("gross_x100"),
        F.sum("outcome").alias("outcome"),
        F.sum("revenue").alias("revenue"),
        F.sum("fact_rows").alias("fact_rows"),
    )


def finance_report(
    cells: DataFrame,
    branch: DataFrame | None = None,
    grain: str | None = None,
    by_branch: bool = False,
) -> DataFrame:
    """One finance report from the cells.

    ``grain`` is None (all time), ``"date"``, ``"week"`` (Sunday start) or
    ``"month"``; ``by_branch`` groups by the stored branch name, merging
    namesakes, with unknown branches under a NULL name.
    """
    df = cells
    keys: list[str] = []
    if by_branch:
        names = branch.select(F.col("id").alias("branch_id"), F.col("name"))
        df = df.join(names, "branch_id", "left")
        keys.append("name")
    if grain:
        df = df.withColumn(grain, GRAINS[grain](F.col("day")))
        keys.append(grain)

    if not keys:
        # All-time totals: exactly one row, whether or not there were sales.
        totals = sum_measures(df, [])
        return totals.select(
            "unit_sold",
            F.col("outcome").cast("double").alias("outcome"),
            "gmv",
            F.col("revenue").cast("double").alias("revenue"),
            _gross(F.col("gross_x100")).cast("double").alias("gross_profit"),
            (_gross(F.col("gross_x100")) - F.col("outcome")).cast("double").alias("net_profit"),
        )

    grouped = sum_measures(df, keys).filter(F.col("fact_rows") > 0)
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])

    def measure(c: Column) -> Column:
        return F.when(known, c)

    gross = _gross(F.col("gross_x100"))
    out = {
        "unit_sold": F.col("unit_sold"),
        "gmv": measure(F.col("gmv")),
        "outcome": measure(F.col("outcome").cast("double")),
        "revenue": measure(F.col("revenue").cast("double")),
        "gross_profit": measure(gross.cast("double")),
        "nett_profit": measure((gross - F.col("outcome")).cast("double")),
    }
    if by_branch and not grain:
        order = ["outcome", "gmv", "revenue", "gross_profit"]
        cols = [out[c].alias(c) for c in order] + [out["nett_profit"].alias("net_profit")]
        return grouped.select("name", *cols)
    order = ["unit_sold", "gmv", "outcome", "revenue", "gross_profit", "nett_profit"]
    return grouped.select(*keys, *[out[c].alias(c) for c in order])


def published_cells(cells: DataFrame) -> DataFrame:
    """The cells as a table of their own, to check or to add up by other groups."""
    return cells.select(
        "branch_id", F.col("day").alias("date"), "fact_rows", "unit_sold", "gmv",
        F.col("outcome").cast("double").alias("outcome"), F.col("revenue").cast("double").alias("revenue"),
        _gross(F.col("gross_x100")).cast("double").alias("gross_profit"),
    )


def _gross(gross_x100: Column) -> Column:
    return (gross_x100 / F.lit(100)).cast(EXACT)


# The eight finance reports by name: (grain, by_branch).
REPORTS = {
    "finance_performance": (None, False),
    "daily_finance_performance": ("date", False),
    "weekly_finance_performance": ("week", False),
    "monthly_finance_performance": ("month", False),
    "branch_finance_performance": (None, True),
    "branch_daily_finance_performance": ("date", True),
    "branch_weekly_finance_performance": ("week", True),
    "branch_monthly_finance_performance": ("month", True),
}


# Reference SQL (DuckDB dialect), written as one aggregate per measure,
# left-joined on the group key.  The DataFrame plan above fuses them; the
# tests check that both agree.
_PERIOD_SQL = {
    "date": "CAST(timezone('UTC', {ts}) AS DATE)",
    "week": "CAST(timezone('UTC', {ts}) AS DATE) - CAST(dayofweek(CAST(timezone('UTC', {ts}) AS DATE)) AS INTEGER)",
    "month": "CAST(date_trunc('month', CAST(timezone('UTC', {ts}) AS DATE)) AS DATE)",
}


def _finance_sql(grain: str | None, by_branch: bool) -> str:
    from martlake.operators.facts import FACT_CTE
    from martlake.operators.ledger import LEDGER_CTE

    def keys(ts: str) -> str:
        parts = ["b.name AS name"] if by_branch else []
        if grain:
            parts.append(_PERIOD_SQL[grain].format(ts=ts) + f" AS {grain}")
        return ", ".join(parts) if parts else "1 AS k"

    join_branch = "LEFT JOIN branch b ON x.branch_id = b.id" if by_branch else ""
    names = (["name"] if by_branch else []) + ([grain] if grain else [])
    on = " AND ".join(f"u.{n} = {{a}}.{n}" for n in names) if names else "TRUE"
    fact_keys, ledger_keys = keys("x.order_date"), keys("x.date")
    group = ", ".join(str(i + 1) for i in range(len(names))) if names else "1"

    def agg(alias: str, expr: str, source: str, where: str = "TRUE") -> str:
        k = fact_keys if source == "fact" else ledger_keys
        return (
            f"{alias} AS (SELECT {k}, {expr} AS v FROM {source} x {join_branch} "
            f"WHERE {where} GROUP BY {group})"
        )

    ctes = [
        agg("u", "sum(x.quantity)", "fact"),
        agg("g", "sum(CAST(x.quantity AS HUGEINT) * x.price)", "fact"),
        agg("gp", "CAST(CAST(sum(CAST(x.price AS HUGEINT) * x.profit * x.quantity) AS DECIMAL(38,2)) * 0.01 AS DOUBLE)", "fact"),
        agg("o", "sum(x.amount)", "ledger", "x.type = 'outcome'"),
        agg("r", "sum(x.amount)", "ledger", "x.type = 'income' AND x.sales_id IS NOT NULL"),
    ]
    if not names:
        return (
            f"WITH {FACT_CTE},\n{LEDGER_CTE}\n"
            "SELECT (SELECT CAST(sum(quantity) AS BIGINT) FROM fact) AS unit_sold,\n"
            "  (SELECT sum(amount) FROM ledger WHERE type = 'outcome') AS outcome,\n"
            "  (SELECT CAST(sum(CAST(quantity AS HUGEINT) * price) AS BIGINT) FROM fact) AS gmv,\n"
            "  (SELECT sum(amount) FROM ledger WHERE type = 'income' AND sales_id IS NOT NULL) AS revenue,\n"
            "  (SELECT CAST(CAST(sum(CAST(price AS HUGEINT) * profit * quantity) AS DECIMAL(38,2)) * 0.01 AS DOUBLE) FROM fact) AS gross_profit,\n"
            "  (SELECT CAST(CAST(sum(CAST(price AS HUGEINT) * profit * quantity) AS DECIMAL(38,2)) * 0.01 AS DOUBLE) FROM fact)\n"
            "   - (SELECT sum(amount) FROM ledger WHERE type = 'outcome') AS net_profit\n"
        )
    joins = "\n".join(
        f"LEFT JOIN {a} ON {on.format(a=a)}" for a in ("g", "gp", "o", "r")
    )
    key_cols = ", ".join(f"u.{n}" for n in names)
    profit = "net_profit" if (by_branch and not grain) else "nett_profit"
    measures = (
        "g.v AS gmv, o.v AS outcome, r.v AS revenue, gp.v AS gross_profit, gp.v - o.v AS " + profit
    )
    if by_branch and not grain:
        select = f"{key_cols}, o.v AS outcome, CAST(g.v AS BIGINT) AS gmv, r.v AS revenue, gp.v AS gross_profit, gp.v - o.v AS net_profit"
    else:
        select = f"{key_cols}, CAST(u.v AS BIGINT) AS unit_sold, CAST(g.v AS BIGINT) AS gmv, o.v AS outcome, r.v AS revenue, gp.v AS gross_profit, gp.v - o.v AS nett_profit"
    del measures
    return f"WITH {FACT_CTE},\n{LEDGER_CTE},\n" + ",\n".join(ctes) + f"\nSELECT {select}\nFROM u\n{joins}\n"


FINANCE_PERFORMANCE_SQL = _finance_sql(None, False)
DAILY_FINANCE_PERFORMANCE_SQL = _finance_sql("date", False)
WEEKLY_FINANCE_PERFORMANCE_SQL = _finance_sql("week", False)
MONTHLY_FINANCE_PERFORMANCE_SQL = _finance_sql("month", False)
BRANCH_FINANCE_PERFORMANCE_SQL = _finance_sql(None, True)
BRANCH_DAILY_FINANCE_PERFORMANCE_SQL = _finance_sql("date", True)
BRANCH_WEEKLY_FINANCE_PERFORMANCE_SQL = _finance_sql("week", True)
BRANCH_MONTHLY_FINANCE_PERFORMANCE_SQL = _finance_sql("month", True)


def _cells_sql() -> str:
    from martlake.operators.facts import FACT_CTE

    day = _PERIOD_SQL["date"]
    total = "CAST(sum(CASE WHEN {} THEN CAST(amount AS DECIMAL(38,2)) END) AS DOUBLE)"
    return f"""WITH {FACT_CTE},
{L.LEDGER_CTE},
f AS (SELECT branch_id, {day.format(ts="order_date")} AS date, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS unit_sold,
        CAST(sum(quantity * price) AS BIGINT) AS gmv, CAST(sum(price * profit * quantity) AS DOUBLE) / 100 AS gross_profit FROM fact GROUP BY 1, 2),
l AS (SELECT branch_id, {day.format(ts="date")} AS date, {total.format("type = 'outcome'")} AS outcome,
        {total.format("type = 'income' AND sales_id IS NOT NULL")} AS revenue FROM ledger GROUP BY 1, 2)
SELECT coalesce(f.branch_id, l.branch_id) AS branch_id, coalesce(f.date, l.date) AS date, coalesce(fact_rows, 0) AS fact_rows,
       unit_sold, gmv, outcome, revenue, gross_profit
FROM f FULL JOIN l ON f.branch_id IS NOT DISTINCT FROM l.branch_id AND f.date IS NOT DISTINCT FROM l.date"""


FINANCE_CELLS_SQL = _cells_sql()
