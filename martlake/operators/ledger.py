"""The row-level income and expense ledger.

Each completed sale books up to three rows (income, a free-delivery expense
and a discount expense) in a single pass over the fact; salaries and fixed
branch costs are generated per employee and per branch from a calendar
sequence.  No leg needs a shuffle, so the ledger scales with the fact scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake import policy as P
from martlake.functions.money import EXACT, discount_amount
from martlake.policy import DEFAULT_POLICY, Policy

INCOME, OUTCOME = "income", "outcome"
LEDGER_COLUMNS = ["type", "sales_id", "branch_id", "employee_id", "description", "date", "amount"]


def _leg(kind: str, description: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("type"),
        description.alias("description"),
        amount.cast(EXACT).alias("amount"),
    )


def books_income() -> Column:
    """A sale books income unless its channel flag is NULL."""
    return F.col("is_online_transaction").isNotNull()


def income_amount() -> Column:
    """Net amount in store, price x quantity online."""
    gross = F.col("price").cast("long") * F.col("quantity").cast("long")
    return F.when(F.col("is_online_transaction"), gross).otherwise(F.col("amount")).cast(EXACT)


def books_shipping_expense() -> Column:
    """A free delivery books its fee as an expense."""
    return F.col("is_free_delivery_fee") == F.lit(True)


def books_discount_expense() -> Column:
    """A promoted sale books its discount as an expense, in store and online."""
    return F.col("disc").isNotNull()


def sales_legs(fact: DataFrame) -> DataFrame:
    """Income, shipping and discount rows of each fact row, in one scan.

    Income is the net amount in store and price x quantity online; a NULL
    channel flag books no income.  A free delivery books its fee; a promotion
    books price x quantity x disc / 100, unrounded.
    """
    legs = F.array(
        F.when(
            books_income(),
            _leg(
                INCOME,
                F.concat(
                    F.lit(P.SALES_INCOME_TEXT[0]), F.col("product_name"),
                    F.lit(P.SALES_INCOME_TEXT[1]), F.col("quantity").cast("string"),
                ),
                income_amount(),
            ),
        ),
        F.when(books_shipping_expense(), _leg(OUTCOME, F.lit(P.SHIPPING_TEXT), F.col("delivery_fee"))),
        F.when(
            books_discount_expense(),
            _leg(OUTCOME, F.concat(F.lit(P.DISCOUNT_TEXT), F.col("disc_name")), discount_amount()),
        ),
    )
    return (
        fact.select(
            F.col("id").alias("sales_id"),
            F.col("branch_id"),
            F.col("order_date").alias("date"),
            F.explode(legs).alias("leg"),
        )
        .filter(F.col("leg").isNotNull())
        .select(
            F.col("leg.type").alias("type"),
            "sales_id",
            "branch_id",
            F.lit(0).cast("long").alias("employee_id"),
            F.col("leg.description").alias("description"),
            "date",
            F.col("leg.amount").alias("amount"),
        )
    )


def fixed_cost_legs(employee: DataFrame, branch: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Salaries and fixed branch costs: the ledger rows that do not come from sales."""
    return salary_legs(employee, policy).unionByName(branch_cost_legs(branch, policy))


def _months() -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_month")


def salary_legs(employee: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One salary row per active employee on the first of each month of the salary year."""
    return (
        employee.filter(F.col("active") == F.lit(True))
        .select("id", "branch_id", "name", "salary", _months())
        .select(
            F.lit(OUTCOME).alias("type"),
            F.lit("0").alias("sales_id"),
            F.col("branch_id"),
            F.col("id").alias("employee_id"),
            F.concat(F.lit(P.SALARY_TEXT), F.col("name")).alias("description"),
            F.make_date(F.lit(policy.salary_year), F.col("_month"), F.lit(1)).cast("timestamp").alias("date"),
            F.col("salary").cast(EXACT).alias("amount"),
        )
    )


def branch_cost_legs(branch: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fixed costs per branch: daily operations, monthly utilities and IT, maintenance visits."""
    y = F.lit(policy.cost_year)
    first_of_months = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.make_date(y, m, F.lit(1)))
    daily = F.sequence(F.make_date(y, F.lit(1), F.lit(2)), F.make_date(y, F.lit(12), F.lit(31)))
    visits = F.transform(
        F.sequence(F.lit(1), F.lit(policy.maintenance_visits)),
        lambda n: F.date_add(
            F.make_date(y, F.lit(1), F.lit(1)),
            F.pmod(
                F.col("id") * 7919 + n.cast("long") * 104729 + F.lit(policy.maintenance_seed), F.lit(364)
            ).cast("int"),
        ),
    )

    def cost(dates: Column, text: str, amount: int) -> Column:
        return F.transform(
            dates,
            lambda d: F.struct(
                d.alias("day"),
                F.concat(F.lit(text), F.col("name")).alias("description"),
                F.lit(amount).cast(EXACT).alias("amount"),
            ),
        )

    all_costs = F.concat(
        cost(daily, P.OPERATIONS_TEXT, policy.daily_operations),
        cost(first_of_months, P.UTILITIES_TEXT, policy.monthly_utilities),
        cost(first_of_months, P.IT_TEXT, policy.monthly_it),
        cost(visits, P.MAINTENANCE_TEXT, policy.maintenance),
    )
    return branch.select("id", F.explode(all_costs).alias("c")).select(
        F.lit(OUTCOME).alias("type"),
        F.lit("0").alias("sales_id"),
        F.col("id").alias("branch_id"),
        F.lit(0).cast("long").alias("employee_id"),
        F.col("c.description").alias("description"),
        F.col("c.day").cast("timestamp").alias("date"),
        F.col("c.amount").alias("amount"),
    )


def ledger_entries(
    fact: DataFrame, employee: DataFrame, branch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The whole ledger with exact decimal amounts (bag union of all legs)."""
    return sales_legs(fact).unionByName(fixed_cost_legs(employee, branch, policy))


def sum_transactions(
    fact: DataFrame, employee: DataFrame, branch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The published ledger: ``type, sales_id, branch_id, employee_id, description, date, amount``."""
    return to_published(ledger_entries(fact, employee, branch, policy))


def to_published(entries: DataFrame) -> DataFrame:
    return entries.withColumn("amount", F.col("amount").cast("double")).select(*LEDGER_COLUMNS)


def ledger_by_branch_month(entries: DataFrame, branch: DataFrame) -> DataFrame:
    """Ledger amounts per branch, month and description, to reconcile the ledger with the finance reports.

    ``revenue`` is the income that the finance reports count: that of sales
    with an id.
    """
    from martlake.functions.periods import month_of

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount").cast(EXACT))).cast("double")

    income = F.col("type") == INCOME
    totals = entries.groupBy("branch_id", month_of(F.col("date")).alias("month"), "description").agg(
        F.count(F.lit(1)).alias("entries"),
        total(F.col("type") == OUTCOME).alias("outcome"),
        total(income).alias("income"),
        total(income & F.col("sales_id").isNotNull()).alias("revenue"),
    )
    names = branch.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return totals.join(names, "branch_id", "left").select(
        "branch_id", "month", "description", "branch_name", "entries", "outcome", "income", "revenue"
    )


def branch_monthly_statement(entries: DataFrame, branch: DataFrame) -> DataFrame:
    """Monthly income statement per branch: income, expenses, their difference and entry count.

    Sums run over the exact ledger amounts per (branch_id, month) with partial
    aggregation before the shuffle; the branch name is attached to the small
    result.  Months with only fixed costs appear too.  Rows without a date or
    branch form their own groups.
    """
    from martlake.functions.periods import month_of

    totals = entries.groupBy("branch_id", month_of(F.col("date")).alias("month")).agg(
        F.sum(F.when(F.col("type") == INCOME, F.col("amount").cast(EXACT))).alias("income"),
        F.sum(F.when(F.col("type") == OUTCOME, F.col("amount").cast(EXACT))).alias("outcome"),
        F.count(F.lit(1)).alias("entries"),
    )
    names = branch.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return totals.join(names, "branch_id", "left").select(
        "branch_id",
        "branch_name",
        "month",
        F.col("income").cast("double").alias("income"),
        F.col("outcome").cast("double").alias("outcome"),
        (F.coalesce(F.col("income"), F.lit(0)) - F.coalesce(F.col("outcome"), F.lit(0)))
        .cast("double")
        .alias("net"),
        "entries",
    )


# Reference SQL (DuckDB dialect): the nine ledger legs as a plain UNION ALL.
LEDGER_CTE = """
ledger AS (
  SELECT 'income' AS type, id AS sales_id, branch_id, CAST(0 AS BIGINT) AS employee_id,
         'Sales ' || product_name || ' totalling ' || CAST(quantity AS VARCHAR) AS description,
         order_date AS date,
         CAST(CASE WHEN is_online_transaction THEN CAST(price AS HUGEINT) * quantity ELSE amount END AS DOUBLE) AS amount
  FROM fact WHERE is_online_transaction IS NOT NULL
  UNION ALL
  SELECT 'outcome', id, branch_id, 0, 'expenses for shipping costs', order_date, CAST(delivery_fee AS DOUBLE)
  FROM fact WHERE is_free_delivery_fee
  UNION ALL
  SELECT 'outcome', id, branch_id, 0, 'expenses for discon discount ' || disc_name, order_date,
         CAST(CAST(price AS HUGEINT) * quantity * disc AS DOUBLE) / 100
  FROM fact WHERE disc IS NOT NULL
  UNION ALL
  SELECT 'outcome', '0', branch_id, id, 'Monthly Salary ' || name,
         timezone('UTC', make_timestamp(2025, m, 1, 0, 0, 0)), CAST(salary AS DOUBLE)
  FROM (SELECT *, unnest(range(1, 13)) AS m FROM employee WHERE active)
  UNION ALL
  SELECT 'outcome', '0', id, 0, 'Expenses Operational Branch ' || name, timezone('UTC', d), 400000
  FROM (SELECT *, unnest(generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS d FROM branch)
  UNION ALL
  SELECT 'outcome', '0', id, 0, 'Expenses Water and Electricity ' || name,
         timezone('UTC', make_timestamp(2025, m, 1, 0, 0, 0)), 2000000
  FROM (SELECT *, unnest(range(1, 13)) AS m FROM branch)
  UNION ALL
  SELECT 'outcome', '0', id, 0, 'IT & Technology ' || name,
         timezone('UTC', make_timestamp(2025, m, 1, 0, 0, 0)), 6000000
  FROM (SELECT *, unnest(range(1, 13)) AS m FROM branch)
  UNION ALL
  SELECT 'outcome', '0', id, 0, 'Maintenance, Service, and Cleaning Branch ' || name,
         timezone('UTC', CAST(DATE '2025-01-01' + CAST((id * 7919 + n * 104729) % 364 AS INTEGER) AS TIMESTAMP)), 7000000
  FROM (SELECT *, unnest(range(1, 4)) AS n FROM branch)
)"""


def _sum_transactions_sql() -> str:
    from martlake.operators.facts import FACT_CTE

    return f"WITH {FACT_CTE},\n{LEDGER_CTE}\nSELECT * FROM ledger\n"


SUM_TRANSACTIONS_SQL = _sum_transactions_sql()


def _statement_sql() -> str:
    from martlake.operators.facts import FACT_CTE

    return f"""WITH {FACT_CTE},
{LEDGER_CTE}
SELECT l.branch_id, b.name AS branch_name,
       CAST(date_trunc('month', CAST(timezone('UTC', l.date) AS DATE)) AS DATE) AS month,
       sum(CASE WHEN l.type = 'income' THEN l.amount END) AS income,
       sum(CASE WHEN l.type = 'outcome' THEN l.amount END) AS outcome,
       coalesce(sum(CASE WHEN l.type = 'income' THEN l.amount END), 0)
         - coalesce(sum(CASE WHEN l.type = 'outcome' THEN l.amount END), 0) AS net,
       count(*) AS entries
FROM ledger l LEFT JOIN branch b ON l.branch_id = b.id
GROUP BY 1, 2, 3
"""


BRANCH_MONTHLY_STATEMENT_SQL = _statement_sql()


def _reconciliation_sql() -> str:
    from martlake.operators.facts import FACT_CTE

    total = "CAST(sum(CASE WHEN {} THEN CAST(amount AS DECIMAL(38,2)) END) AS DOUBLE)"
    return f"""WITH {FACT_CTE},
{LEDGER_CTE}
SELECT branch_id, CAST(date_trunc('month', CAST(timezone('UTC', date) AS DATE)) AS DATE) AS month, description, any_value(b.name) AS branch_name,
       count(*) AS entries, {total.format("type = 'outcome'")} AS outcome, {total.format("type = 'income'")} AS income,
       {total.format("type = 'income' AND sales_id IS NOT NULL")} AS revenue
FROM ledger LEFT JOIN branch b ON b.id = branch_id GROUP BY 1, 2, 3"""


LEDGER_BY_BRANCH_MONTH_SQL = _reconciliation_sql()
