"""The daily refresh: recompute the fact, the ledger and every report, and publish them.

The fact is computed once and written as a Parquet snapshot; the ledger and
every report derive from that snapshot, so all reports of one run agree and
no report re-reads the landing.  The eight finance reports share one small
aggregate of the fact and the ledger per (branch_id, day).  Each table is
published with its sort key; a table that fails leaves its serving table
as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import customers as C
from martlake.operators import facts, finance, ledger, performance
from martlake.policy import DEFAULT_POLICY, Policy
from martlake.schemas import FACT_SALES, LANDING
from martlake.session import new_work_dir
from martlake.sinks import files
from martlake.sinks.serving import ParquetServingStore, default_fill, parse_sort_key, publish_table
from martlake.sources.feeds import feed_of_root
from martlake.sources.tables import read_table

# Serving sort key of every derived table.
SORT_KEYS = {
    "fact_sales": "id",
    "fact_employee": "id",
    "sum_transactions": "type, sales_id, branch_id, employee_id",
    "product_performance": "product_id",
    "branch_performance": "branch_id",
    "monthly_branch_performance": "branch_id",
    "customers_retention": "bulan",
    "rfm_segmented": "customer_id",
    "finance_performance": "unit_sold",
    "daily_finance_performance": "date",
    "weekly_finance_performance": "week",
    "monthly_finance_performance": "month",
    "branch_finance_performance": "name",
    "branch_daily_finance_performance": "name, date",
    "branch_weekly_finance_performance": "name, week",
    "branch_monthly_finance_performance": "name, month",
}


@dataclass
class RefreshInputs:
    """Landed tables a refresh reads."""

    sales: DataFrame
    product: DataFrame
    promotions: DataFrame
    employee: DataFrame
    branch: DataFrame
    customers: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, sales: DataFrame | None = None) -> RefreshInputs:
        return cls(
            sales if sales is not None else read_table(spark, root, "landed_sales"),
            read_table(spark, root, "product"),
            read_table(spark, root, "promotions"),
            read_table(spark, root, "employee"),
            read_table(spark, root, "branch"),
            read_table(spark, root, "customers"),
        )


def derive_tables(
    spark: SparkSession, inputs: RefreshInputs, snapshot_root: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Materialise the fact once and define all sixteen tables on it.

    The fact snapshot (with the product's margin kept beside it for the
    finance reports) is the only large write besides publishing.  The ledger
    is a per-row projection of that snapshot plus calendar rows, all
    deterministic, so every report that reads it sees the same rows without
    writing it twice.
    """
    fact_path = f"{snapshot_root}/fact_sales"
    files.write_snapshot(
        facts.fact_sales(inputs.sales, inputs.product, inputs.promotions, extra_product_columns=("profit",)),
        fact_path,
        mode="errorifexists",
    )
    fact_with_profit = spark.read.parquet(fact_path)
    fact = fact_with_profit.select(*FACT_SALES.names)
    entries = ledger.ledger_entries(fact, inputs.employee, inputs.branch, policy)

    # The per (branch_id, day) cells are tiny; checkpointing them to the
    # shared folder cuts their lineage, so the eight finance reports reuse
    # one computation.
    fixed = ledger.fixed_cost_legs(inputs.employee, inputs.branch, policy)
    cells = finance.finance_cells(fact_with_profit, fixed).checkpoint(eager=True)
    # Likewise, both branch reports add up one small table.
    branch_months = performance.branch_months(fact).checkpoint(eager=True)
    tables = {
        "fact_sales": fact,
        "fact_employee": facts.fact_employee(inputs.employee),
        "sum_transactions": ledger.to_published(entries),
        "product_performance": performance.product_performance(fact),
        "branch_performance": performance.branch_performance(branch_months, inputs.branch),
        "monthly_branch_performance": performance.monthly_branch_performance(branch_months, inputs.branch),
        "customers_retention": C.customers_retention(fact),
        "rfm_segmented": C.rfm_segmented(fact, inputs.customers, policy),
    }
    for name, (grain, by_branch) in finance.REPORTS.items():
        tables[name] = finance.finance_report(cells, inputs.branch, grain, by_branch)
    return tables


def fill_values_for(df: DataFrame, sort_key) -> dict:
    """Stand-ins for NULL sort keys, one per key column, by type."""
    return {k: default_fill(df.schema[k].dataType) for k in parse_sort_key(sort_key)}


def publish_all(
    spark: SparkSession, tables: dict[str, DataFrame], store, staging_root: str, parallel: int = 8
) -> DataFrame:
    """Publish every table (overwrite, NULL keys filled) and return ``table_name, row_count``.

    Tables are published by up to ``parallel`` concurrent Spark jobs, so the
    small reports share the cluster instead of queueing behind each other.
    A table that fails keeps its previous serving table; the job then fails
    after the others are published.
    """

    def publish(name: str) -> tuple[str, int]:
        df, key = tables[name], SORT_KEYS[name]
        publish_table(
            spark, df, store, name, key, mode="overwrite",
            fill_values=fill_values_for(df, key), staging_root=staging_root,
        )
        return name, store.read(spark, name).count()

    counts, failures = {}, []
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {pool.submit(publish, name): name for name in tables}
        for future, name in futures.items():
            try:
                counts[name] = future.result()[1]
            except Exception as exc:
                failures.append((name, exc))
    if failures:
        raise RuntimeError(f"tables not refreshed: {[n for n, _ in failures]}") from failures[0][1]
    # One row per table, built on the driver from the published counts.
    return spark.createDataFrame(
        [(name, counts[name]) for name in tables], "table_name string, row_count bigint"
    )


def refresh_marts(
    spark: SparkSession, root: str, store=None, policy: Policy = DEFAULT_POLICY,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Recompute the sixteen derived tables from the landing once and overwrite their serving tables."""
    work = new_work_dir(spark, "refresh")
    store = store or ParquetServingStore(f"{work}/serving")
    tables = derive_tables(spark, RefreshInputs.from_root(spark, root, sales), f"{work}/snapshots", policy)
    return publish_all(spark, tables, store, f"{work}/staging")


def incremental_daily_refresh(
    spark: SparkSession, root: str, landing: str | None = None, checkpoint: str | None = None,
    store=None, policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Land the feed's new sales after the existing landing, then refresh every report over it.

    ``landing`` is the landing folder that grows (a copy of the landed sales
    is made when none is given) and ``checkpoint`` the stream's progress,
    beside the landing by default.  Running the cycle again appends only
    messages that are new.
    """
    from martlake.streaming.sales import Trigger, ingest_sales_stream

    work = new_work_dir(spark, "daily")
    if landing is None:
        landing = f"{work}/landed_sales"
        read_table(spark, root, "landed_sales").write.parquet(landing)
    parent, name = landing.rstrip("/").rsplit("/", 1)
    checkpoint = checkpoint or f"{parent}/_checkpoint-{name}"
    ingest_sales_stream(spark, feed_of_root(root), landing, checkpoint, Trigger(available_now=True))
    sales = files.read_folder(spark, landing, LANDING)
    return refresh_marts(spark, root, store, policy, sales=sales)


def publish_fact_sales(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Publish the sales fact (sort key id, overwrite) and return its serving column list."""
    work = new_work_dir(spark, "publish-fact")
    store = store or ParquetServingStore(f"{work}/serving")
    fact = facts.fact_sales(
        read_table(spark, root, "landed_sales"), read_table(spark, root, "product"),
        read_table(spark, root, "promotions"),
    )
    columns = publish_table(
        spark, fact, store, "fact_sales", "id", mode="overwrite", fill_values=fill_values_for(fact, "id")
    )
    # The column list is the table's DDL: one row per column.
    return spark.createDataFrame(
        [(int(p), str(n), str(t)) for p, n, t in columns], "position int, column_name string, serving_type string"
    )



# Reference SQL (DuckDB dialect): row counts of the sixteen tables, each from
# its own statement over the landing (or over the landing plus the fed sales).
def _counts_sql(sales_source: str | None = None) -> str:
    from martlake.operators import customers as Cs
    from martlake.operators import facts as Fs
    from martlake.operators import finance as Fi
    from martlake.operators import ledger as Ls
    from martlake.operators import performance as Ps

    statements = {
        "fact_sales": Fs.FACT_SALES_SQL,
        "fact_employee": Fs.FACT_EMPLOYEE_SQL,
        "sum_transactions": Ls.SUM_TRANSACTIONS_SQL,
        "product_performance": Ps.PRODUCT_PERFORMANCE_SQL,
        "branch_performance": Ps.BRANCH_PERFORMANCE_SQL,
        "monthly_branch_performance": Ps.MONTHLY_BRANCH_PERFORMANCE_SQL,
        "customers_retention": Cs.CUSTOMERS_RETENTION_SQL,
        "rfm_segmented": Cs.RFM_SEGMENTED_SQL,
        "finance_performance": Fi.FINANCE_PERFORMANCE_SQL,
        "daily_finance_performance": Fi.DAILY_FINANCE_PERFORMANCE_SQL,
        "weekly_finance_performance": Fi.WEEKLY_FINANCE_PERFORMANCE_SQL,
        "monthly_finance_performance": Fi.MONTHLY_FINANCE_PERFORMANCE_SQL,
        "branch_finance_performance": Fi.BRANCH_FINANCE_PERFORMANCE_SQL,
        "branch_daily_finance_performance": Fi.BRANCH_DAILY_FINANCE_PERFORMANCE_SQL,
        "branch_weekly_finance_performance": Fi.BRANCH_WEEKLY_FINANCE_PERFORMANCE_SQL,
        "branch_monthly_finance_performance": Fi.BRANCH_MONTHLY_FINANCE_PERFORMANCE_SQL,
    }
    parts = []
    for name, sql in statements.items():
        if sales_source:
            sql = sql.replace("FROM landed_sales s", f"FROM ({sales_source}) s")
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


def _enlarged_landing() -> str:
    from martlake.operators.feeds import TYPE_SALES_SQL

    return f"SELECT * FROM landed_sales UNION ALL BY NAME SELECT * FROM ({TYPE_SALES_SQL})"


def over_enlarged_landing(sql: str) -> str:
    """A statement over the landing, stated over the landing with the fed sales instead."""
    return sql.replace("FROM landed_sales s", f"FROM ({_enlarged_landing()}) s")


REFRESH_MARTS_SQL = _counts_sql()
INCREMENTAL_DAILY_REFRESH_SQL = _counts_sql(_enlarged_landing())


def _serving_columns_sql() -> str:
    from martlake.operators.facts import FACT_SALES_SQL

    mapped = """CASE column_type WHEN 'VARCHAR' THEN 'String' WHEN 'INTEGER' THEN 'Int32'
        WHEN 'BIGINT' THEN 'Int64' WHEN 'DOUBLE' THEN 'Float64' WHEN 'FLOAT' THEN 'Float32'
        WHEN 'BOOLEAN' THEN 'UInt8' WHEN 'DATE' THEN 'Date'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'DateTime64(3)' ELSE 'String' END"""
    return f"""
WITH d AS (SELECT row_number() OVER () AS pos, column_name, {mapped} AS t FROM (DESCRIBE {FACT_SALES_SQL}))
SELECT CAST(pos AS INTEGER) AS position, column_name,
       CASE WHEN column_name = 'id' THEN t ELSE 'Nullable(' || t || ')' END AS serving_type
FROM d"""


PUBLISH_TABLE_SQL = _serving_columns_sql()
