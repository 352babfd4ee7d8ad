"""Finance reports kept up to date from what has changed, instead of from all sales.

The reports add up cells: one row per branch and day.  The cells are stored,
with a list of the landed batches that they include.  An update reads only the
batches that came since, adds their sales to the branch days concerned, and
derives the eight reports from the cells again, which is cheap however many
sales there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import facts, finance, ledger
from martlake.plans import refresh
from martlake.plans.landing import copy_landing
from martlake.policy import DEFAULT_POLICY, Policy
from martlake.schemas import LANDING
from martlake.session import checkpoint_root, new_work_dir
from martlake.sinks import files
from martlake.sinks.serving import ParquetServingStore
from martlake.sources.feeds import feed_of_root
from martlake.streaming.sales import Trigger, ingest_sales_stream

MEASURES = ["fact_rows", "unit_sold", "gmv", "gross_profit", "outcome", "revenue"]


def _cells(sales: DataFrame, inputs: refresh.RefreshInputs, fixed_costs: DataFrame) -> DataFrame:
    fact = facts.fact_sales(sales, inputs.product, inputs.promotions, extra_product_columns=("profit",))
    return finance.finance_cells(fact, fixed_costs)


def _store(spark: SparkSession, cells: DataFrame, path: str, old: files.Version | None, taken: list[str]) -> None:
    staging = new_work_dir(spark, "cells")
    cells.write.parquet(staging)
    files.switch(spark, path, old, files.Version([files.move_in(spark, staging, path)], taken))


def start_cells(spark: SparkSession, landing: str, inputs: refresh.RefreshInputs, path: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Compute all cells from the whole landing, as after a change of products, promotions or costs."""
    # Batches are listed first: one that arrives now is left for the next update.
    version = files.current(spark, landing)
    beside = files.batches(spark, landing, version)
    names = [*(version.folders if version else files.first_files(spark, landing)), *beside]
    sales = files.read_paths(spark, [f"{landing.rstrip('/')}/{name}" for name in names], LANDING)
    taken = sorted({*beside, *(version.taken if version else [])})
    _store(spark, _cells(sales, inputs, ledger.fixed_cost_legs(inputs.employee, inputs.branch, policy)), path, files.current(spark, path), taken)


def update_cells(spark: SparkSession, landing: str, inputs: refresh.RefreshInputs, path: str) -> DataFrame:
    """Add the sales landed since to the stored cells; returns the cells that changed, before and after.

    Every landed row counts, replays and updates included, as in the reports.
    A landing that merges sales by id changes rows that are in the cells
    already: compute the cells anew there.
    """
    checkpoint_root(spark)
    version = files.current(spark, landing)
    if version and version.merged:
        raise ValueError(f"{landing} is merged by sale id; its cells cannot be updated from new batches")
    old = files.current(spark, path)
    if old is None:
        raise ValueError(f"no cells at {path} yet")
    # Batches stay in place when the landing is compacted, so they can be read here either way.
    arrived = sorted(set(files.batches(spark, landing, None)) - set(old.taken))
    sales = files.read_paths(spark, [f"{landing.rstrip('/')}/{name}" for name in arrived], LANDING)
    no_costs = ledger.fixed_cost_legs(inputs.employee, inputs.branch).filter(F.lit(False))
    added = _cells(sales, inputs, no_costs).checkpoint()
    before = files.read_folder(spark, path)
    if arrived:
        _store(spark, finance.sum_measures(before.unionByName(added), ["branch_id", "day"]), path, old, [*old.taken, *arrived])
    after = files.read_folder(spark, path)

    def named(cells: DataFrame, when: str) -> DataFrame:
        renamed = {m: f"{when}_{m}" for m in MEASURES} | {"branch_id": f"{when}_branch_id", "date": f"{when}_date"}
        return finance.published_cells(cells).withColumnsRenamed(renamed)

    def same(when: str):
        return F.col("branch_id").eqNullSafe(F.col(f"{when}_branch_id")) & F.col("date").eqNullSafe(F.col(f"{when}_date"))

    changed = added.select("branch_id", F.col("day").alias("date"))
    changed = changed.join(named(after, "new"), same("new")).join(named(before, "old"), same("old"), "left")
    changed = changed.withColumn("old_fact_rows", F.coalesce("old_fact_rows", F.lit(0)))
    return changed.select("branch_id", "date", *[f"{when}_{m}" for m in MEASURES for when in ("old", "new")])


def publish_reports(spark: SparkSession, path: str, branch: DataFrame, store) -> DataFrame:
    """Publish the eight finance reports from the stored cells; returns their row counts."""
    cells = files.read_folder(spark, path)
    reports = {name: finance.finance_report(cells, branch, *how) for name, how in finance.REPORTS.items()}
    return refresh.publish_all(spark, reports, store, new_work_dir(spark, "reports"))


def restated_finance_cells(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Land the feed's sales, carry them into the finance reports, and return every branch day they change."""
    landing, work = copy_landing(spark, root, "restate"), new_work_dir(spark, "restated")
    inputs = refresh.RefreshInputs.from_root(spark, root)
    start_cells(spark, landing, inputs, f"{work}/cells")
    ingest_sales_stream(spark, feed_of_root(root), landing, f"{work}/checkpoint", Trigger())
    changed = update_cells(spark, landing, inputs, f"{work}/cells")
    publish_reports(spark, f"{work}/cells", inputs.branch, store or ParquetServingStore(f"{work}/serving"))
    return changed


# Reference SQL (DuckDB dialect): the cells over the landing, and over the landing with the fed sales.
RESTATED_FINANCE_CELLS_SQL = f"""
WITH old AS ({finance.FINANCE_CELLS_SQL}),
new AS ({refresh.over_enlarged_landing(finance.FINANCE_CELLS_SQL)})
SELECT n.branch_id, n.date, coalesce(o.fact_rows, 0) AS old_fact_rows, n.fact_rows AS new_fact_rows,
       {", ".join(f"o.{m} AS old_{m}, n.{m} AS new_{m}" for m in MEASURES[1:])}
FROM new n LEFT JOIN old o ON n.branch_id IS NOT DISTINCT FROM o.branch_id AND n.date IS NOT DISTINCT FROM o.date
WHERE n.fact_rows > coalesce(o.fact_rows, 0)"""
