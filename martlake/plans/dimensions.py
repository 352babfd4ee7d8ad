"""Dimension jobs: refresh landed snapshots from their topics, publish them, load seed files.

Each ``land_<table>`` job reads its topic from the earliest offset to the
current end, decodes it strictly (one malformed message fails the job before
anything is written), keeps each id's latest version and replaces the landed
Parquet table in one step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import dimensions
from martlake.schemas import DIMENSIONS
from martlake.session import new_work_dir
from martlake.sinks import files, fs
from martlake.sinks.serving import ParquetServingStore, publish_table
from martlake.sources.feeds import feed_of_root, read_feed_snapshot
from martlake.sources.tables import read_table, table_path

DIMENSION_ORDER = [
    "branch", "customers", "employee", "product", "promotions", "employee_schedule",
    "order_status", "payment_method", "payment_status", "shipping_status",
]


def refresh_dimension(
    spark: SparkSession, messages: DataFrame, table: str, snapshot: DataFrame | None, target: str
) -> DataFrame:
    """Compute the refreshed snapshot, replace ``target`` with it and return it read back."""
    landed = dimensions.land_dimension(messages, table, snapshot)
    files.replace_table(spark, landed, target)
    return files.read_folder(spark, target, DIMENSIONS[table])


def land_table(
    spark: SparkSession, root: str, table: str, target_root: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Refresh one dimension from the broker dump beside the landed tables.

    The landed snapshot of ``root`` is the starting point (code tables have
    none); the refreshed table is written below ``target_root``.
    """
    target_root = target_root or new_work_dir(spark, f"land-{table}")
    snapshot = None
    if table not in dimensions.CODE_TABLES and fs.exists(spark, table_path(root, table)):
        snapshot = read_table(spark, root, table)
    msgs = messages if messages is not None else read_feed_snapshot(spark, feed_of_root(root))
    return refresh_dimension(spark, msgs, table, snapshot, f"{target_root}/{table}")


def land_branch(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "branch")


def land_customers(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "customers")


def land_employee(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "employee")


def land_product(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "product")


def land_promotions(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "promotions")


def land_employee_schedule(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "employee_schedule")


def land_order_status(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "order_status")


def land_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "payment_method")


def land_payment_status(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "payment_status")


def land_shipping_status(spark: SparkSession, root: str) -> DataFrame:
    return land_table(spark, root, "shipping_status")


def publish_dimensions(spark: SparkSession, root: str, store=None, landing_root: str | None = None) -> DataFrame:
    """Land all ten dimensions, copy each unchanged to the serving store (sort key id), count them."""
    work = new_work_dir(spark, "publish-dimensions")
    landing_root = landing_root or f"{work}/landing"
    store = store or ParquetServingStore(f"{work}/serving")
    # The dimension topics are read from the broker once and checkpointed to
    # the shared folder; each table then reads only its own topic from there.
    topics = [dimensions.topic_of(t) for t in DIMENSION_ORDER]
    msgs = read_feed_snapshot(spark, feed_of_root(root)).filter(F.col("topic").isin(*topics)).checkpoint()

    def land_and_publish(table: str) -> DataFrame:
        landed = land_table(spark, root, table, landing_root, msgs)
        publish_table(spark, landed, store, table, "id", mode="overwrite")
        return landed.groupBy().count().select(
            F.lit(table).alias("table_name"), F.col("count").alias("row_count")
        )

    # Each table is its own small Spark job; up to eight run at once.
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(land_and_publish, DIMENSION_ORDER))
    return reduce(DataFrame.unionByName, counts)


def employee_schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows whose day name or branch disagrees with the date or the employee."""
    from martlake.operators.quality import schedule_conflicts

    return schedule_conflicts(read_table(spark, root, "employee_schedule"), read_table(spark, root, "employee"))


def preview_customers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` customers by id, all columns (a per-partition top-k, then a merge)."""
    return files.preview(read_table(spark, root, "customers"), n, ["id"])


# Fields keep their spaces, and only an unquoted empty field is NULL; quoted, it is empty text.
SEED_CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
SEED_CSV_READ_OPTIONS = {**SEED_CSV_OPTIONS, "nullValue": "\u0000", "mode": "FAILFAST"}


def load_seed_csv(
    spark: SparkSession, manifest: dict[str, str], target_root: str, schemas: dict | None = None
) -> DataFrame:
    """Load each CSV seed file listed in ``manifest`` (table -> path) and replace its table.

    Files are read with their declared schema; quoted fields may hold commas,
    doubled quotes and line breaks.  A missing file is reported as
    ``missing`` and a file that cannot be loaded as ``failed``; the rest go
    on.  Returns ``table_name, status, row_count``.
    """
    schemas = schemas or DIMENSIONS
    report = []
    for table, path in manifest.items():
        if not fs.exists(spark, path):
            report.append((table, "missing", None))
            continue
        try:
            reader = spark.read.options(**SEED_CSV_READ_OPTIONS)
            if table in schemas:
                reader = reader.schema(schemas[table])
            df = reader.csv(path)
            target = f"{target_root.rstrip('/')}/{table}"
            files.replace_table(spark, df, target)
            report.append((table, "loaded", files.read_folder(spark, target).count()))
        except Exception:
            report.append((table, "failed", None))
    # The report has one row per manifest entry, built on the driver.
    return spark.createDataFrame(report, "table_name string, status string, row_count bigint")


# Reference SQL (DuckDB dialect) of the dimension jobs.
PREVIEW_CUSTOMERS_SQL = "SELECT * FROM customers ORDER BY id LIMIT 20"
PUBLISH_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({dimensions.LAND_SQL[t]})" for t in DIMENSION_ORDER
)
