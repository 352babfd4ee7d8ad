"""A sales landing kept by order month, so that a merge rewrites only the months it changes.

Each month is a folder of few large files.  Streams keep appending batches
beside the months; a compaction or a merge moves their rows into the months.
In a merged landing every sale id has one row, its latest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators import versions
from martlake.schemas import LANDING
from martlake.session import new_work_dir
from martlake.sinks import files, fs
from martlake.sinks.staged import intermediate_tables, materialise

# About 128 MB of landed sales.
ROWS_PER_FILE = 4_000_000
BY_MONTH = T.StructType([*LANDING.fields, T.StructField("order_month", T.StringType())])
MONTH = "order_month="


def order_month() -> Column:
    """The UTC month of the order as text, null without an order date."""
    return F.date_format("order_date", "yyyy-MM")


def with_month(sales: DataFrame) -> DataFrame:
    return sales.select(*LANDING.names, order_month().alias("order_month"))


def write_months(spark: SparkSession, sales: DataFrame, path: str, counted: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Write sales below the table as one folder per month, hidden until a version names them; returns their names.

    ``counted`` are the stored rows that the sales were chosen from: counting
    them needs their dates only, while counting the sales would choose them twice.
    """
    sales, month = with_month(sales), F.coalesce("order_month", F.lit(""))
    # One row per month; a large month is dealt over several files by a hash of its rows.
    sizes = counted.select(order_month().alias("order_month")).groupBy(month.alias("month")).agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    part = F.pmod(F.xxhash64(*LANDING.names), F.col("files"))
    dealt = sales.join(F.broadcast(sizes), month == F.col("month")).repartition("month", part).select(*BY_MONTH.names)
    staging = new_work_dir(spark, "months")
    dealt.write.partitionBy("order_month").parquet(staging)
    name = files.move_in(spark, staging, path)
    folders = fs.list_dirs(spark, f"{path.rstrip('/')}/{name}/{MONTH}*")
    return [f"{name}/{folder.rstrip('/').rsplit('/', 1)[1]}" for folder in folders]


def month_of(folder: str) -> str | None:
    """The month that a folder of the landing holds."""
    value = folder.rsplit(MONTH, 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def not_yet_merged(fed: DataFrame, offsets: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """The fed sales beyond the merged offsets, and the offsets once they are merged too."""
    at = F.concat_ws(":", "topic", "msg_partition")
    if offsets:
        done = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
        fed = fed.filter(F.col("msg_offset") > F.coalesce(F.try_element_at(done, at), F.lit(-1)))
    # The messages are parsed once.
    fed = materialise(fed, "fed-sales")
    # One row per topic and partition of the broker.
    reached = fed.groupBy(at.alias("at")).agg(F.max("msg_offset").alias("reached")).collect()
    return fed, offsets | {r["at"]: r["reached"] for r in reached}


def rewrite(
    spark: SparkSession, path: str, collapse: bool, rows_per_file: int = ROWS_PER_FILE, first: DataFrame | None = None,
    fed: DataFrame | None = None,
) -> list[str | None]:
    """Rewrite the whole landing by month and return its months; batches that arrive meanwhile stay beside them.

    A landing that does not exist yet starts with the rows of ``first``.  A
    collapse can take in the sales of ``fed``.
    """
    old = files.current(spark, path)
    new = files.batches(spark, path, old)
    names = [*(old.folders if old else files.first_files(spark, path)), *new]
    if first is not None and names:
        raise ValueError(f"{path} holds sales already")
    stored = rows = first if first is not None else files.read_paths(spark, [f"{path.rstrip('/')}/{name}" for name in names], LANDING)
    taken, offsets = (old.taken, old.offsets) if old else ([], {})
    if fed is not None:
        fed, offsets = not_yet_merged(fed, offsets)
        rows = versions.upsert_landed_sales(rows, fed, F.col("order_date"))
        stored = stored.select(*LANDING.names).unionByName(fed.select(*LANDING.names))
    elif collapse:
        latest = versions.latest_by_key(rows, "id", [F.coalesce("modified_at", "created_at"), F.col("order_date")], LANDING.names)
        rows = latest.unionByName(rows.filter("id IS NULL"))
    months = write_months(spark, rows, path, stored, rows_per_file)
    merged = collapse or (old is not None and old.merged and not new)
    files.switch(spark, path, old, files.Version(months, [*taken, *new], merged, offsets))
    return [month_of(name) for name in months]


def compact(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the landing into few files per month without changing a sale."""
    rewrite(spark, path, collapse=False, rows_per_file=rows_per_file)


def collapse(spark: SparkSession, path: str, first: DataFrame | None = None, fed: DataFrame | None = None) -> list[str | None]:
    """Keep the latest version of each sale id, and every row without an id; merges start from there.

    With ``first``, a new landing is made of those sales.  With ``fed``, typed
    sales with the position of their messages, these are merged in the same
    rewrite.  Returns the months of the landing.
    """
    return rewrite(spark, path, collapse=True, first=first, fed=fed)


def is_merged(version: files.Version | None) -> bool:
    """Whether every sale id of the landing's months has one row."""
    return version is not None and version.merged


def read_by_month(spark: SparkSession, path: str, months: list[str | None] | None = None) -> DataFrame:
    """The landing with each sale's month; with ``months``, only the folders of those months are read."""
    paths = files.data_paths(spark, path)
    if months is not None:
        paths = [p for p in paths if MONTH not in p or month_of(p) in months]
    rows = with_month(files.read_paths(spark, paths, LANDING))
    return rows if months is None else rows.filter(reduce(Column.__or__, [F.col("order_month").eqNullSafe(F.lit(m)) for m in months], F.lit(False)))


def merge(spark: SparkSession, path: str, fed: DataFrame) -> list[str | None]:
    """Merge fed sales so that each id holds its latest version, rewriting only the months that change.

    ``fed`` are typed sales with the position of their messages.  Batches that
    streams have appended are merged too.  The id column of the months, read
    by itself, tells where the fed sales already are.  The highest offset of
    each topic and partition is kept with the version, and messages up to it
    are skipped, so that merging a feed again changes nothing, not even for
    sales without an id.  A landing that was never merged is collapsed in the
    same rewrite, which takes all months.  Returns the months that were rewritten.
    """
    with intermediate_tables(spark):
        return _merge(spark, path, fed)


def _merge(spark: SparkSession, path: str, fed: DataFrame) -> list[str | None]:
    old = files.current(spark, path)
    if not is_merged(old):
        return collapse(spark, path, fed=fed)
    fed, offsets = not_yet_merged(fed, old.offsets)
    new = files.batches(spark, path, old)
    folders = [f"{path.rstrip('/')}/{name}" for name in old.folders]
    landed = files.read_paths(spark, folders, LANDING)
    streamed = files.read_paths(spark, [f"{path.rstrip('/')}/{b}" for b in new], LANDING)

    # Every version of the sales that arrive, landed ones included, and the one that stays.
    ids = fed.select("id").union(streamed.select("id")).filter("id IS NOT NULL").distinct()
    known = materialise(landed.join(ids, "id", "left_semi").select(*LANDING.names), "known-sales")
    stay = materialise(versions.upsert_landed_sales(known.unionByName(streamed), fed), "latest-sales")
    # Rows that come and go cancel out unless they differ.
    changes = (
        stay.withColumn("n", F.lit(1)).unionByName(known.withColumn("n", F.lit(-1)))
        .groupBy(*LANDING.names).agg(F.sum("n").alias("n")).filter("n != 0")
    )
    # One row per month.
    months = [r[0] for r in changes.select(order_month()).distinct().collect()]
    kept = [name for name in old.folders if month_of(name) not in months]
    rewritten = []
    if months:
        touched = files.read_paths(spark, [f"{path.rstrip('/')}/{name}" for name in old.folders if name not in kept], LANDING)
        others = touched.join(ids, "id", "left_anti").select(*LANDING.names)
        in_months = reduce(Column.__or__, [order_month().eqNullSafe(F.lit(m)) for m in months])
        arrived = stay.filter(in_months)
        rewritten = write_months(spark, others.unionByName(arrived), path, touched.unionByName(arrived))
    files.switch(spark, path, old, files.Version([*kept, *rewritten], [*old.taken, *new], True, offsets))
    return months


def merge_report(spark: SparkSession, path: str, fed: DataFrame) -> DataFrame:
    """Merge fed sales and tell for each month its rows before and after, and whether it was rewritten."""
    before = files.read_paths(spark, files.data_paths(spark, path), LANDING)
    if not is_merged(files.current(spark, path)):
        # So that the merge tells which months the fed sales change.
        collapse(spark, path)
    months = merge(spark, path, fed)
    after = files.read_folder(spark, path, LANDING)
    counted = before.select(order_month().alias("order_month"), F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(order_month().alias("order_month"), F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    changed = reduce(Column.__or__, [F.col("order_month").eqNullSafe(F.lit(m)) for m in months], F.lit(False))
    return counted.groupBy("order_month").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after")).withColumn("rewritten", changed)
