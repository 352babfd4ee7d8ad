"""A live board of completed sales per branch and hour, corrected when sales are updated.

The stream keeps the versions of every sale id in a table beside its checkpoint.
A new version takes the earlier one off the board and puts itself on it, so that
an update may move a sale to another branch or hour.  Each micro-batch commits
the sum of these corrections per cell once, and the board is the sum of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import facts, feeds
from martlake.session import new_work_dir
from martlake.sinks import files, fs
from martlake.sources.feeds import read_feed_stream
from martlake.streaming.sales import Trigger, _run

# The place of a message in time; a later one replaces an earlier one.
PLACE = ["sent", "topic", "msg_partition", "msg_offset"]
MEASURES = ["sales", "units", "unit_values", "gmv", "gmv_values"]
CELLS = f"cell string, {', '.join(f'{m} long' for m in MEASURES)}"
# ``seen`` falls with every batch: of a message that arrives again, what it said first counts.
VERSION = [*PLACE, "seen", "cell", *MEASURES]
VERSIONS = f"id string, sent long, topic string, msg_partition int, msg_offset long, seen long, {CELLS}"
CELL_KEY = "branch_id long, order_hour timestamp"


def contributions(messages: DataFrame, product: DataFrame) -> DataFrame:
    """What each message of a sale adds to which cell of the board; no cell unless the sale is completed.

    NULL quantities and prices count as no value, so that a cell without any
    has a NULL sum.
    """
    sales = feeds.typed_sales(messages, keep_meta=True).filter("id IS NOT NULL")
    priced = sales.join(product.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
    amount = F.col("quantity") * F.col("price")
    hour = F.date_trunc("hour", "order_date").alias("order_hour")
    return priced.select(
        "id", F.unix_micros("msg_time").alias("sent"), *PLACE[1:],
        F.when(F.coalesce(facts.is_completed(), F.lit(False)), F.to_json(F.struct("branch_id", hour))).alias("cell"),
        F.lit(1).cast("long").alias("sales"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("units"), F.col("quantity").isNotNull().cast("long").alias("unit_values"),
        F.coalesce(amount, F.lit(0)).cast("long").alias("gmv"), amount.isNotNull().cast("long").alias("gmv_values"),
    )


def corrections(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """What to take off the board and what to add, now that versions have arrived beside the known ones."""
    held = known.join(arrived.select("id"), "id", "left_semi").withColumn("held", F.lit(True))
    version = F.struct(*VERSION)
    latest = held.unionByName(arrived.withColumn("held", F.lit(False))).groupBy("id").agg(
        F.max(F.when(F.col("held"), version)).alias("before"), F.max(version).alias("after")
    )
    moves = [F.struct(F.col(f"{side}.cell"), *[(sign * F.col(f"{side}.{m}")).alias(m) for m in MEASURES]) for side, sign in (("before", -1), ("after", 1))]
    return latest.filter(~F.col("before").eqNullSafe(F.col("after"))).select(F.inline(F.array(*moves))).filter("cell IS NOT NULL")


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per sale id: its latest version."""
    return versions.groupBy("id").agg(F.max(F.struct(*VERSION)).alias("version")).select("id", "version.*")


def add_up(cells: DataFrame) -> DataFrame:
    """One row per cell, without those that all sales have left again."""
    sums = cells.groupBy("cell").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.filter(" OR ".join(f"{m} != 0" for m in MEASURES))


def live_branch_sales_stream(
    spark: SparkSession, feed, product: DataFrame, board: str, checkpoint: str, trigger: Trigger = Trigger(),
    max_files_per_trigger: int | None = None, fold_every: int = 100,
):
    """Keep the board up to date while messages arrive; a restart with the same checkpoint goes on where it stopped.

    The versions never expire, since a message counts however late it comes.
    They lie in files, not in memory, and each batch looks up the ids that it
    brings.  Every ``fold_every`` batches the board is rewritten as one, and so
    are the versions, of which only the latest of each sale stays.
    """
    versions, written = f"{checkpoint.rstrip('/')}/versions", set()

    def commit(batch: DataFrame, batch_id: int) -> None:
        stream = files.stream_id(spark, checkpoint)
        name = files.batch_name(stream, batch_id)
        if fs.exists(spark, f"{board.rstrip('/')}/{name}"):
            return
        # The messages are parsed once; a batch that broke off after this step goes on from here.
        seen = contributions(batch, product).withColumn("seen", F.lit(-batch_id).cast("long"))
        if files.append_batch_once(spark, seen, versions, batch_id, stream):
            written.add(name)
        arrived = files.read_paths(spark, [f"{versions}/{name}"], VERSIONS)
        known = files.read_paths(spark, [f"{versions}/{n}" for n in parts(spark, versions) if n != name], VERSIONS)
        committed = files.append_batch_once(spark, add_up(corrections(arrived, known)), board, batch_id, stream)
        if committed and (batch_id + 1) % fold_every == 0:
            fold(spark, board, CELLS, add_up)
            # Nobody else reads the versions, so what this run has written of them goes once it is replaced.
            replaced = written.intersection(parts(spark, versions))
            written.add(fold(spark, versions, VERSIONS, latest_versions))
            for old in replaced:
                fs.remove_own(spark, f"{versions}/{old}")
                written.remove(old)

    writer = read_feed_stream(spark, feed, max_files_per_trigger).writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _run(trigger.apply(writer).start(), trigger)


def parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders that hold a table of batches now."""
    version = files.current(spark, path)
    return [*(version.folders if version else []), *files.batches(spark, path, version)]


def fold(spark: SparkSession, path: str, schema: str, summary: Callable[[DataFrame], DataFrame]) -> str:
    """Rewrite a table's batches as one, and return its name; batches that arrive meanwhile are kept."""
    old = files.current(spark, path)
    new = files.batches(spark, path, old)
    names = [*(old.folders if old else []), *new]
    staging = new_work_dir(spark, "board")
    summary(files.read_paths(spark, [f"{path.rstrip('/')}/{name}" for name in names], schema)).write.parquet(staging)
    folded = files.move_in(spark, staging, path)
    files.switch(spark, path, old, files.Version([folded], [*(old.taken if old else []), *new]))
    return folded


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board now: completed sales, units and gross value per branch and hour."""
    cells = add_up(files.read_folder(spark, board, CELLS)).withColumn("key", F.from_json("cell", CELL_KEY))
    return cells.filter("sales > 0").select(
        "key.*", "sales", F.when(F.col("unit_values") > 0, F.col("units")).alias("unit_sold"), F.when(F.col("gmv_values") > 0, F.col("gmv")).alias("gmv"),
    )
