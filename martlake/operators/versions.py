"""Collapsing logs to the tables they denote: the latest version of each key.

All of these are a ``groupBy(key)`` with ``max``, an aggregate that Spark
evaluates partially before the shuffle, so replays of a hot key are merged
map-side and no key's versions are ever gathered into one task as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.schemas import LANDING


def latest_by_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row whose ``order`` struct is greatest, ties going to the greatest row."""
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.struct(*order).alias("_order"), row.alias("_row"))).alias("_v"))
        .select("_v._row.*")
    )


def latest_sales_by_id(typed_with_meta: DataFrame) -> DataFrame:
    """The last-arrived typed row per sale id: latest ``msg_time``, then highest
    (topic, partition, offset).  Rows without an id are left out."""
    return latest_by_key(
        typed_with_meta,
        "id",
        [F.col("msg_time"), F.col("topic"), F.col("msg_partition"), F.col("msg_offset")],
        [f.name for f in LANDING.fields],
    )


def upsert_landed_sales(landed: DataFrame, feed_with_meta: DataFrame, landed_time: Column | None = None) -> DataFrame:
    """Merge fed sales into the landing table so each sale id holds its latest version.

    The version is ``modified_at``, or ``created_at`` when that is NULL; on a
    tie a fed row beats a landed one, and among fed rows the later
    ``msg_time``, then the higher ``msg_offset`` wins, and among landed rows
    the one with the latest ``landed_time``, if given.  Rows without an id
    from either side are kept as they are.  Merging the same feed again
    changes nothing, since the winners are already in the table.
    """
    cols = [f.name for f in LANDING.fields]
    ranked = landed.select(
        *cols,
        F.lit(0).alias("_from_feed"),
        (F.lit(None) if landed_time is None else landed_time).cast("timestamp").alias("_time"),
        F.lit(None).cast("long").alias("_msg_offset"),
    ).unionByName(
        feed_with_meta.select(
            *cols,
            F.lit(1).alias("_from_feed"),
            F.col("msg_time").alias("_time"),
            F.col("msg_offset").alias("_msg_offset"),
        )
    )
    version = F.coalesce(F.col("modified_at"), F.col("created_at"))
    winners = latest_by_key(
        ranked.withColumn("_version", version),
        "id",
        [F.col("_version"), F.col("_from_feed"), F.col("_time"), F.col("_msg_offset")],
        cols,
    )
    return winners.unionByName(ranked.filter(F.col("id").isNull()).select(*cols))


def refresh_snapshot(
    snapshot: DataFrame | None, updates_with_meta: DataFrame, columns: list[str]
) -> DataFrame:
    """Replace or add snapshot rows by id with the latest update of each id.

    The latest update per id is the one with the latest ``msg_time``, then the
    highest ``msg_offset``.  Snapshot rows whose id has no update stay as they
    are.  The snapshot side joins on id only through an anti join, so it is
    never collapsed or reordered.
    """
    latest = latest_by_key(
        updates_with_meta, "id", [F.col("msg_time"), F.col("msg_offset")], columns
    )
    if snapshot is None:
        return latest
    kept = snapshot.select(*columns).join(latest.select("id"), "id", "left_anti")
    return kept.unionByName(latest)
