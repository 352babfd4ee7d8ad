"""File sinks: snapshots, table replacement in one step, and exactly-once batch appends.

A table here is a folder.  Rows are appended as one committed sub-folder per
batch (``batch-<stream>-<id>``), renamed into place from a hidden staging
folder; a batch whose folder exists is already committed, so a retried
micro-batch writes nothing twice.  Batches never move.

A job that rewrites the table writes its rows to a hidden folder and then
switches one small pointer file, which names the folders that hold the table
and the batches that the rewrite has taken in.  Readers take those folders and
every batch that is not on the list, so a batch that arrives while a rewrite
runs is neither lost nor read twice.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martlake.sinks import fs


POINTER = "_current"
VERSION = "_version"


@dataclass(frozen=True)
class Version:
    """What a rewritten table consists of: its folders and the batches that they include.

    A merged table has one row per key; ``offsets`` are those merged so far, by topic and partition.
    """

    folders: list[str]
    taken: list[str] = field(default_factory=list)
    merged: bool = False
    offsets: dict[str, int] = field(default_factory=dict)


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet copy of a derived table; write errors propagate."""
    df.write.mode(mode).parquet(path)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (any ``n`` rows without it): a per-partition top-k, then a merge."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def current(spark: SparkSession, path: str) -> Version | None:
    """The current version of the table at ``path``, or None if it was never rewritten."""
    text = fs.read_text(spark, f"{path.rstrip('/')}/{POINTER}")
    return Version(**json.loads(text)) if text else None


def batches(spark: SparkSession, path: str, version: Version | None) -> list[str]:
    """Names of the committed batches that a version does not include."""
    names = [folder.rstrip("/").rsplit("/", 1)[1] for folder in fs.list_dirs(spark, f"{path.rstrip('/')}/batch-*")]
    return sorted(set(names) - set(version.taken if version else []))


def data_paths(spark: SparkSession, path: str) -> list[str]:
    """Everything that holds rows of the table at ``path`` now."""
    version = current(spark, path)
    if version is None:
        return [path]
    return [f"{path.rstrip('/')}/{name}" for name in [*version.folders, *batches(spark, path, version)]]


def first_files(spark: SparkSession, path: str) -> list[str]:
    """Names of what a table that was never rewritten holds beside its batches."""
    found = [*fs.list_files(spark, f"{path.rstrip('/')}/*"), *fs.list_dirs(spark, f"{path.rstrip('/')}/*")]
    names = [name.rstrip("/").rsplit("/", 1)[1] for name in found]
    return [name for name in names if not name.startswith(("_", ".", "batch-"))]


def read_paths(spark: SparkSession, paths: list[str], schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """Read whole folders of files, sub-folders included."""
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(recursiveFileLookup="true", **options)
    return (reader.schema(schema) if schema is not None else reader).load(paths)


def read_folder(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table: its current version and the batches committed since."""
    return read_paths(spark, data_paths(spark, path), schema, fmt, **options)


def switch(spark: SparkSession, path: str, old: Version | None, new: Version) -> None:
    """Make ``new`` the current version, which is the only step that readers notice.

    One rewrite of a table may run at a time: if another one has switched
    since ``old`` was read, this one fails and changes nothing.
    """
    if current(spark, path) != old:
        raise RuntimeError(f"{path} was rewritten by another job meanwhile; run this one again")
    fs.replace_file(spark, f"{path.rstrip('/')}/{POINTER}", json.dumps(vars(new)))


def move_in(spark: SparkSession, staging: str, path: str) -> str:
    """Move a staged folder below the table, where readers do not see it yet; returns its name."""
    name = f"{VERSION}-{uuid.uuid4().hex[:12]}"
    if not fs.rename(spark, staging, f"{path.rstrip('/')}/{name}"):
        raise RuntimeError(f"could not move the new version into {path}")
    return name


def swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Make the staged folder the whole table at ``path``, in place of all rows and batches committed before.

    Folders of earlier versions stay until they are deleted by hand: running
    readers may still need them.
    """
    old = current(spark, path)
    taken = batches(spark, path, None)
    switch(spark, path, old, Version([move_in(spark, staging, path)], taken))


def replace_table(spark: SparkSession, df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` by ``df`` as one step.

    The rows are computed and written to a hidden staging folder first, so a
    failed computation leaves the table untouched; the staged folder is then
    swapped in.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    try:
        out.write.mode("errorifexists").parquet(staging)
    except Exception:
        fs.remove_own(spark, staging)
        raise
    swap_in(spark, staging, path)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a checkpoint belongs to; restarts keep it, another checkpoint has another."""
    metadata = fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata")
    if metadata is None:
        raise RuntimeError(f"no stream has started with the checkpoint {checkpoint}")
    return json.loads(metadata)["id"]


def batch_name(writer: str, batch_id: int) -> str:
    """The folder of a table that holds one micro-batch of a stream."""
    return f"batch-{writer}-{batch_id:012d}"


def append_batch_once(
    spark: SparkSession, df: DataFrame, path: str, batch_id: int, writer: str,
    fmt: str = "parquet", **options,
) -> bool:
    """Append one micro-batch to a table folder exactly once.

    ``writer`` names the stream (and its output, if it has several): batches
    are numbered per stream, so several streams can share a folder.  Returns
    False when that batch was committed before (a retry).  A commit that
    fails for another reason raises, and the batch can be retried.
    """
    target = f"{path.rstrip('/')}/{batch_name(writer, batch_id)}"
    if fs.exists(spark, target):
        return False
    staging = f"{path.rstrip('/')}/_staging-{writer}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    try:
        df.write.mode("errorifexists").format(fmt).options(**options).save(staging)
        committed = fs.rename(spark, staging, target)
    except Exception:
        fs.remove_own(spark, staging)
        raise
    if committed:
        return True
    fs.remove_own(spark, staging)
    if fs.exists(spark, target):
        # Another attempt of the same batch committed first.
        return False
    raise RuntimeError(f"could not commit batch {batch_id} to {target}")
