"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martlake.session import new_work_dir
from martlake.sinks import fs

_watched: list[list[str]] = []


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The copy outlives any executor, cuts the lineage, and is computed once
    however often it is used.
    """
    path = new_work_dir(df.sparkSession, name)
    for made in _watched[-1:]:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``materialise`` writes inside this block once it ends.

    The block gets the list of them; a table taken off the list stays.
    """
    made: list[str] = []
    _watched.append(made)
    try:
        yield made
    finally:
        _watched.remove(made)
        for path in made:
            fs.remove_own(spark, path)
