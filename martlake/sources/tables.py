"""Scans of the landing zone: one Parquet table per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlake.schemas import TABLES
from martlake.session import pin_utc
from martlake.sinks import files


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a landed table with its declared schema.

    Giving the reader the schema fixes column order and types and spares
    reading file footers to plan the query; filters and column pruning still
    reach the scan.  A table may be one file or a folder whose appended
    batches sit in sub-folders; both are read whole.
    """
    pin_utc(spark)
    return files.read_folder(spark, table_path(root, name), schema or TABLES[name])
