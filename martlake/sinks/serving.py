"""Publishing derived tables to the serving store.

The serving store is a column store whose tables are created from the
DataFrame schema with a required sort key.  Two backends share one
contract: a Parquet folder per table (files sorted by the key), and any
JDBC column store, whose DDL follows the MergeTree dialect.

The contract of :func:`publish_table`:

* the sort key is required, as a list or comma-separated text;
* the table is created when absent and an existing table is never altered;
* sort-key columns are declared non-nullable, so NULL keys are refused
  before the target changes unless fill values are given;
* the rows are computed in full before an overwrite removes anything;
* write errors are raised, never swallowed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.sinks import files, fs


def serving_type(data_type: T.DataType) -> str:
    """Serving column type of a Spark type; unlisted types are served as text."""
    if isinstance(data_type, T.DecimalType):
        return f"Decimal({data_type.precision},{data_type.scale})"
    mapping = {
        T.StringType: "String",
        T.IntegerType: "Int32",
        T.LongType: "Int64",
        T.DoubleType: "Float64",
        T.FloatType: "Float32",
        T.BooleanType: "UInt8",
        T.DateType: "Date",
        T.TimestampType: "DateTime64(3)",
    }
    for spark_type, name in mapping.items():
        if isinstance(data_type, spark_type):
            return name
    return "String"


def parse_sort_key(sort_key) -> list[str]:
    if isinstance(sort_key, str):
        keys = [k.strip() for k in sort_key.split(",")]
    else:
        keys = [str(k).strip() for k in (sort_key or [])]
    keys = [k for k in keys if k]
    if not keys:
        raise ValueError("a sort key is required to publish a table")
    return keys


def serving_columns(schema: T.StructType, keys: list[str]) -> list[tuple[int, str, str]]:
    """(position, column, serving type): key columns bare, every other column Nullable."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        t = serving_type(f.dataType)
        out.append((i, f.name, t if f.name in keys else f"Nullable({t})"))
    return out


def bare_type(serving: str) -> str:
    """A serving type without its Nullable wrapper, which depends on the sort key only."""
    return serving.removeprefix("Nullable(").removesuffix(")") if serving.startswith("Nullable(") else serving


def default_fill(data_type: T.DataType):
    """A stand-in for a NULL key of the given type."""
    if isinstance(data_type, T.StringType):
        return ""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return -1
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return -1.0
    if isinstance(data_type, T.DateType):
        return dt.date(1970, 1, 1)
    if isinstance(data_type, T.TimestampType):
        return dt.datetime(1970, 1, 1)
    if isinstance(data_type, T.BooleanType):
        return False
    raise ValueError(f"no default fill value for {data_type}")


def fill_keys(df: DataFrame, keys: list[str], fill_values: dict | None) -> DataFrame:
    if not fill_values:
        return df
    out = df
    for k in keys:
        if k in fill_values:
            dtype = df.schema[k].dataType
            out = out.withColumn(k, F.coalesce(F.col(k), F.lit(fill_values[k]).cast(dtype)))
    return out


def refuse_null_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise when any key column holds a NULL (one small job, stops at the first hit)."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    if df.filter(cond).limit(1).count() > 0:
        raise ValueError(f"NULL values in sort key {keys}; give fill values to publish them")


def create_table_ddl(table: str, columns, keys: list[str]) -> str:
    """MergeTree DDL that creates the table only when it is absent."""
    cols = ", ".join(f"`{name}` {typ}" for _, name, typ in columns)
    order = ", ".join(f"`{k}`" for k in keys)
    return f"CREATE TABLE IF NOT EXISTS `{table}` ({cols}) ENGINE = MergeTree ORDER BY ({order})"


@dataclass
class ParquetServingStore:
    """Serving tables as Parquet folders below ``root``; table DDL is kept under ``root/_ddl``."""

    root: str

    def table_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def ddl_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_ddl/{table}.json"

    def create_table_if_absent(self, spark: SparkSession, table: str, columns, keys: list[str]) -> list:
        existing = fs.read_text(spark, self.ddl_path(table))
        if existing is not None:
            return [tuple(c) for c in json.loads(existing)["columns"]]
        fs.write_text(spark, self.ddl_path(table), json.dumps({"columns": columns, "order_by": keys}))
        return columns

    def write_staged(self, spark: SparkSession, staging: str, table: str, keys: list[str], mode: str) -> None:
        """Commit a staged folder: swap it in on overwrite, add it as one batch folder on append."""
        path = self.table_path(table)
        if mode == "overwrite":
            files.swap_in(spark, staging, path)
        elif not fs.rename(spark, staging, f"{path}/batch-publish-{uuid.uuid4().hex[:12]}"):
            raise RuntimeError(f"could not append to {path}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return files.read_folder(spark, self.table_path(table))


@dataclass
class JdbcServingStore:
    """A JDBC column store (MergeTree DDL).  Needs the store's JDBC driver on the classpath."""

    url: str
    properties: dict = field(default_factory=dict)

    def _execute(self, spark: SparkSession, sql: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.execute(sql)
            stmt.close()
        finally:
            conn.close()

    def create_table_if_absent(self, spark: SparkSession, table: str, columns, keys: list[str]) -> list:
        """Create the table if needed; returns the columns that it has."""
        self._execute(spark, create_table_ddl(table, columns, keys))
        return self.declared_columns(spark, table)

    def declared_columns(self, spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
        """(position, column, serving type) as the store has them."""
        query = f"(SELECT position, name, type FROM system.columns WHERE database = currentDatabase() AND table = '{table}') c"
        rows = spark.read.jdbc(self.url, query, properties=self.properties).collect()
        return sorted((int(r["position"]), r["name"], r["type"]) for r in rows)

    def write_staged(self, spark: SparkSession, staging: str, table: str, keys: list[str], mode: str) -> None:
        """Append the staged rows, or load them into a second table and exchange the two in one step."""
        rows, target = spark.read.parquet(staging), table
        if mode == "overwrite":
            target = f"{table}_{uuid.uuid4().hex[:12]}"
            self._execute(spark, create_table_ddl(target, serving_columns(rows.schema, keys), keys))
        try:
            rows.write.jdbc(self.url, f"`{target}`", mode="append", properties=self.properties)
            if mode == "overwrite":
                self._execute(spark, f"EXCHANGE TABLES `{target}` AND `{table}`")
        finally:
            if mode == "overwrite":
                self._execute(spark, f"DROP TABLE `{target}`")
        fs.remove_own(spark, staging)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, f"`{table}`", properties=self.properties)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    store,
    table: str,
    sort_key,
    mode: str = "append",
    fill_values: dict | None = None,
    staging_root: str | None = None,
) -> list[tuple[int, str, str]]:
    """Publish ``df`` to ``store`` as ``table`` and return its serving column list.

    With fill values, NULL keys are replaced by them; without, NULL keys are
    refused before the target is touched.  The rows are materialised to a
    staging folder first (``staging_root``, or the Parquet store's own root),
    so an overwrite never truncates before the new rows exist.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode}")
    keys = parse_sort_key(sort_key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"sort key columns {missing} are not in the table")
    columns = serving_columns(df.schema, keys)
    root = staging_root or getattr(store, "root", None)
    if root is None:
        raise ValueError("a staging folder is required for this store")

    # Compute the rows once, into a hidden staging folder, before anything else.
    staging = f"{root.rstrip('/')}/_staging-{table}-{uuid.uuid4().hex[:12]}"
    out = fill_keys(df, keys, fill_values).sortWithinPartitions(*keys)
    try:
        out.write.mode("errorifexists").parquet(staging)
        if not fill_values or any(k not in fill_values for k in keys):
            refuse_null_keys(spark.read.parquet(staging), keys)
        declared = store.create_table_if_absent(spark, table, columns, keys)
        if [(c[1], bare_type(c[2])) for c in declared] != [(c[1], bare_type(c[2])) for c in columns]:
            raise ValueError(f"serving table {table} exists with other columns or types; it is never altered")
        store.write_staged(spark, staging, table, keys, mode)
    except Exception:
        fs.remove_own(spark, staging)
        raise
    return declared
