"""Serving store, atomic replacement, exactly-once appends and seed CSV loading."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.plans.dimensions import SEED_CSV_OPTIONS, load_seed_csv
from martlake.sinks import files
from martlake.sinks.serving import JdbcServingStore, ParquetServingStore, publish_table, serving_columns, serving_type
from martlake.sources.tables import read_table


def test_serving_types():
    assert serving_type(T.StringType()) == "String"
    assert serving_type(T.DecimalType(38, 14)) == "Decimal(38,14)"
    assert serving_type(T.TimestampType()) == "DateTime64(3)"
    assert serving_type(T.ArrayType(T.IntegerType())) == "String"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.LongType())])
    assert serving_columns(schema, ["id"]) == [(1, "id", "Int64"), (2, "price", "Nullable(Int64)")]


def test_publish_refuses_null_keys_before_touching_the_target(spark, scratch):
    store = ParquetServingStore(f"{scratch}/serving")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    publish_table(spark, good, store, "t", "id", mode="overwrite")
    bad = spark.createDataFrame([(None, "x"), (3, "c")], "id bigint, v string")
    with pytest.raises(ValueError, match="NULL"):
        publish_table(spark, bad, store, "t", ["id"], mode="overwrite")
    assert sorted(r.id for r in store.read(spark, "t").collect()) == [1, 2]
    publish_table(spark, bad, store, "t", "id", mode="overwrite", fill_values={"id": -1})
    assert sorted(r.id for r in store.read(spark, "t").collect()) == [-1, 3]
    publish_table(spark, good, store, "t", "id, v", mode="append", fill_values={"id": -1, "v": ""})
    assert store.read(spark, "t").count() == 4


def test_publish_requires_a_key_and_never_alters_a_table(spark, scratch):
    store = ParquetServingStore(f"{scratch}/serving")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    with pytest.raises(ValueError, match="sort key"):
        publish_table(spark, df, store, "t", " , ", mode="overwrite")
    publish_table(spark, df, store, "t", "id", mode="overwrite")
    with pytest.raises(ValueError, match="never altered"):
        publish_table(spark, df.withColumn("w", F.lit(1)), store, "t", "id", mode="overwrite")
    with pytest.raises(ValueError, match="never altered"):
        publish_table(spark, df.withColumn("id", F.col("id").cast("string")), store, "t", "id", mode="overwrite")
    assert store.read(spark, "t").columns == ["id", "v"]


def test_failed_computation_leaves_table_unchanged(spark, scratch):
    path = f"{scratch}/table"
    spark.range(3).write.parquet(path)
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        files.replace_table(spark, failing, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    files.replace_table(spark, spark.range(7), path)
    assert files.read_folder(spark, path).count() == 7


def test_a_replacement_that_stops_halfway_leaves_the_whole_table(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    files.replace_table(spark, spark.range(3), path)
    with monkeypatch.context() as broken:
        broken.setattr(files.fs, "replace_file", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            files.replace_table(spark, spark.range(9), path)
    assert files.read_folder(spark, path).count() == 3
    files.append_batch_once(spark, spark.range(1), path, 0, "one")
    merged = files.read_folder(spark, path)
    files.replace_table(spark, merged, path)
    assert not files.append_batch_once(spark, spark.range(1), path, 0, "one")
    assert files.read_folder(spark, path).count() == 4


def test_jdbc_overwrite_loads_before_it_swaps(spark, scratch, monkeypatch):
    store, steps = JdbcServingStore("jdbc:none"), []
    rows = spark.createDataFrame([(1, "a")], "id bigint, v string")
    monkeypatch.setattr(JdbcServingStore, "_execute", lambda self, _, sql: steps.append(sql.split(" (")[0]))
    monkeypatch.setattr(JdbcServingStore, "declared_columns", lambda self, *_: [(1, "id", "Int64"), (2, "v", "Nullable(String)")])
    monkeypatch.setattr(type(rows.write), "jdbc", lambda self, url, table, **_: steps.append(f"load {table}"))
    publish_table(spark, rows, store, "t", "id", mode="overwrite", staging_root=scratch)
    second = steps[2].removeprefix("load ")
    assert steps == ["CREATE TABLE IF NOT EXISTS `t`", f"CREATE TABLE IF NOT EXISTS {second}", f"load {second}",
                     f"EXCHANGE TABLES {second} AND `t`", f"DROP TABLE {second}"]
    for changed in (rows.withColumn("w", F.lit(1)), rows.withColumn("v", F.lit(1))):
        with pytest.raises(ValueError, match="never altered"):
            publish_table(spark, changed, store, "t", "id", mode="overwrite", staging_root=scratch)


def test_append_batch_once_is_idempotent_per_stream(spark, scratch):
    path = f"{scratch}/landing"
    spark.range(2).write.parquet(path)
    assert files.append_batch_once(spark, spark.range(10, 13), path, 0, "one")
    assert not files.append_batch_once(spark, spark.range(10, 13), path, 0, "one")
    assert files.append_batch_once(spark, spark.range(20, 21), path, 1, "one")
    assert files.append_batch_once(spark, spark.range(30, 31), path, 0, "two")
    assert sorted(r.id for r in files.read_folder(spark, path).collect()) == [0, 1, 10, 11, 12, 20, 30]


def test_failed_commit_raises_and_a_retry_lands_the_batch_once(spark, scratch, monkeypatch):
    path = f"{scratch}/landing"
    with monkeypatch.context() as broken:
        broken.setattr(files.fs, "rename", lambda *_: False)
        with pytest.raises(RuntimeError, match="could not commit"):
            files.append_batch_once(spark, spark.range(3), path, 0, "one")
    assert files.append_batch_once(spark, spark.range(3), path, 0, "one")
    assert files.read_folder(spark, path).count() == 3


def test_load_seed_csv(spark, scratch):
    schema = "id bigint, name string, address string"
    # Made-up seed rows: a multi-line address, doubled quotes, a comma and a NULL.
    rows = [(1, 'Toko "Satu"', "Jalan A No. 1,\nKota"), (2, None, "x"), (3, " Tiga ", None), (4, "", " ")]
    good = spark.createDataFrame(rows, schema)
    good.coalesce(1).write.options(**SEED_CSV_OPTIONS).csv(f"{scratch}/branch_csv")
    (part,) = [f for f in os.listdir(f"{scratch}/branch_csv") if f.endswith(".csv")]
    with open(f"{scratch}/broken.csv", "w") as fh:
        fh.write("id,name,address\nnot-a-number,x,y\n")
    manifest = {
        "branch": f"{scratch}/branch_csv/{part}",
        "broken": f"{scratch}/broken.csv",
        "tbl_sales": f"{scratch}/absent.csv",
    }
    declared = good.schema
    schemas = {"branch": declared, "broken": declared}
    report = {r.table_name: (r.status, r.row_count) for r in load_seed_csv(spark, manifest, f"{scratch}/tables", schemas).collect()}
    assert report == {"branch": ("loaded", 4), "broken": ("failed", None), "tbl_sales": ("missing", None)}
    loaded = sorted(map(tuple, files.read_folder(spark, f"{scratch}/tables/branch").collect()))
    assert loaded == sorted(rows)


def test_seed_tables_load_value_for_value(spark, mid_root, scratch):
    tables = ["branch", "customers", "employee", "employee_schedule", "product", "promotions"]
    for table in tables:
        read_table(spark, mid_root, table).coalesce(1).write.options(**SEED_CSV_OPTIONS).csv(f"{scratch}/{table}_csv")
    manifest = {t: files.fs.list_files(spark, f"{scratch}/{t}_csv/part-*.csv")[0] for t in tables}
    load_seed_csv(spark, manifest, f"{scratch}/tables")
    for table in tables:
        source, loaded = read_table(spark, mid_root, table), files.read_folder(spark, f"{scratch}/tables/{table}")
        assert source.exceptAll(loaded).isEmpty() and loaded.exceptAll(source).isEmpty(), table


def test_merge_tree_ddl():
    from martlake.sinks.serving import create_table_ddl

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("gmv", T.LongType())])
    ddl = create_table_ddl("daily", serving_columns(schema, ["name", "date"]), ["name", "date"])
    assert ddl == (
        "CREATE TABLE IF NOT EXISTS `daily` (`name` String, `date` Date, `gmv` Nullable(Int64)) "
        "ENGINE = MergeTree ORDER BY (`name`, `date`)"
    )
