"""Feed sinks: keyed and unkeyed JSON records, and CSV lines from untyped JSON.

A record is a JSON ``key`` and a JSON ``value`` as text, which is what a
Kafka producer sends; the same records can be written to a folder of JSON
lines for tools without a broker.  NULL fields are written as JSON null,
never omitted, so every reader sees the full row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.schemas import SALES_FIELDS, WIRE
from martlake.sources.feeds import KafkaFeed

JSON_OPTIONS = {"ignoreNullFields": "false"}
RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def to_json_record(*cols: str) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def keyed_records(wire: DataFrame, key: str = "id") -> DataFrame:
    """``key`` = ``{"id": ...}`` and ``value`` = the whole wire row as JSON."""
    return wire.select(to_json_record(key).alias("key"), to_json_record(*SALES_FIELDS).alias("value"))


def unkeyed_records(df: DataFrame) -> DataFrame:
    """One JSON record per row holding every column by name; no key."""
    return df.select(F.lit(None).cast("string").alias("key"), to_json_record(*df.columns).alias("value"))


def write_records(records: DataFrame, target: str | KafkaFeed, mode: str = "append") -> None:
    """Write records to a Kafka topic or to a folder of JSON lines."""
    if isinstance(target, KafkaFeed):
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topics[0])
            .save()
        )
        return
    records.write.mode(mode).option("ignoreNullFields", "false").json(target)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RECORD).json(folder)


def decode_keyed_sales(records: DataFrame) -> DataFrame:
    """``key_id`` from the key plus the 15 wire columns from the value."""
    key = F.from_json("key", T.StructType([T.StructField("id", T.StringType())]))
    value = F.from_json("value", WIRE)
    return records.select(key.getField("id").alias("key_id"), value.alias("_v")).select("key_id", "_v.*")


def _csv_field(text: Column) -> Column:
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def json_values_to_csv_lines(records: DataFrame, fields: list[str] = SALES_FIELDS) -> DataFrame:
    """One CSV line per record value, fields in order, without typing them.

    Each JSON leaf keeps its own text (``2.0`` stays ``2.0``, booleans are
    lower case); NULL or absent is an empty field; a field holding a comma,
    a double quote or a line break is quoted with inner quotes doubled.
    """
    leaves = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
    return records.select(leaves.alias("_m")).select(
        F.concat_ws(",", *[_csv_field(F.col("_m").getItem(f)) for f in fields]).alias("line")
    )
