"""Dimension conformance: one function driven by the ten declared dimension schemas.

A dimension topic carries ``{"payload": {row}}`` with dates and times as
text.  Decoding is strict: a message that is not a JSON object holding an
object payload fails the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import coerce
from martlake.operators.feeds import decode_envelope
from martlake.operators.versions import refresh_snapshot
from martlake.schemas import DIMENSIONS

# Tables whose feed carries every row, so the topic alone is the snapshot.
CODE_TABLES = ("order_status", "payment_method", "payment_status", "shipping_status")
DATE_FORMAT = "yyyy-MM-dd"


def topic_of(table: str) -> str:
    return f"dim.retail.{table}"


def conform_dimension(messages: DataFrame, table: str, keep_meta: bool = False) -> DataFrame:
    """Decode a dimension topic strictly and give each payload field its declared type."""
    schema = DIMENSIONS[table]
    decoded = decode_envelope(messages.filter(F.col("topic") == topic_of(table)), strict=True)
    cols = []
    for f in schema.fields:
        leaf = F.col("payload")[f.name]
        if isinstance(f.dataType, T.TimestampType):
            value = coerce.wire_time_to_ts(leaf)
        elif isinstance(f.dataType, T.DateType):
            value = F.try_to_date(leaf, DATE_FORMAT)
        else:
            value = coerce.read_as(leaf, f.dataType)
        cols.append(value.cast(f.dataType).alias(f.name))
    meta = ["msg_time", "msg_offset"] if keep_meta else []
    return decoded.select(*cols, *meta)


def land_dimension(messages: DataFrame, table: str, snapshot: DataFrame | None = None) -> DataFrame:
    """The refreshed snapshot of a dimension: each id's latest message replaces or adds its row.

    The latest message of an id has the latest ``msg_time``, then the highest
    ``msg_offset``, so replays add nothing.  Code tables take no snapshot.
    """
    names = [f.name for f in DIMENSIONS[table].fields]
    updates = conform_dimension(messages, table, keep_meta=True)
    return refresh_snapshot(snapshot, updates, names)


# Reference SQL (DuckDB dialect): each dimension refreshed from its topic.
def decoded_sql(table: str) -> str:
    from pyspark.sql import types as T

    cols = []
    for f in DIMENSIONS[table].fields:
        leaf = f"json_extract_string(msg_value, '$.payload.\"{f.name}\"')"
        if isinstance(f.dataType, T.TimestampType):
            cols.append(f"try_strptime({leaf}, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS {f.name}")
        elif isinstance(f.dataType, T.DateType):
            cols.append(f"CAST(try_strptime({leaf}, '%Y-%m-%d') AS DATE) AS {f.name}")
        elif isinstance(f.dataType, T.StringType):
            cols.append(f"{leaf} AS {f.name}")
        else:
            sql_type = {"LongType": "BIGINT", "IntegerType": "INTEGER", "BooleanType": "BOOLEAN"}[
                type(f.dataType).__name__
            ]
            cols.append(f"TRY_CAST({leaf} AS {sql_type}) AS {f.name}")
    return f"SELECT {', '.join(cols)}, msg_time, msg_offset FROM feed_messages WHERE topic = '{topic_of(table)}'"


def _dimension_sql(table: str) -> str:
    names = ", ".join(f.name for f in DIMENSIONS[table].fields)
    latest = f"""
SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, msg_offset DESC) AS rn
  FROM ({decoded_sql(table)})
  WHERE id IS NOT NULL)
WHERE rn = 1"""
    if table in CODE_TABLES:
        return latest
    return f"""
WITH latest AS ({latest})
SELECT {names} FROM {table} WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest"""


LAND_SQL = {table: _dimension_sql(table) for table in DIMENSIONS}
