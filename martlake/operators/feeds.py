"""Sales feed normalisation: decode, normalise per source, merge and type for landing.

Every function here is a per-row projection or filter, so it runs unchanged
on a batch DataFrame or a streaming one and never shuffles.  Messages carry
the broker columns ``topic, msg_partition, msg_offset, msg_key, msg_value,
msg_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import coerce
from martlake.schemas import DOCUMENT_SALES, LANDING, SALES_FIELDS, SALES_TIME_FIELDS, WIRE

# Sales topics of the five source databases.
POSTGRES = "pgsrc.retail.public.sales"
MYSQL = "mysrc.retail.sales"
ORACLE = "orasrc.RETAIL.SALES"
SQLSERVER = "mssrc.retail.dbo.sales"
MONGO = "mgsrc.retail.sales"
MONGO_DOCUMENTS = "mgsrc.retail.sales_docs"
SALES_TOPICS = (POSTGRES, MYSQL, ORACLE, SQLSERVER, MONGO)

META = ["topic", "msg_partition", "msg_offset", "msg_time"]
# Column that receives text which does not parse as a JSON object.
CORRUPT = "_corrupt_record"


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def payload_of(value: Column) -> Column:
    """An array with the payload of a JSON message: each field's raw text by name, or NULL if malformed.

    The message must be one JSON object, with nothing after it, that holds an
    object ``payload``.  It is read as the only element of an array, since
    the JSON reader ignores what follows a complete object.  The result is an
    array of one, so that the text is parsed once however often it is used.
    """
    text_by_name = T.MapType(T.StringType(), T.StringType())
    messages = T.ArrayType(T.StructType([T.StructField("payload", text_by_name, True)]))
    parsed = F.array(F.from_json(F.concat(F.lit("["), value, F.lit("]")), messages))
    return F.transform(parsed, lambda found: F.when(F.size(found) == 1, found[0]["payload"]))


def decode_envelope(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode ``msg_value`` and expose the payload's fields as text in the map column ``payload``.

    Lenient decoding drops a message that is not a JSON object holding an
    object payload; strict decoding fails the job on it instead.
    """
    payload = payload_of(F.col("msg_value"))
    if not strict:
        return messages.withColumn("payload", F.explode(F.filter(payload, lambda p: p.isNotNull())))
    refuse = F.raise_error(F.concat(
        F.lit("malformed message in "), F.col("topic"), F.lit(" at partition "),
        F.col("msg_partition").cast("string"), F.lit(" offset "), F.col("msg_offset").cast("string"),
    ))
    decoded = messages.withColumn("payload", F.explode(payload))
    return decoded.withColumn("payload", F.when(F.col("payload").isNotNull(), F.col("payload")).otherwise(refuse))


# How each source writes times, where it does not write them as the wire does.
TIME_READERS = {
    MYSQL: coerce.iso_to_wire_time,
    ORACLE: coerce.epoch_micros_to_wire_time,
    SQLSERVER: coerce.epoch_nanos_to_wire_time,
}


def normalize_feeds(messages: DataFrame, sources: tuple[str, ...], keep_meta: bool = False) -> DataFrame:
    """Decode the sales topics of some sources into the 15-field wire row, reading and parsing each message once.

    Field names are matched exactly: lower case, or upper case for the Oracle
    feed.  Numbers may arrive as JSON numbers or numeric text; anything not
    readable as the column type is NULL.  Times become ``yyyy-MM-dd HH:mm:ss``
    text: passed through (PostgreSQL, MongoDB), cut from ISO-8601 without
    applying fraction or offset (MySQL), or floored from epoch microseconds
    (Oracle) or nanoseconds (SQL Server).
    """
    topic = F.col("topic")
    decoded = decode_envelope(messages.filter(topic.isin(*sources)))
    cols = []
    for field in WIRE.fields:
        leaf = F.col("payload")[field.name]
        if ORACLE in sources:
            leaf = F.when(topic == ORACLE, F.col("payload")[field.name.upper()]).otherwise(leaf)
        if field.name in SALES_TIME_FIELDS:
            value = leaf
            for source, read in TIME_READERS.items():
                if source in sources:
                    value = F.when(topic == source, read(leaf)).otherwise(value)
        else:
            value = coerce.read_as(leaf, field.dataType)
        cols.append(value.cast(field.dataType).alias(field.name))
    return decoded.select(*cols, *(META if keep_meta else []))


def normalize_postgres_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    return normalize_feeds(messages, (POSTGRES,), keep_meta)


def normalize_mysql_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    return normalize_feeds(messages, (MYSQL,), keep_meta)


def normalize_oracle_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    return normalize_feeds(messages, (ORACLE,), keep_meta)


def normalize_sqlserver_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    return normalize_feeds(messages, (SQLSERVER,), keep_meta)


def normalize_mongo_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    return normalize_feeds(messages, (MONGO,), keep_meta)


def merge_sales_feeds(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Bag union of the five normalised feeds; repeats and NULL ids are kept."""
    return normalize_feeds(messages, SALES_TOPICS, keep_meta)


def type_sales(wire: DataFrame) -> DataFrame:
    """Landing types: UTC timestamps, integer statuses, a boolean free-delivery flag.

    Columns beyond the 15 wire fields (message metadata) pass through.
    """
    typed = {
        "payment_status": F.col("payment_status").try_cast("int"),
        "shipping_status": F.col("shipping_status").try_cast("int"),
        "is_free_delivery_fee": coerce.flag_text_to_bool(F.col("is_free_delivery_fee")),
        **{t: coerce.wire_time_to_ts(F.col(t)) for t in SALES_TIME_FIELDS},
    }
    extra = [c for c in wire.columns if c not in SALES_FIELDS]
    return wire.select(
        *[typed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LANDING.fields],
        *extra,
    )


def typed_sales(messages: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Messages of the five sales topics as typed landing rows."""
    return type_sales(merge_sales_feeds(messages, keep_meta))


def audit_null_sale_ids(wire: DataFrame) -> DataFrame:
    """Merged wire rows that arrive without a sale id (an empty id is an id)."""
    return wire.filter(F.col("id").isNull())


def quarantine_malformed(messages: DataFrame) -> DataFrame:
    """Sales-topic messages that lenient decoding drops: not a JSON object holding an object payload."""
    malformed = payload_of(F.col("msg_value"))[0].isNull()
    return messages.filter(F.col("topic").isin(*SALES_TOPICS)).filter(malformed).select(
        "topic", "msg_partition", "msg_offset", "msg_value", "msg_time"
    )


def flatten_mongo_documents(messages: DataFrame) -> DataFrame:
    """Document-store messages whose payload is JSON text: object id plus the 15 fields.

    Both the value and the inner text must parse as JSON objects; a payload
    that is an object itself is no text and is dropped.  Absent keys and JSON
    nulls are real NULLs.  Statuses and times keep their text.
    """
    outer = T.StructType([T.StructField("payload", T.StringType(), True)])
    inner = T.StructType(
        [T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType(), True)]), True)]
        + _text_struct(SALES_FIELDS).fields
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    doc = (
        messages.filter((F.col("topic") == MONGO_DOCUMENTS) & payload_of(F.col("msg_value"))[0].isNull())
        .select(F.from_json("msg_value", outer).alias("_env"))
        .select(F.from_json(F.col("_env.payload"), inner, {"columnNameOfCorruptRecord": CORRUPT}).alias("doc"))
        .filter(F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull())
    )
    cols = [F.col("doc._id.`$oid`").alias("oid")]
    for field in DOCUMENT_SALES.fields[1:]:
        cols.append(coerce.read_as(F.col(f"doc.{field.name}"), field.dataType).alias(field.name))
    return doc.select(*cols)


def tag_and_bucket(typed: DataFrame, source: str = "retail_sales") -> DataFrame:
    """Add the source tag and zero-padded UTC year, month, day-of-month and hour of ``order_date``."""
    ts = F.col("order_date")
    return typed.select(
        *[F.col(f.name) for f in LANDING.fields],
        F.lit(source).alias("source"),
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("date"),
        F.date_format(ts, "HH").alias("hour"),
    )


def arrival_lag(typed_with_meta: DataFrame) -> DataFrame:
    """How late sales reach the broker: messages per topic and whole days from order to arrival.

    The lag is the number of UTC calendar days between the order date and
    the broker arrival time; messages without an order time form their own
    group.  A partial count per topic and lag runs before the shuffle.
    """
    lag = F.datediff(F.to_date("msg_time"), F.to_date("order_date"))
    return typed_with_meta.groupBy("topic", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id").alias("sale_ids"),
    )


# Reference SQL (DuckDB dialect) over the broker dump ``feed_messages``, used
# by the tests to check the DataFrame plans.  A message decodes when it is a
# JSON object holding an object payload; leaves are read from their JSON text.
_SQL_TYPES = {"id": "VARCHAR", "product_id": "BIGINT", "customer_id": "BIGINT", "branch_id": "BIGINT",
              "quantity": "INTEGER", "payment_method": "INTEGER", "order_status": "INTEGER",
              "payment_status": "FLOAT", "shipping_status": "FLOAT", "is_online_transaction": "BOOLEAN",
              "delivery_fee": "INTEGER", "is_free_delivery_fee": "VARCHAR"}
# ``j`` is the message value when it is valid JSON, else NULL.
_SQL_SAFE = "(SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM feed_messages)"
_SQL_DECODABLE = "coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false)"
_SQL_TIME = {
    POSTGRES: "{t}",
    MONGO: "{t}",
    MYSQL: "strftime(try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')",
    ORACLE: "strftime(make_timestamp(TRY_CAST({t} AS BIGINT)), '%Y-%m-%d %H:%M:%S')",
    SQLSERVER: "strftime(make_timestamp((TRY_CAST({t} AS BIGINT) - ((TRY_CAST({t} AS BIGINT) % 1000) + 1000) % 1000) // 1000), '%Y-%m-%d %H:%M:%S')",
}


def _normalize_sql(source: str, meta: bool = False) -> str:
    cols = []
    for name in SALES_FIELDS:
        key = name.upper() if source == ORACLE else name
        leaf = f"json_extract_string(j, '$.payload.\"{key}\"')"
        if name in SALES_TIME_FIELDS:
            cols.append(f"{_SQL_TIME[source].format(t=leaf)} AS {name}")
        elif _SQL_TYPES[name] == "VARCHAR":
            cols.append(f"{leaf} AS {name}")
        else:
            cols.append(f"TRY_CAST({leaf} AS {_SQL_TYPES[name]}) AS {name}")
    if meta:
        cols += ["topic", "msg_partition", "msg_offset", "msg_time"]
    return (
        f"SELECT {', '.join(cols)} FROM {_SQL_SAFE} "
        f"WHERE topic = '{source}' AND {_SQL_DECODABLE}"
    )


def _merged_sql(meta: bool = False) -> str:
    return "\nUNION ALL\n".join(_normalize_sql(s, meta) for s in SALES_TOPICS)


def typed_sql(meta: bool = False) -> str:
    extra = ", topic, msg_partition, msg_offset, msg_time" if meta else ""
    times = ", ".join(f"try_strptime({t}, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS {t}" for t in SALES_TIME_FIELDS)
    return f"""
SELECT id, product_id, customer_id, branch_id, quantity, payment_method,
       try_strptime(order_date, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS order_date,
       order_status, CAST(payment_status AS INTEGER) AS payment_status,
       CAST(shipping_status AS INTEGER) AS shipping_status, is_online_transaction, delivery_fee,
       CASE WHEN lower(trim(is_free_delivery_fee)) IN ('true', '1') THEN true
            WHEN lower(trim(is_free_delivery_fee)) IN ('false', '0') THEN false END AS is_free_delivery_fee,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS created_at,
       try_strptime(modified_at, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS modified_at{extra}
FROM ({_merged_sql(meta)})""".replace("{times}", times)


NORMALIZE_POSTGRES_SALES_SQL = _normalize_sql(POSTGRES)
NORMALIZE_MYSQL_SALES_SQL = _normalize_sql(MYSQL)
NORMALIZE_ORACLE_SALES_SQL = _normalize_sql(ORACLE)
NORMALIZE_SQLSERVER_SALES_SQL = _normalize_sql(SQLSERVER)
NORMALIZE_MONGO_SALES_SQL = _normalize_sql(MONGO)
MERGE_SALES_FEEDS_SQL = _merged_sql()
TYPE_SALES_SQL = typed_sql()
AUDIT_NULL_SALE_IDS_SQL = f"SELECT * FROM ({MERGE_SALES_FEEDS_SQL}) WHERE id IS NULL"
QUARANTINE_MALFORMED_MESSAGES_SQL = (
    f"SELECT topic, msg_partition, msg_offset, msg_value, msg_time FROM {_SQL_SAFE} "
    f"WHERE topic IN ({', '.join(repr(t) for t in SALES_TOPICS)}) AND NOT ({_SQL_DECODABLE})"
)
TAG_AND_BUCKET_SALES_SQL = f"""
SELECT *, 'retail_sales' AS source,
       strftime(timezone('UTC', order_date), '%Y') AS year, strftime(timezone('UTC', order_date), '%m') AS month,
       strftime(timezone('UTC', order_date), '%d') AS date, strftime(timezone('UTC', order_date), '%H') AS hour
FROM ({TYPE_SALES_SQL})"""
LATEST_SALES_BY_ID_SQL = f"""
SELECT * EXCLUDE (topic, msg_partition, msg_offset, msg_time, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, topic DESC,
                                 msg_partition DESC, msg_offset DESC) AS rn
  FROM ({typed_sql(meta=True)}) WHERE id IS NOT NULL)
WHERE rn = 1"""
FLATTEN_MONGO_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT CASE WHEN json_valid(p) THEN p END AS doc
  FROM (SELECT json_extract_string(j, '$.payload') AS p FROM {_SQL_SAFE} WHERE topic = '{MONGO_DOCUMENTS}')
)
SELECT json_extract_string(doc, '$._id."$oid"') AS oid,
       {", ".join(
           f"json_extract_string(doc, '$.{n}') AS {n}" if _SQL_TYPES.get(n, "VARCHAR") == "VARCHAR"
           or n in ("payment_status", "shipping_status")
           else f"TRY_CAST(json_extract_string(doc, '$.{n}') AS {_SQL_TYPES[n]}) AS {n}"
           for n in SALES_FIELDS)}
FROM d WHERE coalesce(json_type(doc) = 'OBJECT', false)"""

ARRIVAL_LAG_SQL = f"""
SELECT topic, datediff('day', CAST(timezone('UTC', order_date) AS DATE), CAST(timezone('UTC', msg_time) AS DATE)) AS lag_days,
       count(*) AS messages, count(DISTINCT id) AS sale_ids
FROM ({typed_sql(meta=True)})
GROUP BY 1, 2"""
