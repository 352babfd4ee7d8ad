"""Feed jobs over a landing zone: each takes (spark, root) and returns its table.

``root`` holds the landed tables and ``feed_messages``, a dump of the message
broker.  Jobs that write (a quarantine folder, a keyed log, a JSON feed,
CSV lines, a merged landing) write below a fresh folder in the cluster's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import feeds, versions
from martlake.schemas import DOCUMENT_SALES, LANDING
from martlake.session import new_work_dir
from martlake.sinks import feeds as feed_sinks
from martlake.sinks import files, monthly
from martlake.sources.feeds import feed_of_root, read_feed_snapshot
from martlake.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the broker dump, from the earliest offset to the current end."""
    return read_feed_snapshot(spark, feed_of_root(root))


def publish_wire_sales(spark: SparkSession, wire: DataFrame, target=None) -> DataFrame:
    """Write wire rows as keyed records to the merged sales log (a fresh one by default) and return them decoded."""
    target = target or new_work_dir(spark, "keyed-sales")
    feed_sinks.write_records(feed_sinks.keyed_records(wire), target)
    if not isinstance(target, str):
        return wire
    return feed_sinks.decode_keyed_sales(feed_sinks.read_records(spark, target))


def normalize_postgres_sales(spark: SparkSession, root: str) -> DataFrame:
    """PostgreSQL sales as wire rows, published to the merged sales log."""
    return publish_wire_sales(spark, feeds.normalize_postgres_sales(messages(spark, root))).drop("key_id")


def normalize_mysql_sales(spark: SparkSession, root: str) -> DataFrame:
    """MySQL sales as wire rows, published to the merged sales log."""
    return publish_wire_sales(spark, feeds.normalize_mysql_sales(messages(spark, root))).drop("key_id")


def normalize_oracle_sales(spark: SparkSession, root: str) -> DataFrame:
    """Oracle sales as wire rows, published to the merged sales log."""
    return publish_wire_sales(spark, feeds.normalize_oracle_sales(messages(spark, root))).drop("key_id")


def normalize_sqlserver_sales(spark: SparkSession, root: str) -> DataFrame:
    """SQL Server sales as wire rows, published to the merged sales log."""
    return publish_wire_sales(spark, feeds.normalize_sqlserver_sales(messages(spark, root))).drop("key_id")


def normalize_mongo_sales(spark: SparkSession, root: str) -> DataFrame:
    """MongoDB sales as wire rows, published to the merged sales log."""
    return publish_wire_sales(spark, feeds.normalize_mongo_sales(messages(spark, root))).drop("key_id")


def merge_sales_feeds(spark: SparkSession, root: str) -> DataFrame:
    return feeds.merge_sales_feeds(messages(spark, root))


def type_sales(spark: SparkSession, root: str) -> DataFrame:
    return feeds.type_sales(feeds.merge_sales_feeds(messages(spark, root)))


def audit_null_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    return feeds.audit_null_sale_ids(feeds.merge_sales_feeds(messages(spark, root)))


def tag_and_bucket_sales(spark: SparkSession, root: str) -> DataFrame:
    return feeds.tag_and_bucket(feeds.typed_sales(messages(spark, root)))


def latest_sales_by_id(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_sales_by_id(feeds.typed_sales(messages(spark, root), keep_meta=True))


def feed_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Messages per sales topic and days from order to broker arrival."""
    return feeds.arrival_lag(feeds.typed_sales(messages(spark, root), keep_meta=True))


def flatten_mongo_documents(spark: SparkSession, root: str) -> DataFrame:
    return feeds.flatten_mongo_documents(messages(spark, root))


def quarantine_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales messages that lenient decoding drops to their own folder and return them."""
    target = new_work_dir(spark, "quarantine")
    feeds.quarantine_malformed(messages(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_keyed_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish merged sales as keyed JSON records and return them decoded."""
    return publish_wire_sales(spark, feeds.merge_sales_feeds(messages(spark, root)))


def export_feed_json_as_csv(spark: SparkSession, root: str) -> DataFrame:
    """CSV lines of the keyed log's values, written as text files."""
    work = new_work_dir(spark, "json-as-csv")
    records = feed_sinks.keyed_records(feeds.merge_sales_feeds(messages(spark, root)))
    feed_sinks.write_records(records, f"{work}/records", mode="errorifexists")
    lines = feed_sinks.json_values_to_csv_lines(feed_sinks.read_records(spark, f"{work}/records"))
    lines.write.mode("errorifexists").text(f"{work}/lines")
    return lines


def mongo_documents_to_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """Re-publish flattened documents as unkeyed JSON records and return them decoded."""
    from pyspark.sql import functions as F

    target = new_work_dir(spark, "documents-feed")
    docs = feeds.flatten_mongo_documents(messages(spark, root))
    feed_sinks.write_records(feed_sinks.unkeyed_records(docs), target, mode="errorifexists")
    back = feed_sinks.read_records(spark, target)
    return back.select(F.from_json("value", DOCUMENT_SALES).alias("_v")).select("_v.*")


def upsert_landing(spark: SparkSession, landing: str, msgs: DataFrame) -> DataFrame:
    """Merge the messages' sales into a landing folder and return it; merging them again changes nothing."""
    monthly.merge(spark, landing, feeds.typed_sales(msgs, keep_meta=True))
    return files.read_folder(spark, landing, LANDING)


def upsert_landed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into a copy of the landing table so each sale id holds its latest version."""
    landing = f"{new_work_dir(spark, 'upsert')}/landed_sales"
    read_table(spark, root, "landed_sales").write.parquet(landing)
    return upsert_landing(spark, landing, messages(spark, root))


# Reference SQL (DuckDB dialect) of the jobs above that write and read back.
WRITE_KEYED_SALES_FEED_SQL = f"SELECT id AS key_id, * FROM ({feeds.MERGE_SALES_FEEDS_SQL})"
MONGO_DOCUMENTS_TO_JSON_FEED_SQL = feeds.FLATTEN_MONGO_DOCUMENTS_SQL
UPSERT_LANDED_SALES_SQL = f"""
WITH fed AS ({feeds.typed_sql(meta=True)}),
candidates AS (
  SELECT *, 0 AS from_feed, CAST(NULL AS TIMESTAMPTZ) AS t, CAST(NULL AS BIGINT) AS o FROM landed_sales
  UNION ALL BY NAME
  SELECT * EXCLUDE (topic, msg_partition, msg_offset, msg_time), 1 AS from_feed, msg_time AS t, msg_offset AS o FROM fed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(modified_at, created_at) DESC NULLS LAST,
                                 from_feed DESC, t DESC NULLS LAST, o DESC NULLS LAST) AS rn
  FROM candidates WHERE id IS NOT NULL
)
SELECT id, product_id, customer_id, branch_id, quantity, payment_method, order_date, order_status,
       payment_status, shipping_status, is_online_transaction, delivery_fee, is_free_delivery_fee,
       created_at, modified_at
FROM ranked WHERE rn = 1
UNION ALL
SELECT id, product_id, customer_id, branch_id, quantity, payment_method, order_date, order_status,
       payment_status, shipping_status, is_online_transaction, delivery_fee, is_free_delivery_fee,
       created_at, modified_at
FROM candidates WHERE id IS NULL"""


def _csv_lines_sql() -> str:
    def field(name: str) -> str:
        text = f"CAST({name} AS VARCHAR)"
        return (
            f"CASE WHEN {name} IS NULL THEN '' "
            f"WHEN regexp_matches({text}, '[,\"\\r\\n]') THEN '\"' || replace({text}, '\"', '\"\"') || '\"' "
            f"ELSE {text} END"
        )

    from martlake.schemas import SALES_FIELDS

    joined = " || ',' || ".join(field(n) for n in SALES_FIELDS)
    return f"SELECT {joined} AS line FROM ({feeds.MERGE_SALES_FEEDS_SQL})"


EXPORT_FEED_JSON_AS_CSV_SQL = _csv_lines_sql()
