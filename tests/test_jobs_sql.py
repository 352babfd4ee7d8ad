"""Writing jobs (streams, dimension refreshes, upserts, the daily refresh) agree with reference SQL."""

from __future__ import annotations

import os

import pytest

from martlake.operators import dimensions as D
from martlake.operators import quality
from martlake.plans import dimensions, feeds, refresh, streams
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "ingest_sales_stream": (streams.ingest_sales_stream, streams.INGEST_SALES_STREAM_SQL),
    "land_sales_stream": (streams.land_sales_stream, streams.LAND_SALES_STREAM_SQL),
    "export_sales_csv_stream": (streams.export_sales_csv_stream, streams.EXPORT_SALES_CSV_STREAM_SQL),
    "fan_out_sales_stream": (streams.fan_out_sales_stream, streams.FAN_OUT_SALES_STREAM_SQL),
    "land_partitioned_sales_stream": (streams.land_partitioned_sales_stream, streams.LAND_PARTITIONED_SALES_STREAM_SQL),
    "streaming_fact_sales": (streams.streaming_fact_sales, streams.STREAMING_FACT_SALES_SQL),
    "write_keyed_sales_feed": (feeds.write_keyed_sales_feed, feeds.WRITE_KEYED_SALES_FEED_SQL),
    "export_feed_json_as_csv": (feeds.export_feed_json_as_csv, feeds.EXPORT_FEED_JSON_AS_CSV_SQL),
    "mongo_documents_to_json_feed": (feeds.mongo_documents_to_json_feed, feeds.MONGO_DOCUMENTS_TO_JSON_FEED_SQL),
    "upsert_landed_sales": (feeds.upsert_landed_sales, feeds.UPSERT_LANDED_SALES_SQL),
    "preview_customers": (dimensions.preview_customers, dimensions.PREVIEW_CUSTOMERS_SQL),
    "employee_schedule_conflicts": (dimensions.employee_schedule_conflicts, quality.SCHEDULE_CONFLICTS_SQL),
    "publish_dimensions": (dimensions.publish_dimensions, dimensions.PUBLISH_DIMENSIONS_SQL),
    "publish_table": (refresh.publish_fact_sales, refresh.PUBLISH_TABLE_SQL),
    "refresh_marts": (refresh.refresh_marts, refresh.REFRESH_MARTS_SQL),
    "incremental_daily_refresh": (refresh.incremental_daily_refresh, refresh.INCREMENTAL_DAILY_REFRESH_SQL),
    **{f"land_{t}": (getattr(dimensions, f"land_{t}"), D.LAND_SQL[t]) for t in D.DIMENSIONS},
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name):
    root = os.path.join(data_dir(), "sf0.001")
    job, sql = CASES[name]
    assert check_against_sql(job(spark, root), root, sql) > 0
