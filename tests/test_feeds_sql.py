"""Feed jobs agree with reference SQL over the whole broker dump."""

from __future__ import annotations

import os

import pytest

from martlake.operators import feeds as F
from martlake.plans import feeds
from tests.conftest import data_dir
from tests.oracle import check_against_sql

CASES = {
    "normalize_postgres_sales": F.NORMALIZE_POSTGRES_SALES_SQL,
    "normalize_mysql_sales": F.NORMALIZE_MYSQL_SALES_SQL,
    "normalize_oracle_sales": F.NORMALIZE_ORACLE_SALES_SQL,
    "normalize_sqlserver_sales": F.NORMALIZE_SQLSERVER_SALES_SQL,
    "normalize_mongo_sales": F.NORMALIZE_MONGO_SALES_SQL,
    "merge_sales_feeds": F.MERGE_SALES_FEEDS_SQL,
    "type_sales": F.TYPE_SALES_SQL,
    "audit_null_sale_ids": F.AUDIT_NULL_SALE_IDS_SQL,
    "quarantine_malformed_messages": F.QUARANTINE_MALFORMED_MESSAGES_SQL,
    "tag_and_bucket_sales": F.TAG_AND_BUCKET_SALES_SQL,
    "latest_sales_by_id": F.LATEST_SALES_BY_ID_SQL,
    "flatten_mongo_documents": F.FLATTEN_MONGO_DOCUMENTS_SQL,
    "feed_arrival_lag": F.ARRIVAL_LAG_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = getattr(feeds, name)(spark, root)
    assert check_against_sql(df, root, CASES[name]) > 0
