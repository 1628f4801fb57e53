"""Order document queries against their reference SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from keelson.plans import documents, documents_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (documents.doc_customers, documents_sql.DOC_CUSTOMERS_SQL),
    (documents.doc_orders, documents_sql.DOC_ORDERS_SQL),
    (documents.doc_order_items, documents_sql.DOC_ORDER_ITEMS_SQL),
    (documents.doc_distinct_customers, documents_sql.DOC_DISTINCT_CUSTOMERS_SQL),
    (documents.doc_customer_conflicts, documents_sql.DOC_CUSTOMER_CONFLICTS_SQL),
    (documents.doc_customers_missing_from_dimension, documents_sql.DOC_CUSTOMERS_MISSING_FROM_DIMENSION_SQL),
    (documents.order_item_counts, documents_sql.ORDER_ITEM_COUNTS_SQL),
    (documents.order_daily_sales, documents_sql.ORDER_DAILY_SALES_SQL),
    (documents.top_product_per_month, documents_sql.TOP_PRODUCT_PER_MONTH_SQL),
    (documents.customer_order_summary, documents_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (documents.orders_by_current_city, documents_sql.ORDERS_BY_CURRENT_CITY_SQL),
    (documents.item_field_quality, documents_sql.ITEM_FIELD_QUALITY_SQL),
    (documents.order_docs_normalize_job, documents_sql.ORDER_DOCS_NORMALIZE_SQL),
    (documents.order_docs_upsert_job, documents_sql.ORDER_DOCS_UPSERT_SQL),
    (documents.order_feed_rejections, documents_sql.ORDER_FEED_REJECTIONS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same_rows(rows_of_spark(query(spark, sf001)), rows_of_sql(con, sql))


def test_feed_ingest_matches_reference_sql(spark, sf001, con):
    df = documents.order_feed_ingest_job(spark, sf001).select(
        "file_name", "exported_at", "line_no", "order_id", "order_date", F.size("items").cast("bigint")
    )
    got = [r if r[5] != -1 else r[:5] + (None,) for r in rows_of_spark(df)]
    assert_same_rows(got, rows_of_sql(con, documents_sql.ORDER_FEED_INGEST_SQL))


def test_item_rows_equal_sum_of_list_sizes(spark, sf001):
    from pyspark.sql import functions as F

    from keelson.operators import documents as docs_ops
    from keelson.sources.tables import read_table

    docs = read_table(spark, sf001, "order_docs")
    total = docs.agg(F.sum(docs_ops.item_count(docs))).first()[0]
    assert documents.doc_order_items(spark, sf001).count() == total
