"""Single-step queries against their reference SQL."""

import pytest

from keelson.plans import basics, basics_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (basics.scan_inferred_dimension, basics_sql.SCAN_INFERRED_SQL),
    (basics.write_table_round_trip, basics_sql.WRITE_TABLE_SQL),
    (basics.project_rename, basics_sql.PROJECT_RENAME_SQL),
    (basics.derive_columns, basics_sql.DERIVE_COLUMNS_SQL),
    (basics.filter_predicates, basics_sql.FILTER_PREDICATES_SQL),
    (basics.case_when, basics_sql.CASE_WHEN_SQL),
    (basics.count_rows, basics_sql.COUNT_ROWS_SQL),
    (basics.sum_by_key, basics_sql.SUM_BY_KEY_SQL),
    (basics.union_all, basics_sql.UNION_ALL_SQL),
    (basics.concat_fields, basics_sql.CONCAT_FIELDS_SQL),
    (basics.parse_timestamp, basics_sql.PARSE_TIMESTAMP_SQL),
    (basics.event_date, basics_sql.EVENT_DATE_SQL),
    (basics.add_interval, basics_sql.ADD_INTERVAL_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same_rows(rows_of_spark(query(spark, sf001)), rows_of_sql(con, sql))


def test_order_by_keeps_order(spark, sf001, con):
    assert rows_of_spark(basics.order_by(spark, sf001)) == rows_of_sql(con, basics_sql.ORDER_BY_SQL)


def test_first_rows(spark, sf001, con):
    want = rows_of_sql(con, "SELECT * FROM toll_crossings ORDER BY txn_id, received_at LIMIT 20")
    assert [r[0] for r in rows_of_spark(basics.first_rows(spark, sf001))] == [r[0] for r in want]


def test_text_to_number(spark, sf001):
    rows = basics.text_to_number_counts(spark, sf001).collect()
    assert rows and all(r["count_value"] == float(r["count"]) for r in rows if r["count"] is not None)
