"""Dimension queries against their reference SQL at sf0.01."""

import pytest

from keelson.plans import dimension, dimension_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (dimension.dimension_fingerprints, dimension_sql.DIMENSION_FINGERPRINTS_SQL),
    (dimension.scd2_changed_rows, dimension_sql.SCD2_CHANGED_ROWS_SQL),
    (dimension.scd2_expired_versions, dimension_sql.SCD2_EXPIRED_VERSIONS_SQL),
    (dimension.scd2_new_versions, dimension_sql.SCD2_NEW_VERSIONS_SQL),
    (dimension.scd2_carried_rows, dimension_sql.SCD2_CARRIED_ROWS_SQL),
    (dimension.scd2_dimension_merge_job, dimension_sql.SCD2_DIMENSION_MERGE_SQL),
    (dimension.scd2_stage_counts, dimension_sql.SCD2_STAGE_COUNTS_SQL),
    (dimension.scd2_merge_keep_unchanged, dimension_sql.SCD2_MERGE_KEEP_UNCHANGED_SQL),
    (dimension.scd2_merge_null_safe, dimension_sql.SCD2_MERGE_NULL_SAFE_SQL),
    (dimension.current_dimension, dimension_sql.CURRENT_DIMENSION_SQL),
    (dimension.dimension_as_of_date, dimension_sql.DIMENSION_AS_OF_DATE_SQL),
    (dimension.dimension_integrity_report, dimension_sql.DIMENSION_INTEGRITY_REPORT_SQL),
    (dimension.update_batch_latest, dimension_sql.UPDATE_BATCH_LATEST_SQL),
    (dimension.update_batch_checks, dimension_sql.UPDATE_BATCH_CHECKS_SQL),
    (dimension.customer_email_clusters, dimension_sql.CUSTOMER_EMAIL_CLUSTERS_SQL),
    (dimension.dimension_timeline_rebuild_job, dimension_sql.DIMENSION_TIMELINE_SQL),
    (dimension.scd2_change_details, dimension_sql.SCD2_CHANGE_DETAILS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same_rows(rows_of_spark(query(spark, sf001)), rows_of_sql(con, sql))


def test_history_listing_order(spark, sf001, con):
    got = rows_of_spark(dimension.dimension_history_listing(spark, sf001))
    want = rows_of_sql(con, dimension_sql.DIMENSION_HISTORY_LISTING_SQL)
    def key(r):
        return (r[0] is not None, r[0] or 0, r[4] is not None, r[4] or "")

    assert [key(r) for r in got] == [key(r) for r in want]
    assert_same_rows(got, want)


def test_replay_matches_batch_by_batch_reference_sql(spark, sf001):
    con = duck(sf001)
    con.execute("CREATE TABLE state AS SELECT * FROM customer_dim")
    last = con.execute("SELECT max(batch_no) FROM customer_updates").fetchall()[0][0] or 0
    step = dimension_sql.SCD2_DIMENSION_MERGE_SQL.replace("FROM customer_updates WHERE batch_no = 1", "FROM customer_updates WHERE batch_no = {b}").replace("FROM customer_dim", "FROM state")
    for b in range(1, last + 1):
        con.execute(f"CREATE TABLE next_state AS {step.format(b=b)}")
        con.execute("DROP TABLE state")
        con.execute("ALTER TABLE next_state RENAME TO state")
    want = rows_of_sql(con, "SELECT * FROM state")
    assert_same_rows(rows_of_spark(dimension.scd2_replay_batches(spark, sf001)), want)
