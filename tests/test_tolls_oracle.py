"""Toll queries against their reference SQL at sf0.01."""

import pytest

from keelson.plans import billing, billing_sql, tolls, tolls_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (tolls.crossings_typed, tolls_sql.CROSSINGS_TYPED_SQL),
    (tolls.crossings_dedupe, tolls_sql.CROSSINGS_DEDUPE_SQL),
    (tolls.crossing_previous_time, tolls_sql.CROSSING_PREVIOUS_TIME_SQL),
    (tolls.crossing_charges, tolls_sql.CROSSING_CHARGES_SQL),
    (tolls.daily_toll_revenue_job, tolls_sql.DAILY_TOLL_REVENUE_SQL),
    (tolls.daily_revenue_range, tolls_sql.DAILY_REVENUE_RANGE_SQL),
    (tolls.revenue_by_day_and_type, tolls_sql.REVENUE_BY_DAY_AND_TYPE_SQL),
    (tolls.vehicle_daily_charges, tolls_sql.VEHICLE_DAILY_CHARGES_SQL),
    (tolls.vehicle_monthly_statement, tolls_sql.VEHICLE_MONTHLY_STATEMENT_SQL),
    (tolls.repeat_share_daily, tolls_sql.REPEAT_SHARE_DAILY_SQL),
    (tolls.daily_close_restatement_job, tolls_sql.DAILY_CLOSE_RESTATEMENT_SQL),
    (tolls.toll_ledger_job, tolls_sql.TOLL_LEDGER_SQL),
    (billing.event_log_billing_job, billing_sql.EVENT_LOG_BILLING_SQL),
    (tolls.unpriced_crossings, tolls_sql.UNPRICED_CROSSINGS_SQL),
    (tolls.vehicle_trip_sessions, tolls_sql.VEHICLE_TRIP_SESSIONS_SQL),
    (tolls.hourly_crossing_counts, tolls_sql.HOURLY_CROSSING_COUNTS_SQL),
    (tolls.plate_type_conflicts, tolls_sql.PLATE_TYPE_CONFLICTS_SQL),
    (tolls.frequent_vehicles_top_k, tolls_sql.FREQUENT_VEHICLES_TOP_K_SQL),
    (tolls.late_arrival_report, tolls_sql.LATE_ARRIVAL_REPORT_SQL),
    (tolls.class_imputation_by_plate, tolls_sql.CLASS_IMPUTATION_BY_PLATE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same_rows(rows_of_spark(query(spark, sf001)), rows_of_sql(con, sql))


def test_approx_distinct_within_five_percent(spark, sf001, con):
    exact = dict(
        con.execute(
            tolls_sql.CROSSINGS_TYPED_SQL.replace(
                "SELECT txn_id, vehicle_no, vehicle_type, crossing_time, received_at,\n       raw_time IS NOT NULL AND crossing_time IS NULL AS bad_time\nFROM typed",
                "SELECT CAST(crossing_time AS DATE), count(DISTINCT vehicle_no) FROM typed "
                "WHERE crossing_time IS NOT NULL AND vehicle_no IS NOT NULL GROUP BY 1",
            )
        ).fetchall()
    )
    approx = {r[0]: r[1] for r in tolls.approx_distinct_vehicles_daily(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_gap_quantiles_within_rank_tolerance(spark, sf001, con):
    gaps = con.execute(
        tolls_sql.CROSSING_PREVIOUS_TIME_SQL.replace(
            "SELECT txn_id, vehicle_no, crossing_time, prev_crossing_time FROM prev",
            "SELECT vehicle_type, (epoch_us(crossing_time) - epoch_us(prev_crossing_time)) / 60000000.0 FROM prev "
            "WHERE crossing_time IS NOT NULL AND prev_crossing_time IS NOT NULL",
        )
    ).fetchall()
    by_class = {}
    for cls, g in gaps:
        by_class.setdefault(cls, []).append(g)
    out = {r[0]: r for r in tolls.crossing_gap_quantiles(spark, sf001).collect()}
    assert set(out) == set(by_class)
    for cls, values in by_class.items():
        values.sort()
        n = len(values)
        assert out[cls][1] == n
        for q, got in ((0.5, out[cls][2]), (0.9, out[cls][3])):
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= got <= hi
