"""SQL over registered views, and the traffic forecast on held-out days."""

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators.forecast import forecast_daily
from keelson.plans import activity_sql, sql, tolls
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_sql_report_matches_reference_sql(spark, sf001):
    got = rows_of_spark(sql.sql_over_registered_tables(spark, sf001))
    assert_same_rows(got, rows_of_sql(duck(sf001), activity_sql.DAILY_ACTIVITY_REFERENCE_SQL))


def test_sql_over_views_uses_given_names(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, `odd name` string")
    out = sql.sql_over_views(spark, "WITH x AS (SELECT * FROM my_rows) SELECT `odd name` FROM x WHERE id = 2", my_rows=df)
    assert [r[0] for r in out.collect()] == ["b"]


def test_forecast_beats_ten_percent_error_on_held_out_week(spark, data_root):
    tables = f"{data_root}/sf0.1"
    forecast = tolls.daily_traffic_forecast(spark, tables, horizon=7, train_until="2026-03-24")
    actual = tolls.daily_class_history(tolls._charged(spark, tables)).where("crossing_date > '2026-03-24'")
    joined = forecast.join(
        actual,
        forecast.vehicle_type.eqNullSafe(actual.vehicle_type) & (forecast.forecast_date == actual.crossing_date),
    )
    err, total, n = joined.agg(
        F.sum(F.abs(F.col("forecast_crossings") - F.col("crossings"))), F.sum("crossings"), F.count(F.lit(1))
    ).first()
    assert n > 0
    assert err / total < 0.10
    assert forecast.where("forecast_crossings < 0 OR forecast_revenue < 0").count() == 0


def test_forecast_series_share_days_and_empty_days_count_as_zero(spark):
    start = dt.date(2026, 3, 2)
    day = [start + dt.timedelta(days=i) for i in range(28)]
    rows = [("daily", d, 10) for d in day] + [(None, d, 70) for d in day if d.weekday() == 0]
    rows += [("ended", d, 5) for d in day[:14]]
    history = spark.createDataFrame(rows, "kind string, day date, n bigint")
    got = {(r["kind"], r["forecast_date"]): r["forecast_n"] for r in forecast_daily(history, ["kind"], "day", ["n"]).collect()}
    days = [day[-1] + dt.timedelta(days=i) for i in range(1, 8)]
    assert set(got) == {(kind, d) for kind in ("daily", None, "ended") for d in days}
    assert all(abs(got["daily", d] - 10) < 1e-6 for d in days)
    assert abs(got[None, days[0]] - 70) < 1e-6 and all(got[None, d] == 0 for d in days[1:])
    assert all(got["ended", d] < 2 for d in days)
    assert forecast_daily(history.limit(0), ["kind"], "day", ["n"]).count() == 0
