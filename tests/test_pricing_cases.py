"""Toll pricing rules on small hand-built crossings (made-up plates)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators import pricing
from keelson.operators.sequences import smallest_shortly_before
from keelson.operators.sequences import previous_value

RAW = "txn_id bigint, vehicle_no string, vehicle_type string, crossing_time string, received_at timestamp_ntz"
RECEIVED = dt.datetime(2026, 3, 1)


def tariff(spark):
    return spark.createDataFrame(
        [("motorcycle", 0, 0), ("car", 40, 20), ("bus", 70, 30), ("truck", 80, 40)],
        "vehicle_type string, full_toll int, repeat_toll int",
    )


def charges(spark, rows):
    raw = spark.createDataFrame([(i, *r, RECEIVED) for i, r in enumerate(rows, 1)], RAW)
    out = pricing.priced_crossings(raw, tariff(spark))
    return {r["txn_id"]: (r["is_repeat"], r["toll_amount"], r["crossing_date"]) for r in out.collect()}


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [(" 2026-03-01 10:00 ",), ("2026-03-01T10:00:59",), ("2026-02-30 10:00",), ("2026-03-01 24:00",), ("N/A",), ("",), (None,),
         ("2026-03-01 10:00:60",), ("2026-03-01 10:60",)],
        "crossing_time string",
    )
    out = [(r[0], r[1]) for r in pricing.type_crossings(df).collect()]
    assert out == [
        (dt.datetime(2026, 3, 1, 10, 0), False),
        (dt.datetime(2026, 3, 1, 10, 0, 59), False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
        (None, False),
        (None, True),
        (None, True),
    ]


def test_exact_four_hours_is_a_repeat(spark):
    c = charges(spark, [("P1", "car", "2026-03-01 08:00"), ("P1", "car", "2026-03-01 12:00"),
                        ("P2", "car", "2026-03-01 08:00"), ("P2", "car", "2026-03-01 12:00:01")])
    assert c[2][:2] == (True, 20)
    assert c[4][:2] == (False, 40)


def test_discounts_chain_and_cross_midnight(spark):
    c = charges(spark, [("P1", "bus", "2026-03-01 00:00"), ("P1", "bus", "2026-03-01 03:00"),
                        ("P1", "bus", "2026-03-01 06:00"), ("P2", "truck", "2026-03-01 23:00"),
                        ("P2", "truck", "2026-03-02 01:00")])
    assert [c[i][1] for i in (1, 2, 3)] == [70, 30, 30]
    assert c[5] == (True, 40, dt.date(2026, 3, 2))


def test_unknown_classes_and_free_classes(spark):
    raw = spark.createDataFrame(
        [(1, "P1", "van", "2026-03-01 08:00", RECEIVED), (2, "P2", "motorcycle", "2026-03-02 08:00", RECEIVED),
         (3, "P3", "Car", "2026-03-03 08:00", RECEIVED), (4, "P3", None, "2026-03-03 09:00", RECEIVED)],
        RAW,
    )
    daily = {r[0]: r[1] for r in pricing.daily_totals(pricing.priced_crossings(raw, tariff(spark))).collect()}
    assert daily == {dt.date(2026, 3, 1): None, dt.date(2026, 3, 2): 0, dt.date(2026, 3, 3): None}


def test_ties_null_times_and_null_plates(spark):
    c = charges(spark, [("P1", "car", "2026-03-01 08:00"), ("P1", "car", "2026-03-01 08:00"),
                        ("P2", "car", None), (None, "car", "2026-03-01 08:00"), (None, "car", "2026-03-01 09:00")])
    assert c[1][:2] == (False, 40) and c[2][:2] == (True, 20)
    assert c[3] == (False, 40, None)
    assert c[5][:2] == (True, 20)


def test_first_copy_received_wins(spark):
    raw = spark.createDataFrame(
        [(1, "P1", "car", "2026-03-01 08:00", dt.datetime(2026, 3, 1, 9)),
         (1, "P1", "bus", "2026-03-01 08:00", dt.datetime(2026, 3, 1, 8, 5))],
        RAW,
    )
    out = pricing.dedupe_crossings(pricing.type_crossings(raw)).collect()
    assert len(out) == 1 and out[0]["vehicle_type"] == "bus" and out[0]["n_copies"] == 2


@pytest.mark.parametrize("read_once", [False, True])
def test_bucketed_previous_value_equals_plain_window(spark, read_once):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        plate = rng.choice(["HOT"] * 6 + ["A", "B", None])
        t = None if rng.random() < 0.05 else dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((rng.randrange(0, 500), plate, t))
    df = spark.createDataFrame(rows, "tie bigint, plate string, t timestamp_ntz").repartition(7)
    got = previous_value(df, ["plate"], ["t", "tie"], "t", "prev", F.date_trunc("hour", "t"), read_once)
    w = Window.partitionBy("plate").orderBy(F.col("t").asc_nulls_first(), F.col("tie").asc_nulls_first())
    want = df.withColumn("prev", F.lag("t").over(w))
    key = ["plate", "t", "tie", "prev"]
    assert sorted(map(tuple, got.select(key).collect()), key=str) == sorted(map(tuple, want.select(key).collect()), key=str)


@pytest.mark.parametrize("read_once", [False, True])
def test_previous_value_keeps_rows_that_tie(spark, read_once):
    # Every row comes three times and most share their time, also at the start and the end of an hour.
    rows = [(n, plate, dt.datetime(2026, 3, 1, h, m) if h else None) for n in (1, 2, None) for plate in ("A", None) for h in (0, 5, 6, 9) for m in (0, 59)]
    df = spark.createDataFrame(rows * 3, "tie bigint, plate string, t timestamp_ntz").repartition(5)
    got = previous_value(df, ["plate"], ["t", "tie"], "t", "prev", F.date_trunc("hour", "t"), read_once)
    w = Window.partitionBy("plate").orderBy(F.col("t").asc_nulls_first(), F.col("tie").asc_nulls_first())
    want = df.withColumn("prev", F.lag("t").over(w))
    key = ["plate", "t", "tie", "prev"]
    assert sorted(map(tuple, got.select(key).collect()), key=str) == sorted(map(tuple, want.select(key).collect()), key=str)
    assert previous_value(df.limit(0), ["plate"], ["t", "tie"], "t", "prev", F.date_trunc("hour", "t"), read_once).count() == 0


def test_previous_crossing_reads_and_shuffles_crossings_once(spark, tmp_path):
    spark.createDataFrame([(1, "P1", "car", "2026-03-09 23:00", RECEIVED)], RAW).write.parquet(f"{tmp_path}/crossings")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        crossings = pricing.type_crossings(spark.read.parquet(f"{tmp_path}/crossings"))
        plan = pricing.with_previous_crossing(crossings, read_once=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_range_query_uses_context_before_the_range(spark, tmp_path):
    from keelson.plans import tolls

    rows = [(1, "P1", "car", "2026-03-09 23:00", RECEIVED), (2, "P1", "car", "2026-03-10 01:00", RECEIVED),
            (3, "P2", "bus", "2026-03-17 01:00", RECEIVED)]
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, RAW).write.parquet(str(tables / "toll_crossings.parquet"))
    tariff(spark).write.parquet(str(tables / "toll_tariff.parquet"))
    out = {r[0]: r[1] for r in tolls.daily_revenue_range(spark, str(tables)).collect()}
    assert out == {dt.date(2026, 3, 10): 20}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_reused_exchanges(spark, reuse):
    from keelson.operators.sequences import position_in_groups

    # Numbers in a shuffled order, so that the place of each in its group is known.
    df = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("n")).withColumn("g", F.col("n") % 2)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = position_in_groups(df, ["g"], [F.col("n")])
        last = ranked.groupBy("g").agg(F.max("rnk").alias("last"), F.count_distinct("rnk").alias("different"), F.count("*").alias("all"))
        assert all(r["last"] == r["different"] == r["all"] for r in last.collect())
        low = ranked.where("n < 1000").join(df.where("n < 1000").withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("n"))), ["g", "n"])
        assert low.where("rnk != want").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_position_in_groups_equals_row_number(spark):
    from keelson.operators.sequences import position_in_groups

    rng = random.Random(11)
    rows = [(rng.choice(["2001", "2002", None]), f"n{i}", rng.choice([None, 1.0, 2.0, 3.0])) for i in range(2000)]
    df = spark.createDataFrame(rows, "year string, name string, total double").repartition(5)
    order = [F.col("total").desc_nulls_last(), F.col("name").asc_nulls_first()]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = position_in_groups(df, ["year"], order).select("year", "name", "rnk").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = df.withColumn("rnk", F.row_number().over(Window.partitionBy("year").orderBy(*order))).select("year", "name", "rnk")
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_partition_count_changes_no_result(spark, data_root):
    from keelson.plans import tolls

    tables = f"{data_root}/sf0.01"
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, tolls.crossing_charges(spark, tables).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_session_time_zone_changes_no_result(spark, data_root):
    from keelson.plans import tolls

    tables = f"{data_root}/sf0.01"
    queries = [tolls.daily_revenue_range, tolls.hourly_crossing_counts, tolls.crossing_previous_time]
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append([sorted(map(tuple, q(spark, tables).collect()), key=str) for q in queries])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


def test_daily_totals_across_midnight(spark):
    """Vehicles of every class cross twice, just within, at and just over the four hours."""
    first = dt.datetime(2026, 3, 5, 21, 30)
    crossings = [
        (f"{vehicle}-{gap}", vehicle, (first + dt.timedelta(minutes=passed)).strftime("%Y-%m-%d %H:%M"))
        for vehicle in ("motorcycle", "car", "bus", "truck")
        for gap in (239, 240, 241)
        for passed in (0, gap)
    ]
    raw = spark.createDataFrame([(i, *r, RECEIVED) for i, r in enumerate(crossings, 1)], RAW)
    daily = {r[0]: r[1] for r in pricing.daily_totals(pricing.priced_crossings(raw, tariff(spark))).collect()}
    full, repeat = 0 + 40 + 70 + 80, 0 + 20 + 30 + 40
    assert daily == {dt.date(2026, 3, 5): 3 * full, dt.date(2026, 3, 6): 2 * repeat + full}


@pytest.mark.parametrize("busy_rows", [0, 170, 10_000])
def test_smallest_shortly_before_equals_plain_search(spark, busy_rows):
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1)
    rows = [
        (rng.choice(["a", "b", None]), start + dt.timedelta(minutes=10 * rng.randint(0, 200)) if rng.random() < 0.95 else None, i, rng.randint(0, 99))
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz, n bigint, v int")
    span = dt.timedelta(hours=2)
    got = smallest_shortly_before(df, ["who"], "at", "n", "v", span, "low", busy_rows=busy_rows).collect()
    timed = [r for r in rows if r[1]]
    want = [
        (*r, min((v for who, at, n, v in timed if who == r[0] and (at, n) < (r[1], r[2]) and r[1] - at <= span), default=None))
        for r in timed
    ]
    assert sorted(map(tuple, got), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])
    with pytest.raises(ValueError):
        smallest_shortly_before(df, ["who"], "at", "n", "v", dt.timedelta(microseconds=5), "low")


def test_restatement_reads_and_dedupes_crossings_once(spark, tmp_path):
    # Made-up crossings, ten hours apart.
    rows = [(n, f"V{n % 5}", "car", f"2026-03-{1 + n // 10:02} {n % 2 * 10:02}:00", RECEIVED) for n in range(100)]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/crossings")
    crossings = pricing.dedupe_crossings(pricing.type_crossings(spark.read.parquet(f"{tmp_path}/crossings")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        days = pricing.daily_close_restatement(crossings, tariff(spark), dt.timedelta(hours=6))
        plan = days._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def restated(spark, rows, hours=6):
    crossings = spark.createDataFrame(rows, "txn_id bigint, vehicle_no string, vehicle_type string, crossing_time timestamp_ntz, received_at timestamp_ntz")
    days = pricing.daily_close_restatement(crossings, tariff(spark), dt.timedelta(hours=hours)).orderBy("crossing_date")
    return [tuple(r)[1:] for r in days.collect()]


def test_late_crossing_reprices_the_next_one(spark):
    at = dt.datetime(2026, 3, 2, 10)
    late = (1, "V", "car", at, at + dt.timedelta(days=1))
    on_time = [(2, "V", "car", at + dt.timedelta(hours=3), at + dt.timedelta(hours=4)), (3, "W", "tractor", at, at)]
    # Known at the close: one full toll. In the end: a full toll and a repeat.
    assert restated(spark, [late, *on_time]) == [(40, 60, 20, 1, 1)]
    assert restated(spark, [late, *on_time], hours=48) == [(60, 60, 0, 0, 0)]
    assert restated(spark, on_time[1:]) == [(0, 0, 0, 0, 0)]
    # Arriving at the very moment of the close is late.
    assert restated(spark, [(1, "V", "car", at, dt.datetime(2026, 3, 3, 6))]) == [(0, 40, 40, 1, 0)]


def test_events_under_other_names(spark):
    columns = pricing.EventColumns("who", "at", "what", ("n",), "before", "day", "price")
    at = dt.datetime(2026, 3, 2, 10)
    events = spark.createDataFrame(
        [("a", at, "scan", 1), ("a", at + dt.timedelta(minutes=30), "scan", 2), ("a", at + dt.timedelta(hours=2), "scan", 3), ("a", None, "scan", 4), (None, at, "copy", 5)],
        "who string, at timestamp_ntz, what string, n int",
    )
    prices = spark.createDataFrame([("scan", 9, 3)], "article string, first int, again int")
    out = pricing.price_events(events, prices, columns, dt.timedelta(hours=1))
    assert {r["n"]: r["price"] for r in out.collect()} == {1: 9, 2: 3, 3: 9, 4: 9, 5: None}
