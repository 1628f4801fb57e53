"""Postings of the toll ledger: corrections, repeated postings and interrupted ones."""

import datetime as dt

from keelson.operators.ledger import TollLedger
from keelson.plans.tolls import post_weekly_deliveries
from keelson.workspace import run_folder

TARIFF = [("car", 10, 4)]
RAW = "txn_id long, vehicle_no string, vehicle_type string, crossing_time string, received_at timestamp_ntz"


def received(day):
    return dt.datetime(2026, 3, day, 12)


def test_late_crossings_correct_earlier_charges(spark):
    tariff = spark.createDataFrame(TARIFF, "vehicle_type string, full_toll int, repeat_toll int")
    rows = [
        (1, "A", "car", "2026-03-03 01:00", received(3)),
        (2, "A", "car", "2026-03-03 04:00", received(3)),
        (3, "B", "car", "2026-03-03 04:00", received(3)),
        (4, "B", "bus", None, received(3)),
        # In the second week, a crossing before midnight makes the first one a repeat; the other row is a copy.
        (5, "A", "car", "2026-03-02 23:00", received(10)),
        (3, "B", "car", "2026-03-03 04:00", received(10)),
    ]
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    ledger = TollLedger(spark, run_folder(spark, "ledger_test"))
    post_weekly_deliveries(ledger, spark.createDataFrame(rows[:4], RAW), tariff)
    booked = [(first, None, 1, 0, 0), (first, dt.date(2026, 3, 3), 3, 0, 24)]
    assert sorted(map(tuple, ledger.daily().collect()), key=str) == sorted(booked, key=str)

    # What an interrupted posting left behind has no marker of success.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        ledger.entries().drop("posting").write.partitionBy("crossing_date").parquet(f"{ledger.root}/posting=2026-03-09-broken")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")

    for _ in range(2):
        post_weekly_deliveries(ledger, spark.createDataFrame(rows, RAW), tariff)
        booked_later = [*booked, (second, dt.date(2026, 3, 2), 1, 0, 10), (second, dt.date(2026, 3, 3), 0, 1, -6)]
        assert sorted(map(tuple, ledger.daily().collect()), key=str) == sorted(booked_later, key=str)
        assert set(ledger.postings()) == {first, second}


def test_crossings_are_read_once_for_all_weeks(spark):
    tariff = spark.createDataFrame(TARIFF, "vehicle_type string, full_toll int, repeat_toll int")
    rows = [(day, "A", "car", f"2026-03-{day:02} 01:00", received(day)) for day in (3, 10, 17, 24)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ledger = TollLedger(spark, run_folder(spark, "ledger_test"))
    post_weekly_deliveries(ledger, spark.createDataFrame([], RAW), tariff)
    assert ledger.postings() == {}
    post_weekly_deliveries(ledger, spark.createDataFrame(rows, RAW).mapInArrow(counted, RAW), tariff)
    assert read.value == len(rows)
    assert sorted(ledger.postings()) == [dt.date(2026, 3, day) for day in (2, 9, 16, 23)]
    assert {r["amount"] for r in ledger.daily().collect()} == {10}
