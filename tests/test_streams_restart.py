"""Streams stopped and restarted over made-up landing files end in the right state."""

import base64
import datetime as dt
import json

from keelson.sources.tables import NAME_ENVELOPES, TOLL_CROSSINGS
from keelson.streaming.batches import BatchStore
from keelson.streaming.envelope_ingest import run_envelope_stream
from keelson.streaming.toll_revenue import run_toll_revenue_stream
from keelson.workspace import run_folder

T0 = dt.datetime(2026, 3, 1)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def tariff(spark):
    return spark.createDataFrame(
        [("motorcycle", 0, 0), ("car", 40, 20), ("bus", 70, 30), ("truck", 80, 40)],
        "vehicle_type string, full_toll int, repeat_toll int",
    )


def test_toll_stream_restart_late_rows_and_copies(spark):
    root = run_folder(spark, "toll-stream-test")
    glob = f"{root}/landing/*/*.parquet"
    # Made-up crossings: P1 at 23:00 on day 1; later P1 again at 01:00 on day 2.
    land(spark, [(1, "P1", "car", "2026-03-01 23:00", T0 + dt.timedelta(hours=23, minutes=1)),
                 (2, "P2", "bus", "2026-03-01 10:00", T0 + dt.timedelta(hours=10, minutes=1))],
         TOLL_CROSSINGS, f"{root}/landing/f1")
    first = {r[0]: r[1] for r in run_toll_revenue_stream(spark, glob, tariff(spark), f"{root}/s").collect()}
    assert first == {dt.date(2026, 3, 1): 110}
    land(spark, [(3, "P1", "car", "2026-03-02 01:00", T0 + dt.timedelta(hours=25, minutes=1)),
                 (2, "P2", "bus", "2026-03-01 10:00", T0 + dt.timedelta(hours=12)),
                 (4, "P3", "truck", "2026-03-01 08:00", T0 + dt.timedelta(days=2))],
         TOLL_CROSSINGS, f"{root}/landing/f2")
    second = {r[0]: r[1] for r in run_toll_revenue_stream(spark, glob, tariff(spark), f"{root}/s").collect()}
    # The copy of txn 2 counts once, txn 4 is more than a day late, txn 3 is a repeat.
    assert second == {dt.date(2026, 3, 1): 110, dt.date(2026, 3, 2): 20}
    assert [r["txn_id"] for r in spark.read.parquet(f"{root}/s/late").collect()] == [4]
    third = {r[0]: r[1] for r in run_toll_revenue_stream(spark, glob, tariff(spark), f"{root}/s").collect()}
    assert third == second
    batches = BatchStore(spark, f"{root}/s").committed()
    assert len(batches) == 2


def envelope(obj):
    return base64.b64encode(json.dumps(obj).encode())


def test_envelope_stream_replaces_redelivered_paths(spark):
    root = run_folder(spark, "envelope-stream-test")
    glob = f"{root}/landing/*/*.parquet"
    head = {"view": {"columns": [{"name": "Year"}, {"name": "First Name"}, {"name": "Count"}]}}
    # Made-up exports: path a delivered, then re-delivered with other rows; path b rejected later.
    land(spark, [("a", T0, envelope({"meta": head, "data": [["2001", "ADA", "1"], ["2001", "BO", "2"]]})),
                 ("b", T0, envelope({"meta": head, "data": [["2002", "CY", "3"]]}))],
         NAME_ENVELOPES, f"{root}/landing/f1")
    rows = run_envelope_stream(spark, glob, f"{root}/s").select("path", "first_name").collect()
    assert sorted(map(tuple, rows)) == [("a", "ADA"), ("a", "BO"), ("b", "CY")]
    land(spark, [("a", T0 + dt.timedelta(days=1), envelope({"meta": head, "data": [["2001", "DEE", "5"]]})),
                 ("b", T0 + dt.timedelta(days=1), envelope({"meta": head})),
                 ("a", T0, envelope({"meta": head, "data": [["2001", "ADA", "1"], ["2001", "BO", "2"]]}))],
         NAME_ENVELOPES, f"{root}/landing/f2")
    rows = run_envelope_stream(spark, glob, f"{root}/s").select("path", "first_name").collect()
    assert sorted(map(tuple, rows)) == [("a", "DEE")]
    quarantined = spark.read.parquet(*[f"{a}/quarantine" for _, a in BatchStore(spark, f"{root}/s").committed()])
    assert [tuple(r) for r in quarantined.select("path", "reason").collect()] == [("b", "no_data")]


def test_compaction_keeps_every_row_once(spark):
    root = run_folder(spark, "compaction-test")
    store = BatchStore(spark, root)
    schema = "k int"
    for b in range(5):
        attempt = store.new_attempt(b)
        spark.createDataFrame([(b,), (b + 10,)], schema).write.parquet(f"{attempt}/rows")
        store.commit(attempt)
        if b == 2:
            store.compact({"rows": schema}, 2)
    assert sorted(r[0] for r in store.read("rows", schema).collect()) == [0, 1, 2, 3, 4, 10, 11, 12, 13, 14]
    assert sorted(r[0] for r in store.read("rows", schema, before=2).collect()) == [0, 1, 10, 11]
    assert store.compact({"rows": schema}, 2) is None


def test_earliest_copy_counts_even_when_copies_differ(spark):
    root = run_folder(spark, "toll-stream-copies")
    glob = f"{root}/landing/*/*.parquet"
    # Made-up copies of one transaction: the earliest has no class, later ones do.
    land(spark, [(1, "P1", None, "2026-03-01 08:00", T0 + dt.timedelta(hours=8, minutes=1)),
                 (1, "P1", "truck", "2026-03-01 08:00", T0 + dt.timedelta(hours=9)),
                 (2, "P2", "car", "2026-03-01 09:00", T0 + dt.timedelta(hours=9))],
         TOLL_CROSSINGS, f"{root}/landing/f1")
    land(spark, [(1, "P1", "bus", "2026-03-01 08:00", T0 + dt.timedelta(hours=10))],
         TOLL_CROSSINGS, f"{root}/landing/f2")
    totals = {r[0]: r[1] for r in run_toll_revenue_stream(spark, glob, tariff(spark), f"{root}/s").collect()}
    assert totals == {dt.date(2026, 3, 1): 40}


import pytest


@pytest.mark.parametrize("horizon", [None, dt.timedelta(days=3)])
def test_state_store_mode_on_identical_copies(spark, horizon):
    root = run_folder(spark, "toll-stream-state")
    glob = f"{root}/landing/*/*.parquet"
    # Made-up copies that differ only in arrival time, spread over two files.
    land(spark, [(1, "P1", "car", "2026-03-01 08:00", T0 + dt.timedelta(hours=8, minutes=1)),
                 (1, "P1", "car", "2026-03-01 08:00", T0 + dt.timedelta(hours=8, minutes=5)),
                 (2, "P1", "car", "2026-03-01 09:00", T0 + dt.timedelta(hours=9))],
         TOLL_CROSSINGS, f"{root}/landing/f1")
    land(spark, [(1, "P1", "car", "2026-03-01 08:00", T0 + dt.timedelta(hours=10))],
         TOLL_CROSSINGS, f"{root}/landing/f2")
    out = run_toll_revenue_stream(spark, glob, tariff(spark), f"{root}/s", dedupe="state", dedupe_horizon=horizon)
    totals = {r[0]: r[1] for r in out.collect()}
    assert totals == {dt.date(2026, 3, 1): 60}
