"""Order files merged into a dimension with DATE columns (made-up orders and customers)."""

import datetime as dt
import json

from keelson.plans.order_files import load_order_files
from keelson.workspace import run_folder

DIM = "customer_id bigint, name string, city string, email string, start_date date, end_date date, is_current string"
SINCE, SEEN, FOREVER = dt.date(2024, 1, 1), dt.date(2024, 6, 2), dt.date(9999, 12, 31)


def order(customer, **more):
    return json.dumps({"order_id": "o", "customer": customer, **more})


def test_images_close_and_open_versions_once(spark):
    root = run_folder(spark, "order-files-test")
    lines = [
        order({"customer_id": "C1", "name": "Ann", "email": None}),
        order({"customer_id": "C2", "name": "Bob", "email": "new"}),
        order({"customer_id": "C3", "name": "Cat"}, items=[{"product_id": "p", "quantity": 1}, None]),
        order({"customer_id": "X4", "name": "Dan"}),
        order(None),
        '{"order_id": "twice", "order_id": "o", "customer": {"customer_id": "C5", "name": "Eve", "name": "Eva"}}',
        '{"customer": {"customer_id": "C6"}}',
    ]
    older = [order({"customer_id": "C2", "name": "Old", "email": "old"})]
    feed = [(line, "2024-06-02 10:00:00", "b.jsonl") for line in lines] + [(line, "2024-06-01 10:00:00", "a.jsonl") for line in older]
    spark.createDataFrame(feed, "line string, exported_at string, file_name string").write.partitionBy("exported_at", "file_name").text(f"{root}/files")
    unchanged = [
        (1, "Ann", "Rome", "a", SINCE, FOREVER, "Y"),
        (2, "Bob", "Oslo", "before", None, SINCE, "N"),
        (None, "No key", None, None, SINCE, FOREVER, "Y"),
    ]
    dim = spark.createDataFrame([*unchanged, (2, "Bob", "Oslo", "old", SINCE, FOREVER, "Y")], DIM)
    once = load_order_files(spark, f"{root}/files", dim, f"{root}/first")
    want = [
        *unchanged,
        (2, "Bob", "Oslo", "old", SINCE, SEEN, "N"),
        (2, "Bob", "Oslo", "new", SEEN, FOREVER, "Y"),
        (3, "Cat", None, None, SEEN, FOREVER, "Y"),
        (5, "Eva", None, None, SEEN, FOREVER, "Y"),
    ]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    again = load_order_files(spark, f"{root}/files", once, f"{root}/second")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want, key=str)
    assert [r["reason"] for r in spark.read.parquet(f"{root}/first/quarantine").collect()] == ["no_order_id"]
    assert spark.read.parquet(f"{root}/first/orders").count() == 7
    assert spark.read.parquet(f"{root}/first/order_items").count() == 2
