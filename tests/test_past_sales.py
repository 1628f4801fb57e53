"""A customer's move changes the city of later orders only."""

import datetime as dt

from keelson.plans.past_sales import sales_by_past_city
from keelson.workspace import run_folder


def test_a_move_leaves_past_sales_alone(spark):
    item = [{"price": "2.5", "quantity": "2"}, {"price": "free", "quantity": "1"}, None]
    orders = [
        ("a", "2024-01-31", {"customer_id": "C1"}, item),
        ("a", "2024-01-31", {"customer_id": "C1"}, item),
        ("b", "2024-02-01", {"customer_id": "C1"}, item),
        ("c", "2023-12-31", {"customer_id": "C1"}, None),
        ("d", "2024-02-30", {"customer_id": "C1"}, item),
        ("e", "2024-02-01", None, item),
    ]
    docs = spark.createDataFrame(orders, "order_id string, order_date string, customer map<string,string>, items array<map<string,string>>")
    versions = [(1, "Bonn", "2024-01-01", "2024-02-01"), (1, "Kyiv", "2024-02-01", "9999-12-31"), (1, "Aachen", "2024-01-01", "2024-01-15")]
    dimension = spark.createDataFrame(versions * 2 + [(None, "Lund", "2000-01-01", "9999-12-31")], "customer_id long, city string, start_date string, end_date string")
    out = run_folder(spark, "past_sales_test")
    found = {tuple(r) for r in sales_by_past_city(docs, dimension, out).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert found == {
        (january, "Bonn", 2, 0, 10.0),
        (february, "Kyiv", 1, 0, 5.0),
        (dt.date(2023, 12, 1), None, 1, 1, 0.0),
        (None, None, 1, 1, 5.0),
        (february, None, 1, 1, 5.0),
    }
    assert spark.read.parquet(f"{out}/orders").count() == len(orders)
