"""Rebuilt histories on small made-up tables."""

import random

from pyspark.sql import functions as F

from keelson.operators.dimensions import DimensionSpec
from keelson.operators.timelines import rebuild_timeline
from keelson.plans.dimension import dimension_timeline_rebuild_job
from keelson.workspace import run_folder

DIM = "customer_id bigint, name string, city string, email string, start_date string, end_date string, is_current string"
UPDATES = "customer_id bigint, name string, city string, email string, update_date string, batch_no int"


def rebuilt(spark, dim, updates):
    folder = run_folder(spark, "timeline-test")
    spark.createDataFrame(dim, DIM).write.parquet(f"{folder}/customer_dim.parquet")
    spark.createDataFrame(updates, UPDATES).write.parquet(f"{folder}/customer_updates.parquet")
    return sorted(map(tuple, dimension_timeline_rebuild_job(spark, folder).collect()), key=lambda r: (r[0], r[4]))


def test_late_update_lands_in_its_place(spark):
    dim = [(1, "Ada", "Rome", "a", "2024-05-01", "9999-12-31", "Y")]
    updates = [(1, "Ada", "Oslo", "a", "2024-02-01", 2), (1, "Ada", "Rome", "a", "2024-08-01", 1)]
    assert rebuilt(spark, dim, updates) == [
        (1, "Ada", "Oslo", "a", "2024-02-01", "2024-05-01", "N"),
        (1, "Ada", "Rome", "a", "2024-05-01", "9999-12-31", "Y"),
    ]


def test_closed_customer_stays_closed_and_nulls_compare_equal(spark):
    dim = [
        (1, "Bo", None, "b", "2020-01-01", "2020-06-01", "N"),
        (1, "Bo", None, "b", "2020-03-01", "2021-01-01", "N"),
        (2, "Cy", "Pisa", None, "2020-01-01", "2019-01-01", "N"),
        (None, "No", "key", None, "2020-01-01", "9999-12-31", "Y"),
        (3, "No", "date", None, "soon", "9999-12-31", "Y"),
    ]
    assert rebuilt(spark, dim, [(4, "Di", "Bonn", "d", None, 1)]) == [
        (1, "Bo", None, "b", "2020-01-01", "2021-01-01", "N"),
        (2, "Cy", "Pisa", None, "2020-01-01", "9999-12-31", "Y"),
    ]


def test_input_order_and_copies_change_nothing(spark):
    rng = random.Random(4)
    dim = [(rng.randint(1, 5), "n", rng.choice("xyz"), None, f"2024-01-{rng.randint(1, 9):02d}", "9999-12-31", "Y") for _ in range(60)]
    updates = [(rng.randint(1, 5), "n", rng.choice("xyz"), None, f"2024-01-{rng.randint(1, 9):02d}", rng.randint(1, 3)) for _ in range(60)]
    first = rebuilt(spark, dim, updates)
    assert rebuilt(spark, rng.sample(dim * 2, 120), updates[::-1] * 3) == first
    for before, after in zip(first, first[1:], strict=False):
        if before[0] == after[0]:
            assert before[5] == after[4] and before[1:4] != after[1:4]


def test_own_column_names(spark):
    spec = DimensionSpec(key="sku", tracked=("price",), start="since", end="until", flag="live", open_flag="1", closed_flag="0")
    images = spark.createDataFrame([("a", 1.0, "2024-01-01", None), ("a", 2.0, "2024-02-01", "2024-03-01")], "sku string, price double, since string, until string")
    assert sorted(map(tuple, rebuild_timeline(images, [F.col("price")], spec).collect())) == [
        ("a", 1.0, "2024-01-01", "2024-02-01", "0"),
        ("a", 2.0, "2024-02-01", "2024-03-01", "0"),
    ]
