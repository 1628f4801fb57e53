"""Matching by e-mail and frequent items against plain counting."""

import random
from collections import Counter

from keelson.operators.frequent import frequent_items
from keelson.plans import orphans, orphans_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_orphans_match_reference_sql(spark, sf001):
    got = rows_of_spark(orphans.orphan_customer_match_job(spark, sf001))
    assert_same_rows(got, rows_of_sql(duck(sf001), orphans_sql.ORPHAN_CUSTOMER_MATCH_SQL))


def test_shared_emails_are_counted_once(spark):
    rng = random.Random(6)
    # "all" is an e-mail that most of these made-up customers share.
    customers = [(i, rng.choice(["all", "all", "a", "b", "c", "d", None])) for i in range(40) for _ in range(3)]
    people = [(f"o{i}", rng.choice(["all", "a", "b", "c", "d", "e", None])) for i in range(60) for _ in range(rng.randint(1, 4))]
    got = orphans.match_by_email(spark.createDataFrame(people, "orphan string, email string"), spark.createDataFrame(customers, "id bigint, email string"))
    want = {}
    for orphan, email in people:
        want.setdefault(orphan, set()).update(i for i, e in customers if e and e == email)
    assert {r.orphan: (r.n_candidates, r.matched_id) for r in got.collect()} == {
        o: (len(ids), min(ids) if len(ids) == 1 else None) for o, ids in want.items() if ids
    }


def test_documents_keep_everything_but_matched_ids(spark, tmp_path):
    tables = str(tmp_path / "tables")
    docs = [("o1", "d", {"customer_id": "C9", "email": " A@x "}, [{"k": "v"}]), ("o1", "d", {"customer_id": "C9", "email": " A@x "}, [{"k": "v"}]), ("o2", None, None, None), ("o3", "d", {"customer_id": "C8"}, [])]
    schema = "order_id string, order_date string, customer map<string,string>, items array<map<string,string>>"
    spark.createDataFrame(docs, schema).write.parquet(f"{tables}/order_docs.parquet")
    dim = "customer_id bigint, name string, city string, email string, start_date string, end_date string, is_current string"
    spark.createDataFrame([(1, None, None, "a@X", None, None, "N")], dim).write.parquet(f"{tables}/customer_dim.parquet")
    report = orphans.orphan_customer_match_job(spark, tables)
    assert sorted(map(tuple, report.collect())) == [("C8", 1, 0, None), ("C9", 1, 1, 1)]
    written = report.inputFiles()[0].rsplit("/matches/", 1)[0] + "/order_docs"
    got = [(r.order_id, r.order_date, r.customer, r["items"]) for r in spark.read.parquet(written).collect()]
    want = [(o, d, {**c, "customer_id": "C1"} if o == "o1" else c, i) for o, d, c, i in docs]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_frequent_items_keep_their_error_bound(spark):
    rng = random.Random(5)
    rows = [(f"n{int(rng.paretovariate(0.7))}", rng.choice([0.5, 1.0, 7.0])) for _ in range(60_000)] + [(None, 5.0), ("n1", None), ("n1", float("nan"))]
    totals = Counter()
    for item, weight in rows[:60_000]:
        totals[item] += weight
    df = spark.createDataFrame(rows, "who string, w double").repartition(7)
    got = {r["item"]: r["weight"] for r in frequent_items(df, "who", "w", 0.01, 0.002).collect()}
    everything = sum(totals.values())
    assert got.keys() >= {i for i, n in totals.items() if n >= 0.01 * everything}
    assert all(0 <= totals[i] - n <= 0.002 * everything and totals[i] >= 0.008 * everything for i, n in got.items())
    assert frequent_items(df.where("false"), "who", "w", 0.01, 0.002).collect() == []
