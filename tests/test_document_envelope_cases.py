"""Documents and Base64 exports on small hand-built inputs (all values made up)."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from keelson.operators import documents as docs_ops
from keelson.plans.names import loaded_rows, name_totals
from keelson.sources import envelopes as env
from keelson.sources.tables import ORDER_DOCS

AT = dt.datetime(2024, 1, 1)


def test_documents_with_maps(spark):
    rows = [
        ("O1", "2024-01-01", {"customer_id": "C1", "name": "A"}, [{"product_id": "P1", "price": "2"}, None]),
        ("O2", "2024-01-02", {"customer_id": "C1", "Name": "A"}, []),
        ("O3", None, None, None),
    ]
    d = spark.createDataFrame(rows, ORDER_DOCS)
    cust = [tuple(r) for r in docs_ops.doc_customers(d).collect()]
    assert cust == [("C1", "A", None), ("C1", None, None), (None, None, None)]
    items = [tuple(r) for r in docs_ops.doc_order_items(d).collect()]
    assert items == [("O1", "P1", None, "2", None), ("O1", None, None, None, None)]
    counts = [tuple(r) for r in d.select("order_id", docs_ops.item_count(d)).collect()]
    assert counts == [("O1", 2), ("O2", 0), ("O3", 0)]


def test_documents_with_structs(spark, tmp_path):
    lines = [
        {"order_id": "O1", "order_date": "2024-01-01", "customer": {"customer_id": "C9", "email": "x@y.test"},
         "items": [{"product_id": "P1", "quantity": 2}]},
    ]
    path = tmp_path / "docs.jsonl"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    d = spark.read.json(str(path))
    assert [tuple(r) for r in docs_ops.doc_customers(d).collect()] == [("C9", None, "x@y.test")]
    assert [tuple(r) for r in docs_ops.doc_order_items(d).collect()] == [("O1", "P1", None, None, "2")]


def envelope(spark, payloads):
    rows = [(f"f{i}", AT, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary")


def b64(obj_or_text, wrap=False):
    text = obj_or_text if isinstance(obj_or_text, (str, bytes)) else json.dumps(obj_or_text)
    raw = text.encode() if isinstance(text, str) else text
    out = base64.b64encode(raw)
    if wrap:
        out = b"\n".join(out[i : i + 10] for i in range(0, len(out), 10)) + b"\n"
    return out


def header(*names):
    return {"view": {"columns": [{"name": n} for n in names]}}


def test_statuses(spark):
    good = {"meta": header("Year", "First Name", "Count"), "data": [["2001", "ADA", "12"], ["2001", "KAI", 9]]}
    # Deliberately broken payloads, made up for this test.
    payloads = [
        b64(good, wrap=True),
        b"QUJD!Q",
        b64(b"\xff\xfe{}"),
        b64('{"meta": '),
        b64([1, 2]),
        b64({"data": [["1"]]}),
        b64({"meta": header("a", "a"), "data": [["1", "2"]]}),
        b64({"meta": header("a")}),
        b64({"meta": header("a"), "data": []}),
        b64({"meta": header("a", "b"), "data": [["1", "2"], ["3"]]}),
        b64({"meta": header("a", "b"), "data": [["1", "2"], "x"]}),
    ]
    parsed = env.parse(env.decode(envelope(spark, payloads)))
    got = {r["path"]: (r["status"], r["n_records"]) for r in parsed.collect()}
    assert [got[f"f{i}"] for i in range(len(payloads))] == [
        ("ok", 2), ("bad_base64", None), ("bad_utf8", None), ("bad_json", None), ("bad_json", None),
        ("no_header", 1), ("duplicate_header", 1), ("no_data", None), ("no_data", 0), ("bad_width", 2),
        ("bad_width", 2),
    ]


def test_cells_alignment_and_latest_delivery(spark):
    first = {"meta": header("Year", "First Name", "Count", "sid"),
             "data": [["2001", "ADA", 0, None], ["2001", "KAI", True, {"x": [1]}]]}
    reordered = {"meta": header("Count", "sid", "Year", "First Name"), "data": [["7", "s1", "2002", "BO"]]}
    old = {"meta": header("Year", "First Name", "Count"), "data": [["1999", "OLD", "1"]]}
    rows = [
        ("a", AT, b64(first)),
        ("b", AT, b64(reordered)),
        ("b", AT - dt.timedelta(days=1), b64(old)),
        ("b", AT, b64(reordered)),
    ]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary")
    got = sorted(
        tuple(r) for r in loaded_rows(df).select("path", "year", "first_name", "count", "sid", "county").collect()
    )
    assert got == [
        ("a", "2001", "ADA", "0", None, None),
        ("a", "2001", "KAI", "true", '{"x":[1]}', None),
        ("b", "2002", "BO", "7", "s1", None),
    ]


def test_only_one_whole_json_object_is_accepted(spark):
    good = json.dumps({"meta": header("a"), "data": [["1"]]})
    # Deliberately corrupted payloads, made up for this test.
    bad = [good + " x", good + good, good + ",0", good + "]", good + ',"0"],[0', good.replace('"', "'"), "\ufeff" + good,
           good.replace('"1"', "01"), good.replace('"1"', "NaN"), good.replace('"1"', "1."), json.dumps(good), "5", "null", ""]
    fine = [good, f"\n {good}\n", good[:-1] + ', "data": [["2"]]}']
    parsed = env.parse(env.decode(envelope(spark, [b64(text) for text in bad + fine])))
    got = {r["path"]: r["status"] for r in parsed.select("path", "status").collect()}
    assert [got[f"f{i}"] for i in range(len(got))] == ["bad_json"] * len(bad) + ["ok"] * len(fine)


def test_numbers_keep_their_text(spark):
    cells = ["2.50", "1E3", "100000000.0", "12345678901234.123456789", "-0", '"x, 5, \\" 7,"', '"8.10"',
             '{"k": [1.50, "6.0", -2e+5], "5": 7}', '" 3 "', "false"]
    names = [f"c{i}" for i in range(len(cells))]
    text = f'{{"meta": {json.dumps(header(*names))}, "data": [[{", ".join(cells)}]]}}'
    parsed = env.parse(env.decode(envelope(spark, [b64(text)])))
    row = env.rows_of(parsed, {name: name for name in names}, keys=()).first()
    assert list(row) == ["2.50", "1E3", "100000000.0", "12345678901234.123456789", "-0", 'x, 5, " 7,', "8.10",
                         '{"k":[1.50,"6.0",-2e+5],"5":7}', " 3 ", "false"]


def test_counts_are_numbers_and_text_fails(spark):
    ok = spark.createDataFrame([("2001", "A", "9"), ("2001", "A", "10"), ("2001", "B", "1.5")], "year string, first_name string, count string")
    totals = {r["name"]: r["total_counts"] for r in name_totals(ok).collect()}
    assert totals == {"A": 19.0, "B": 1.5}
    bad = spark.createDataFrame([("2001", "A", "x")], "year string, first_name string, count string")
    with pytest.raises(Exception):
        name_totals(bad).collect()


def test_feed_lines(spark):
    from keelson.sources import order_feed

    # Made-up export lines, several of them deliberately malformed.
    lines = [
        '{"order_id":"O1","customer":{"customer_id":"C1"},"items":[{"price":2.5,"quantity":"3"},null,{"quantity":"two"}]}',
        '{"order_id":7}', "[1]", "null", "", '{"order_id":"O2"', '{"order_date":"2024-01-01"}',
        '{"order_id":"O3"} more', '{"order_id":"O4"}{"order_id":"O5"}', "{'order_id':'O6'}", '{"order_id":"O7"}]', '{"order_id":"O8"},1',
    ]
    feed = spark.createDataFrame(
        [("f", AT, i, line) for i, line in enumerate(lines)], "file_name string, exported_at timestamp_ntz, line_no bigint, line string"
    )
    parsed = order_feed.parse_feed(feed)
    ok = order_feed.accepted_orders(parsed).collect()
    assert [r["order_id"] for r in ok] == ["O1"]
    items = ok[0]["items"]
    assert (items[0]["price"], items[0]["quantity"]) == (2.5, 3) and items[1] is None and items[2]["quantity"] is None
    reasons = [r["reason"] for r in order_feed.rejected_lines(parsed).orderBy("line_no").collect()]
    assert reasons == ["order_id_not_text", "not_an_object", "not_an_object", "empty", "invalid_json", "no_order_id", *["invalid_json"] * 5]
    assert parsed.schema["items"].dataType == T.ArrayType(order_feed.ITEM)


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    from keelson.plans import dimension, documents, names, tolls

    frames = [
        tolls.crossing_charges(spark, sf001),
        tolls.vehicle_trip_sessions(spark, sf001),
        dimension.scd2_merge_null_safe(spark, sf001),
        documents.order_daily_sales(spark, sf001),
        names.name_rank_per_year(spark, sf001),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_two_document_normalisation(spark):
    from keelson.plans.documents import normalize_documents
    from keelson.workspace import run_folder

    # Two made-up orders, with two items and one item.
    rows = [
        ("O1", "2024-01-05", {"customer_id": "C1", "name": "Ann", "email": "ann@x.test"},
         [{"product_id": "P1", "product_name": "Pen", "price": "2", "quantity": "3"},
          {"product_id": "P2", "product_name": "Ink", "price": "5", "quantity": "1"}]),
        ("O2", "2024-01-06", {"customer_id": "C2", "name": "Bo", "email": "bo@x.test"},
         [{"product_id": "P1", "product_name": "Pen", "price": "2", "quantity": "1"}]),
    ]
    root = run_folder(spark, "normalize-test")
    counts = {r[0]: r[1] for r in normalize_documents(spark.createDataFrame(rows, ORDER_DOCS), root).collect()}
    assert counts == {"customers": 2, "orders": 2, "order_items": 3}
    items = sorted(tuple(r) for r in spark.read.parquet(f"{root}/order_items").collect())
    assert items[0] == ("O1", "P1", "Pen", "2", "3")


def test_ingest_can_fail_naming_the_file(spark):
    from keelson.plans.names import ingest_envelopes
    from keelson.workspace import run_folder

    good = {"meta": header("Year", "First Name", "Count"), "data": [["2001", "ADA", "1"]]}
    # A made-up broken export next to a good one.
    df = envelope(spark, [b64(good), b64({"meta": header("Year")})])
    with pytest.raises(ValueError, match="f1 \\(no_data\\)"):
        ingest_envelopes(df, run_folder(spark, "ingest-fail-test"), on_reject="fail")
    loaded = ingest_envelopes(df, run_folder(spark, "ingest-quarantine-test"))
    assert loaded.count() == 1


def test_skew_safe_left_join_equals_plain_join(spark):
    from keelson.operators.common import hot_keys, skew_safe_left_join

    # Made-up orders: one customer places most of them; one customer has two cities.
    left = spark.createDataFrame(
        [(f"O{i}", "HOT" if i % 3 else f"C{i % 7}") for i in range(300)] + [("OX", None)], "order_id string, customer_id string"
    )
    right = spark.createDataFrame([("HOT", "Oslo"), ("HOT", "Rome"), ("C1", "Lima")], "customer_id string, city string")
    assert hot_keys(left, "customer_id", share=0.5) == ["HOT"]
    got = sorted(map(tuple, skew_safe_left_join(left, right, "customer_id", "order_id", salts=8).collect()), key=str)
    want = sorted(map(tuple, left.join(right, "customer_id", "left").collect()), key=str)
    assert got == want


def test_stray_bytes_inside_base64_are_ignored(spark):
    good = {"meta": header("Year", "First Name", "Count"), "data": [["2001", "ADA", "1"]]}
    text = b64(good)
    # Made-up corruption: raw non-ASCII bytes and a tab inserted into the Base64 text.
    dirty = text[:10] + b"\xff\xfe" + text[10:20] + b"\t" + text[20:]
    parsed = env.parse(env.decode(envelope(spark, [dirty])))
    assert [(r["status"], r["n_records"]) for r in parsed.collect()] == [("ok", 1)]


def test_huge_quantity_keeps_the_revenue_of_its_document(spark, tmp_path):
    """A quantity beyond BIGINT is still a number of items sold."""
    from keelson.plans.documents import order_daily_sales

    items = [{"price": "2.5", "quantity": "4"}, {"price": "1", "quantity": "100000000000000000000"}]
    schema = "order_id string, order_date string, customer map<string,string>, items array<map<string,string>>"
    spark.createDataFrame([("A", "2024-05-06", None, items)], schema).write.parquet(str(tmp_path / "order_docs.parquet"))
    row = order_daily_sales(spark, str(tmp_path)).first()
    assert (row["n_items"], row["revenue"]) == (2, 1e20 + 10)
