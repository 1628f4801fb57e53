"""Readers for text formats: inferred CSV types with given names, and declared schemas
that fail fast on malformed records."""

import pytest
from pyspark.sql import types as T

from keelson.sources.tables import scan_declared, scan_inferred


def test_inferred_csv_with_given_names(spark, tmp_path):
    # Made-up rows.
    (tmp_path / "dim.csv").write_text("1,Ann,Oslo\n2,Bo,Rome\n")
    df = scan_inferred(spark, str(tmp_path / "dim.csv"), ["customer_id", "name", "city"], fmt="csv")
    assert df.columns == ["customer_id", "name", "city"]
    assert dict(df.dtypes)["customer_id"] == "int"
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ann", "Oslo"), (2, "Bo", "Rome")]


def test_declared_json_fails_fast(spark, tmp_path):
    schema = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("vehicle_no", T.StringType())])
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.json").write_text('{"txn_id": 1, "vehicle_no": "P1"}\n')
    assert [tuple(r) for r in scan_declared(spark, str(good), schema, fmt="json").collect()] == [(1, "P1")]
    bad = tmp_path / "bad"
    bad.mkdir()
    # A made-up malformed line.
    (bad / "a.json").write_text('{"txn_id": "one", "vehicle_no": "P1"}\n')
    with pytest.raises(Exception):
        scan_declared(spark, str(bad), schema, fmt="json").collect()
