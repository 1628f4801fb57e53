"""Loading a folder of exports that hold different tables."""

import base64
import json

from keelson.plans.exports import load_export_folder, table_columns


def write_export(path, names, data):
    text = json.dumps({"meta": {"view": {"columns": [{"name": n} for n in names]}}, "data": data})
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(base64.b64encode(text.encode()))


def test_columns_come_from_the_headers(spark, tmp_path):
    write_export(tmp_path / "in/a.b64", ["Count", "a.b `c`"], [[2.5, "x"], [None, "y"], ["10", "x"]])
    write_export(tmp_path / "in/deep/b.b64", ["count", "source_file", "none"], [[7, "z", None]])
    (tmp_path / "in/broken.b64").write_bytes(b"e30")
    profile = load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r) for r in profile.collect()} == {
        ("Count", 1, 3, 2, 2, "10", "2.5"),
        ("a.b `c`", 1, 3, 3, 2, "x", "y"),
        ("count", 1, 1, 1, 1, "7", "7"),
        ("source_file", 1, 1, 1, 1, "z", "z"),
        ("none", 1, 1, 0, 0, None, None),
    }
    rows = spark.read.parquet(str(tmp_path / "out/rows"))
    assert set(rows.columns) == {"source_file", "Count", "a.b `c`", "count_2", "source_file_2", "none"}
    assert rows.count() == 4
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert [(r["path"].rsplit("/", 1)[1], r["reason"]) for r in rejected] == [("broken.b64", "no_header")]


def test_no_accepted_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/broken.b64").write_bytes(b"e30")
    assert load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0


def test_table_columns():
    assert table_columns(["b", "B", ""]) == {"_2": "", "B": "B", "b_2": "b"}
