"""The manifest on small tables with null groups, repeated rows and groups of several pages."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from keelson.llm import manifest
from keelson.workspace import run_folder


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def plain_root(rows: list[tuple]) -> str:
    groups: dict = {}
    for key, name, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(name, []).append(leaf)
    return top([top(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])


def leaves(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    return table.withColumn("leaf", manifest.row_digest("doc_id", "text"))


CASES = {
    "one row": [(1, "a", "x", "")],
    "no group": [(2, None, None, ""), (None, None, "", ""), (1, None, "ü", "")],
    "repeated rows": [(7, "a", "same", "")] * 5 + [(7, "b", "same", "")] * 4,
    "names that sort by byte": [(i, s, "x", "") for i, s in enumerate(["é", "z", "Z", "", None, "𝄞", "￿"])],
    "several pages": [(i, "big" if i % 50 else f"s{i % 3}", f"text {i}", "") for i in range(7000)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_every_proof_leads_to_the_root(spark, rows):
    path = run_folder(spark, "manifest-test")
    found = leaves(spark, rows)
    manifest.write_manifest(spark, found, path)
    proofs = manifest.prove(spark, path).withColumn("found", manifest.folded(F.col("row.leaf"), F.col("steps"))).collect()
    want = plain_root([(r.doc_id, r.source, r.leaf) for r in found.collect()])
    assert len(proofs) == len(rows)
    assert {(p.root, p.found) for p in proofs} == {(want, want)}
    changed = manifest.folded(manifest.row_digest("row.doc_id", F.lit("other")), F.col("steps"))
    assert manifest.prove(spark, path).where(changed == F.col("root")).isEmpty()


def test_proofs_of_some_leaves(spark):
    path = run_folder(spark, "manifest-test")
    manifest.write_manifest(spark, leaves(spark, CASES["several pages"]), path)
    some = spark.read.parquet(f"{path}/leaves").where("row.doc_id IN (3, 50, 6999)")
    proofs = manifest.prove(spark, path, some).collect()
    everything = {p.row.doc_id: p for p in manifest.prove(spark, path).collect()}
    assert {p.row.doc_id for p in proofs} == {3, 50, 6999}
    assert all(p == everything[p.row.doc_id] for p in proofs)


def test_empty_table_and_very_long_text(spark):
    path = run_folder(spark, "manifest-test")
    manifest.write_manifest(spark, leaves(spark, [(1, "a", "x", "")]).where("false"), path)
    assert manifest.prove(spark, path).collect() == []
    long = leaves(spark, [(1, "a", "é" * 1_000_000, "")]).first()
    assert long.leaf == digest("1:1", "2000000:", "é" * 1_000_000)
