"""The pipeline's stages over a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    story = " ".join(f"the word {i % 37} and the other thing" for i in range(40))
    rows = [(i, story.replace("thing", f"thing{i}"), "en", f"s{i % 3}", 10) for i in range(30)]
    # An invented card number.
    rows += [(40, story, "en", "s1", 1), (41, story, None, "s2", 1), (42, "123 456", "en", None, 1), (43, f"{story} 3627072101032238 end", "en", "s0", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert docs.columns == before.columns
        seen[name] = docs.collect()
        docs = spark.createDataFrame(seen[name], docs.schema)
    assert 42 not in {r["doc_id"] for r in seen["language"]}
    assert {40, 41, 43} & {r["doc_id"] for r in seen["near_copies"]} == {40}
    assert {r["doc_id"] for r in seen["near_copies"]} == {*range(30), 40}
    assert {r["doc_id"] for r in seen["packing"]} == {r["doc_id"] for r in seen["source_mix"]}
    again = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length").collect()
    lengths: dict = {}
    for row in seen["packing"]:
        lengths[row["doc_id"]] = lengths.get(row["doc_id"], 0) + row["length"]
    assert {r[0]: r[1] for r in again} == lengths
