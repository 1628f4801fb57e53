"""One export file over many tasks: cut anywhere, with any characters in its cells."""

import base64
import json
import random

import numpy as np
import pytest

from keelson.plans.large_export import load_large_export
from keelson.sources import json_bytes
from keelson.workspace import run_folder

ODD = ['"', "\\", '\\"', "],[", "}", "ü🙂", "", " a , b ", '{"data":[[1]]}', "\\\\", "\n\t", None, "x" * 3000]


def document(rows, width=2, gap=""):
    head = {"note": 'a "data":[ in a text', "meta": {"view": {"columns": [{"name": f"c{i}"} for i in range(width)], "data": [[0]]}}}
    text = json.dumps(head, ensure_ascii=False)[:-1] + f',{gap}"data"{gap}:{gap}[{gap}'
    return text + f"{gap},{gap}".join(json.dumps(r, ensure_ascii=False) for r in rows) + f'{gap}]{gap},"more":[1]}}'


def test_slices_give_the_rows_of_the_whole():
    rng = random.Random(2)
    for _ in range(60):
        rows = [[rng.choice(ODD[:-1]), rng.choice([1, 2.5, [1, [2]], {"a": "]"}])] for _ in range(rng.randint(1, 12))]
        data = document(rows, gap=rng.choice(["", " \n"])).encode()
        cuts = sorted({0, len(data), *rng.choices(range(len(data)), k=rng.randint(0, 40))})
        slices = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        state, depth, begins = json_bytes.OUTSIDE, 0, []
        for part in slices:
            begins.append((state, depth))
            read = json_bytes.structure(part, state, depth)
            state, depth = read.end, int(read.after[-1])
        assert (state, depth) == (json_bytes.OUTSIDE, 0)
        first = data.rindex(b'"data"')
        first = data.index(b"[", first) + 1
        last = data.rindex(b"]", 0, data.rindex(b'"more"'))
        texts, seen = {}, 0
        for part, at, begin in zip(slices, cuts, begins, strict=False):
            found = json_bytes.rows(part, *begin, first - at, min(last - at, len(part)))
            for number, text in zip(found.numbers, found.texts, strict=True):
                texts[seen + number] = texts.get(seen + number, b"") + text
            seen += found.starts
        assert [json.loads(texts[i + 1]) for i in range(seen)] == rows


def load(spark, text, line=76, name="file"):
    root = run_folder(spark, "large-export-test")
    encoded = base64.b64encode(text if isinstance(text, bytes) else text.encode()).decode()
    lines = [encoded[i : i + line] for i in range(0, len(encoded), line)] if line else [encoded]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{root}/{name}")
    return load_large_export(spark, f"{root}/{name}", f"{root}/loaded")


@pytest.mark.parametrize("line", [76, 1001, None])
def test_rows_come_back_unchanged_over_several_slices(spark, line):
    rng = random.Random(7)
    rows = [[rng.choice(ODD), i] for i in range(9000)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        got = load(spark, document(rows, gap=" "), line).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [tuple(r) for r in got] == [(i + 1, cell, str(n)) for i, (cell, n) in enumerate(rows)]


GOOD = document([["a", 1], ["b", 2.50]])


@pytest.mark.parametrize(
    "text",
    [
        GOOD[:-1],
        GOOD + "]",
        GOOD.replace('["b", 2.5]', '["b"]'),
        GOOD.replace('["b", 2.5]', '["b", 2.5],'),
        GOOD.replace('["b", 2.5]', '["b" 2.5]'),
        GOOD.replace('["b", 2.5]', '{"b": 2.5}'),
        GOOD.replace('"columns"', '"fields"'),
        GOOD.replace('"c1"', '"c0"'),
        document([]),
        GOOD.encode().replace(b'"b"', b'"\xff"'),
        "[1]",
    ],
)
def test_damaged_file_delivers_nothing(spark, text):
    with pytest.raises(Exception, match="bad_|no_|duplicate_"):
        load(spark, text)


def test_every_length_of_file(spark):
    for extra in range(4):
        rows = [["I" * extra, 1], ["b", 2]]
        assert load(spark, document(rows) + " " * extra).count() == 2
    assert np.array_equal(json_bytes.structure(b'"\\"', 0).plain, [False] * 3)
