"""Periodic runs of words against a plain search for every period."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm.jobs import repeated_passages
from keelson.llm.repeats import collapse_runs, find_runs
from keelson.llm.words import hash_words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = [w.decode() for w in (text or "").encode().split()]
    runs = plain_runs(words)
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_of_random_texts_over_few_words():
    rng = random.Random(11)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 6)):
            units = [[rng.choice("abcD"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 5))] for _ in range(rng.randint(0, 6))]
            texts.append(" ".join(w for unit in units for w in unit * rng.randint(1, 7)))
        words = hash_words(pa.array(texts, pa.string()), fold_case=False)
        got = list(zip(*(x.tolist() for x in find_runs(words)), strict=True))
        want = [(s + at, n, p) for text, at in zip(texts, words.bounds.tolist(), strict=False) for s, n, p in plain_runs(text.split())]
        assert got == sorted(want, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: blank, repeated, mixed in case, with odd spaces, and very long."""
    rows = [
        None,
        "",
        " \n\t ",
        "spam " * 9,
        "spam " * 9,
        "Ham ham " * 8,
        "one two\x1cthree \n" * 7 + "end",
        "before " + "a b a c " * 5 + "after",
        "x y x y x",
        "z" * 100_000 + " w" * 50_000,
    ]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("runs", F.lit("its own column"))


def test_collapsed_texts(texts):
    got = texts.select("doc_id", "text", "runs", collapse_runs()(F.col("text")).alias("found")).collect()
    assert len(got) == 10
    for row in got:
        if row.doc_id == 9:
            assert [tuple(r) for r in row.found.runs] == [(1, 50_000, 1)]
            assert row.found.collapsed == "z" * 100_000 + " w"
        else:
            assert ([tuple(r) for r in row.found.runs], row.found.collapsed) == plain_collapse(row.text)


def test_description_of_documents(texts):
    rows = {r.doc_id: r for r in repeated_passages(texts).collect()}
    assert rows[0].n_runs == 0 and rows[0].start is None and rows[0].runs_sha256 == rows[0].collapsed_sha256
    assert (rows[7].start, rows[7].length, rows[7].period, rows[7].exponent_milli) == (1, 20, 4, 5000)
    assert rows[3][1:] == rows[4][1:]
    assert repeated_passages(texts.where("false")).collect() == []
