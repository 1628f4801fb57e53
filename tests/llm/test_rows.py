"""Batches are cut by size, and a worker gives memory back after the last one."""

from types import SimpleNamespace

import pyarrow as pa

from keelson.llm import rows


def test_memory_goes_back_after_the_last_slice(monkeypatch):
    events = []
    monkeypatch.setattr(rows, "release_memory", lambda: events.append("released"))
    batches = [pa.RecordBatch.from_pydict({"text": ["aa", "bb", None, "cccccc"]}), pa.RecordBatch.from_pydict({"text": ["d"]})]
    for part in rows.slices(iter(batches), "text", 4):
        events.append(part["text"].to_pylist())
    assert events == [["aa", "bb", None], ["cccccc"], ["d"], "released"]
    assert list(rows.slices(iter([]), "text", 4)) == []


def test_a_worker_keeps_nothing_of_an_earlier_stage(monkeypatch):
    task = SimpleNamespace(stageId=lambda: stage)
    monkeypatch.setattr(rows, "TaskContext", SimpleNamespace(get=lambda: task))
    monkeypatch.setattr(rows, "_kept", {})
    stage = 1
    table = rows.kept_in_stage(set)
    assert rows.kept_in_stage(set) is table
    list(rows.slices(iter([]), "text", 4))
    assert rows.kept_in_stage(set) is table
    stage = 2
    list(rows.slices(iter([]), "text", 4))
    assert rows._kept == {2: {}}
