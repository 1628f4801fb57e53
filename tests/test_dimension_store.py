"""The store of dimension states: shared buckets, interrupted merges, and its report."""

from collections import Counter

import pytest

from keelson.operators import dimensions as dims
from keelson.plans.dimension_store import dimension_store_merge_job, merge_batch, merge_batches, state_report
from keelson.sources.tables import read_table
from keelson.sources.versioned_store import VersionedStore
from keelson.workspace import run_folder
from tests.test_dimension_cases import SOURCE, TARGET, open_row, rows


def test_report_equals_merging_whole_states(spark, sf001):
    updates = read_table(spark, sf001, "customer_updates")
    state = read_table(spark, sf001, "customer_dim")
    before, want = Counter(), []
    for number in [None, *sorted(r[0] for r in updates.select("batch_no").distinct().collect())]:
        if number is not None:
            state = spark.createDataFrame(list(before.elements()), TARGET)
            state = dims.merge(state, updates.where(f"batch_no = {number}").drop("batch_no"))
        now = Counter(map(tuple, state.collect()))
        is_open = sum(n for row, n in now.items() if row[6] == "Y")
        want.append((len(want), number, now.total(), is_open, (now - before).total(), (before - now).total()))
        before = now
    assert sorted(map(tuple, dimension_store_merge_job(spark, sf001).collect())) == want


@pytest.fixture
def store(spark):
    return VersionedStore(spark, run_folder(spark, "store-test"), "customer_id", buckets=8)


def updates(spark, *changed):
    return spark.createDataFrame([(*row, "e", "2024-02-01", batch) for *row, batch in changed], f"{SOURCE}, batch_no int")


def test_small_batch_rewrites_only_its_buckets(spark, store):
    dim = spark.createDataFrame([open_row(i, "n", "x", "e") for i in range(50)] + [open_row(None, "n", "x", "e")], TARGET)
    merge_batches(store, dim, updates(spark, (3, "n", "y", 1), (None, "m", "y", 2)))
    first, second, third = store.states()
    assert len({b for b in first.parts if first.parts[b] != second.parts[b]}) == 1
    # A row without a key is added beside those stored.
    assert {b: p for b, p in third.parts.items() if b >= 0} == {b: p for b, p in second.parts.items() if b >= 0}
    assert third.parts[-1][:1] == first.parts[-1] and len(third.parts[-1]) == 2
    assert rows(store.read(first)) == rows(dim)
    assert store.read(third).count() == 53


def test_interrupted_merge_leaves_the_last_state_and_can_be_repeated(spark, store, monkeypatch):
    dim = spark.createDataFrame([open_row(1, "n", "x", "e"), open_row(2, "n", "x", "e")], TARGET)
    changes = updates(spark, (1, "n", "y", 1), (2, "n", "z", 2))
    merge_batches(store, dim, changes.where("batch_no = 1"))
    before = rows(store.read(store.states()[-1]))
    with monkeypatch.context() as patch:
        patch.setattr("keelson.sources.versioned_store.write_table", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_batch(store, changes.where("batch_no = 2").drop("batch_no"), 2)
    assert len(store.states()) == 2 and rows(store.read(store.states()[-1])) == before
    merge_batches(store, dim, changes)
    merge_batches(store, dim, changes)
    assert [s.label for s in store.states()] == [None, 1, 2]
    assert [tuple(r)[2:] for r in state_report(store).orderBy("state_no").collect()] == [(2, 2, 2, 0), (3, 2, 2, 1), (4, 2, 2, 1)]


def test_empty_dimension(spark, store):
    merge_batches(store, spark.createDataFrame([], TARGET), updates(spark, (1, "n", "y", 1)))
    assert [tuple(r) for r in state_report(store).orderBy("state_no").collect()] == [(0, None, 0, 0, 0, 0), (1, 1, 1, 1, 1, 0)]
