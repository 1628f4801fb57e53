"""Type 2 merge behaviour on small hand-built dimensions (made-up customers)."""

import pytest

from keelson.operators import dimensions as dims
from keelson.operators.dimensions import DimensionSpec
from keelson.plans.dimension import customer_email_clusters, merge_dimension, replay_batches
from keelson.workspace import list_folders, run_folder

TARGET = "customer_id bigint, name string, city string, email string, start_date string, end_date string, is_current string"
SOURCE = "customer_id bigint, name string, city string, email string, update_date string"


def open_row(k, name, city, email, start="2024-01-01"):
    return (k, name, city, email, start, "9999-12-31", "Y")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def closed_row(k, name, city, email, start, end):
    return (k, name, city, email, start, end, "N")


# One made-up customer per situation a merge has to tell apart.
CITY_CHANGED, VALUE_LOST, RESENT, ONLY_HISTORY, NOT_SENT, FIRST_SEEN = range(100, 700, 100)
HISTORY = [
    closed_row(CITY_CHANGED, "Nils", "Turku", "n@mail.test", "2019-05-02", "2021-08-17"),
    closed_row(ONLY_HISTORY, "Pia", "Gent", None, "2018-01-01", "2020-02-29"),
    closed_row(NOT_SENT, "Raj", "Pune", "r@mail.test", "2020-07-07", "2022-03-03"),
]
OPEN = {
    CITY_CHANGED: open_row(CITY_CHANGED, "Nils", "Vaasa", "n@mail.test", "2021-08-17"),
    VALUE_LOST: open_row(VALUE_LOST, "Olga", "Brno", "o@mail.test", "2022-11-30"),
    RESENT: open_row(RESENT, "Theo", None, "t@mail.test", "2023-06-15"),
    NOT_SENT: open_row(NOT_SENT, "Raj", "Agra", "r@mail.test", "2022-03-03"),
}
UPDATES = [
    (CITY_CHANGED, "Nils", "Oulu", "n@mail.test", "2024-09-01"),
    (VALUE_LOST, "Olga", "Brno", None, "2024-09-01"),
    (RESENT, "Theo", None, "t@mail.test", "2024-09-01"),
    (ONLY_HISTORY, "Pia", "Gent", None, "2024-09-01"),
    (FIRST_SEEN, "Uma", "Kobe", "u@mail.test", "2024-09-01"),
]


def situations(spark):
    return spark.createDataFrame(HISTORY + list(OPEN.values()), TARGET), spark.createDataFrame(UPDATES, SOURCE)


def ended(k):
    return (*OPEN[k][:5], "2024-09-01", "N")


def test_merge_stages_and_result(spark):
    target, source = situations(spark)
    parts = dims.merge_parts(target, source)
    assert rows(parts["expired"]) == [ended(CITY_CHANGED), ended(VALUE_LOST)]
    assert dims.changed_rows(target, source).count() == 2
    opened = [open_row(*update) for update in UPDATES]
    carried = [*HISTORY, OPEN[NOT_SENT]]
    assert rows(parts["new"]) == sorted(opened, key=str)
    assert rows(parts["carried"]) == sorted(carried, key=str)
    # An unchanged re-sent row replaces its open version: its start date moves.
    expected = [*carried, *opened, ended(CITY_CHANGED), ended(VALUE_LOST)]
    assert rows(dims.merge(target, source)) == sorted(expected, key=str)


def test_keep_unchanged_keeps_start_date(spark):
    out = rows(dims.merge_keep_unchanged(*situations(spark)))
    assert [r for r in out if r[0] == RESENT] == [OPEN[RESENT]]
    assert {r[0] for r in out if r[6] == "Y"} == {CITY_CHANGED, VALUE_LOST, RESENT, ONLY_HISTORY, NOT_SENT, FIRST_SEEN}


def test_fingerprint_collision_and_column_compare(spark):
    target = spark.createDataFrame([open_row(1, "A", None, "b")], TARGET)
    source = spark.createDataFrame([(1, "A", "b", None, "2024-02-01")], SOURCE)
    assert dims.merge_parts(target, source)["expired"].count() == 0
    by_column = dims.merge_parts(target, source, DimensionSpec(compare="columns"))
    assert by_column["expired"].count() == 1


def test_two_updates_for_one_key_and_null_keys(spark):
    target = spark.createDataFrame([open_row(1, "A", "x", "e"), open_row(None, "N", "x", "e")], TARGET)
    source = spark.createDataFrame(
        [(1, "A", "y", "e", "2024-02-01"), (1, "A", "z", "e", "2024-02-01"), (None, "N", "x", "e", "2024-02-01")],
        SOURCE,
    )
    out = rows(dims.merge(target, source))
    assert sum(1 for r in out if r[0] == 1 and r[6] == "N") == 2
    assert sum(1 for r in out if r[0] == 1 and r[6] == "Y") == 2
    assert sum(1 for r in out if r[0] is None) == 2


def test_history_kept_and_empty_sides(spark):
    target = spark.createDataFrame([(1, "A", "x", "e", "2023-01-01", "2024-01-01", "N")], TARGET)
    source = spark.createDataFrame([(1, "A", "y", "e", "2024-02-01")], SOURCE)
    out = rows(dims.merge(target, source))
    assert len(out) == 2 and {r[6] for r in out} == {"N", "Y"}
    empty_source = spark.createDataFrame([], SOURCE)
    assert rows(dims.merge(target, empty_source)) == rows(target)
    empty_target = spark.createDataFrame([], TARGET)
    assert len(rows(dims.merge(empty_target, source))) == 1


def test_replay_resumes_from_completed_states(spark, tmp_path):
    target, _ = situations(spark)
    ups = spark.createDataFrame(
        [(1, "Ann", "Paris", "ann@x.test", "2024-02-01", 1), (1, "Ann", "Rome", "ann@x.test", "2024-03-01", 2)],
        SOURCE + ", batch_no int",
    )
    base = run_folder(spark, "replay-test")
    target.write.parquet(f"{base}/target")
    ups.write.parquet(f"{base}/updates")
    final = replay_batches(spark, f"{base}/target", f"{base}/updates", f"{base}/work")
    states = list_folders(spark, f"{base}/work")
    again = replay_batches(spark, f"{base}/target", f"{base}/updates", f"{base}/work")
    assert again == final and list_folders(spark, f"{base}/work") == states and len(states) == 2
    out = rows(spark.read.parquet(final))
    assert [r for r in out if r[0] == 1 and r[6] == "Y"] == [(1, "Ann", "Rome", "ann@x.test", "2024-03-01", "9999-12-31", "Y")]


def test_merge_job_refuses_to_overwrite_input(spark):
    import pytest

    with pytest.raises(ValueError):
        merge_dimension(spark, "/some/where", "/up", "/some/where/", 1)


def test_late_update_gives_inverted_interval(spark):
    target = spark.createDataFrame([open_row(1, "A", "x", "e", start="2024-05-01")], TARGET)
    source = spark.createDataFrame([(1, "A", "y", "e", "2024-02-01")], SOURCE)
    closed = [r for r in rows(dims.merge(target, source)) if r[6] == "N"]
    assert closed == [(1, "A", "x", "e", "2024-05-01", "2024-02-01", "N")]


def test_replaying_a_batch_in_keep_mode_changes_nothing(spark):
    target, source = situations(spark)
    once = dims.merge_keep_unchanged(target, source)
    twice = dims.merge_keep_unchanged(once, source)
    assert rows(twice) == rows(once)
    opened = [r for r in rows(once) if r[6] == "Y"]
    assert len({r[0] for r in opened}) == len(opened)


def test_email_clusters_follow_long_chains(spark, tmp_path):
    from keelson.plans.dimension import customer_email_clusters

    # A made-up chain: customer i shares an address with customer i + 1.
    n = 40
    rows = []
    for i in range(1, n + 1):
        rows.append(open_row(i, "N", "C", f" Link{i}@x.test "))
        rows.append(open_row(i, "N", "C", f"link{i + 1}@x.test"))
    rows.append(open_row(100, "N", "C", None))
    rows.append(open_row(101, "N", "C", "  "))
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, TARGET).write.parquet(str(tables / "customer_dim.parquet"))
    out = {r[0]: (r[1], r[2]) for r in customer_email_clusters(spark, str(tables)).collect()}
    assert all(out[i] == (1, n) for i in range(1, n + 1))
    assert out[100] == (100, 1) and out[101] == (101, 1)


def test_email_clusters_raise_at_a_round_limit(spark, tmp_path):
    chain = [open_row(k, "x", "y", f"{(k + odd) // 2}-{odd}@mail.test") for k in range(300) for odd in (0, 1)]
    spark.createDataFrame(chain, TARGET).write.parquet(str(tmp_path / "customer_dim.parquet"))
    found = customer_email_clusters(spark, str(tmp_path)).collect()
    assert {(r["cluster_id"], r["cluster_size"]) for r in found} == {(0, 300)}
    with pytest.raises(RuntimeError):
        customer_email_clusters(spark, str(tmp_path), max_rounds=1)


def test_unique_keys_keep_at_most_one_open_row(spark):
    import random

    rng = random.Random(5)
    # Made-up dimension and batch with unique, non-NULL keys.
    target = [open_row(k, f"n{rng.randrange(3)}", f"c{rng.randrange(3)}", None) for k in range(200)]
    source = [(k, f"n{rng.randrange(3)}", f"c{rng.randrange(3)}", None, "2024-02-01") for k in rng.sample(range(300), 150)]
    t = spark.createDataFrame(target, TARGET)
    s = spark.createDataFrame(source, SOURCE)
    for merged in (dims.merge(t, s), dims.merge_keep_unchanged(t, s), dims.merge(t, s, DimensionSpec(compare="columns"))):
        opened = [r[0] for r in merged.where("is_current = 'Y'").collect()]
        assert len(opened) == len(set(opened)) == len(set(range(200)) | {r[0] for r in source})
