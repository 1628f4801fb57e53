"""Envelope ingest and name rankings against a plain-Python reading of the same files."""

from collections import Counter

import duckdb
import pandas as pd
import pytest

from keelson.plans import names
from tests import envelope_reference as ref
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def loaded(sf001):
    return ref.loaded_rows(sf001)


@pytest.fixture(scope="module")
def con(loaded):
    c = duckdb.connect()
    frame = pd.DataFrame(loaded, columns=["path", *ref.OUT])
    c.register("loaded_frame", frame)
    c.execute("CREATE TABLE loaded AS SELECT * FROM loaded_frame")
    return c


def test_decode(spark, sf001):
    want = []
    for path, modified, content in ref.table(sf001):
        n, text, *_ = ref.inspect(content)
        want.append((path, modified, n, text))
    assert_same_rows(rows_of_spark(names.envelope_decode(spark, sf001)), want)


def test_validate(spark, sf001):
    rows = ref.table(sf001)
    latest = {}
    for path, modified, _ in rows:
        latest[path] = max(latest.get(path, modified), modified)
    want = {}
    for path, modified, content in rows:
        _, _, status, _, _, n_records = ref.inspect(content)
        want[(path, modified)] = (path, modified, n_records, status, modified < latest[path])
    assert_same_rows(rows_of_spark(names.envelope_validate(spark, sf001)), list(want.values()))


def test_columns(spark, sf001):
    want = set()
    for path, modified, content in ref.table(sf001):
        _, _, _, header, _, _ = ref.inspect(content)
        for i, h in enumerate(header or []):
            want.add((path, modified, i, h))
    assert_same_rows(rows_of_spark(names.envelope_columns(spark, sf001)), sorted(want))


def test_ingest_rows(spark, sf001, loaded):
    assert_same_rows(rows_of_spark(names.name_envelope_ingest_job(spark, sf001)), loaded)


def test_row_count(spark, sf001, loaded):
    assert rows_of_spark(names.envelope_row_count(spark, sf001)) == [(len(loaded),)]


def test_preview(spark, sf001, loaded):
    got = rows_of_spark(names.envelope_preview(spark, sf001))
    want = sorted(loaded, key=lambda r: (r[1] is not None, r[1] or "", r[0]))[:5]
    assert [(r[1], r[0]) for r in got] == [(r[1], r[0]) for r in want]


TOTALS = "SELECT year, first_name AS name, sum(CAST(count AS DOUBLE)) AS total_counts FROM loaded GROUP BY 1, 2"
RANKED = f"""SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_counts DESC NULLS LAST,
             name ASC NULLS FIRST) AS INTEGER) AS rnk FROM ({TOTALS})"""


@pytest.mark.parametrize(
    "query,sql",
    [
        (names.name_totals_by_year, TOTALS),
        (names.name_rank_per_year, RANKED),
        (names.top_k_names_per_year, f"SELECT * FROM ({RANKED}) WHERE rnk <= 3"),
        (names.top_name_per_year_job, f"SELECT year, name FROM ({RANKED}) WHERE rnk = 1 ORDER BY year"),
        (
            names.name_counts_by_county_sex,
            "SELECT year, county, sex, sum(CAST(count AS DOUBLE)), count(*), count(DISTINCT first_name) "
            "FROM loaded GROUP BY 1, 2, 3",
        ),
        (
            names.name_popularity_trend,
            f"""WITH r AS (SELECT * FROM ({RANKED}) WHERE regexp_matches(year, '^[0-9]+$'))
                SELECT c.name, c.year, c.total_counts, c.rnk, p.total_counts, p.rnk, c.total_counts - p.total_counts
                FROM r c LEFT JOIN r p ON c.name IS NOT DISTINCT FROM p.name
                 AND CAST(c.year AS HUGEINT) = CAST(p.year AS HUGEINT) + 1""",
        ),
        (
            names.name_variant_groups,
            r"""SELECT normalized, list_sort(list(DISTINCT first_name)), count(*) FROM (
                    SELECT upper(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS normalized, first_name
                    FROM loaded WHERE first_name IS NOT NULL)
                GROUP BY normalized HAVING count(DISTINCT first_name) >= 2""",
        ),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_rankings(spark, sf001, con, query, sql):
    want = [tuple(round(x, 6) if isinstance(x, float) else (tuple(x) if isinstance(x, list) else x) for x in r)
            for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of_spark(query(spark, sf001)), want)


def test_header_catalog(spark, sf001):
    per_file = {}
    for path, modified, content in ref.table(sf001):
        header = ref.inspect(content)[3]
        if header:
            per_file[(path, modified)] = tuple(header)
    counts = Counter(per_file.values())
    want = [(h, n, sorted(set(h)) == sorted(ref.USUAL)) for h, n in counts.items()]
    assert_same_rows(rows_of_spark(names.envelope_header_catalog(spark, sf001)), want)


def test_approx_top_names(spark, sf001, loaded):
    totals = Counter()
    for r in loaded:
        name, count = r[10], r[13]
        try:
            value = float(count) if count is not None else None
        except ValueError:
            value = None
        if name is not None and value is not None:
            totals[name] += value
    grand = sum(totals.values())
    got = {r[0]: r[1] for r in names.approx_top_names(spark, sf001).collect()}
    for name, total in totals.items():
        if total >= 0.01 * grand:
            assert name in got
        if total < 0.009 * grand:
            assert name not in got
    for name, est in got.items():
        assert abs(est - totals[name]) <= 0.001 * grand
