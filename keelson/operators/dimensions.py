"""Type 2 slowly changing dimension: detect changes, close versions, open new ones.

``DimensionSpec`` names the key, the tracked columns and the validity columns. Changes
are detected by fingerprint (SHA-256 of the tracked values joined by ``||``, NULLs
skipped) by default, or column by column with NULL equal to NULL. Keys match only when
equal and non-NULL; dates are never compared; source keys are not de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keelson.functions.fingerprint import row_fingerprint

_FP = "__fp"
_SFP = "__src_fp"


@dataclass(frozen=True)
class DimensionSpec:
    """Names of the key, tracked and validity columns, the open-end value, the two flag
    values, and how changes are detected (``fingerprint`` or ``columns``)."""

    key: str = "customer_id"
    tracked: tuple[str, ...] = ("name", "city", "email")
    effective: str = "update_date"
    start: str = "start_date"
    end: str = "end_date"
    flag: str = "is_current"
    open_end: str = "9999-12-31"
    open_flag: str = "Y"
    closed_flag: str = "N"
    compare: str = "fingerprint"  # or "columns": per-column, NULL equal to NULL
    extra: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked, self.start, self.end, self.flag]

    def fingerprint(self) -> Column:
        return row_fingerprint(*self.tracked)

    def is_open(self, df: DataFrame | None = None) -> Column:
        c = df[self.flag] if df is not None else F.col(self.flag)
        return c == F.lit(self.open_flag)


def with_fingerprint(df: DataFrame, spec: DimensionSpec, name: str = "hash_value") -> DataFrame:
    """Add the change-detection fingerprint of the tracked columns as ``name``."""
    return df.withColumn(name, spec.fingerprint())


def _differs(t: DataFrame, s: DataFrame, spec: DimensionSpec) -> Column:
    if spec.compare == "columns":
        same = None
        for c in spec.tracked:
            term = t[c].eqNullSafe(s[c])
            same = term if same is None else same & term
        return ~same
    return t[_FP] != s[_SFP]


def _open_target(target: DataFrame, spec: DimensionSpec) -> DataFrame:
    return target.where(spec.is_open()).withColumn(_FP, spec.fingerprint())


def _keyed_source(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    return source.withColumn(_SFP, spec.fingerprint())


def changed_pairs(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Pairs of (source row, open target row) with the same key whose values differ.

    Returns both sides: source columns as they are, target columns prefixed ``t_``.
    """
    t = _open_target(target, spec).alias("t")
    s = _keyed_source(source, spec).alias("s")
    cond = (s[spec.key] == t[spec.key]) & _differs(t, s, spec)
    return s.join(t, cond, "inner").select(
        *[s[c] for c in source.columns],
        *[t[c].alias(f"t_{c}") for c in spec.columns],
    )


def changed_rows(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """The source side of every changed pair."""
    pairs = changed_pairs(target, source, spec)
    return pairs.select(spec.key, *spec.tracked, spec.effective)


def expired_versions(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Close each changed open version: its own values and start, end = the update date."""
    pairs = changed_pairs(target, source, spec)
    return pairs.select(
        F.col(f"t_{spec.key}").alias(spec.key),
        *[F.col(f"t_{c}").alias(c) for c in spec.tracked],
        F.col(f"t_{spec.start}").alias(spec.start),
        F.col(spec.effective).alias(spec.end),
        F.lit(spec.closed_flag).alias(spec.flag),
    )


def new_versions(source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Open a current version for every source row."""
    return source.select(
        spec.key,
        *spec.tracked,
        F.col(spec.effective).alias(spec.start),
        F.lit(spec.open_end).alias(spec.end),
        F.lit(spec.open_flag).alias(spec.flag),
    )


def carried_rows(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Target rows the batch does not touch: every row not flagged open, and open rows
    whose key does not occur in the source. The open-row test stays with the anti join
    so that history is never dropped."""
    closed = target.where(~F.coalesce(spec.is_open(), F.lit(False)))
    keys = source.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    is_open = target.where(spec.is_open())
    # NULL keys never match: they bypass the join instead of filling one of its tasks.
    open_null = is_open.where(F.col(spec.key).isNull())
    open_untouched = is_open.where(F.col(spec.key).isNotNull()).join(keys, spec.key, "left_anti")
    return closed.unionByName(open_null).unionByName(open_untouched).select(*spec.columns)


def _history_and_open(target: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Rows that no batch can match (closed versions and rows without a key), and open versions."""
    matchable = F.coalesce(spec.is_open() & F.col(spec.key).isNotNull(), F.lit(False))
    return target.where(~matchable), target.where(matchable)


def merge_rows(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Every row of the next state with ``__kind`` = carried, expired or new.

    History and rows without a key pass straight through. Only open versions are joined to the batch. Each joined row
    yields at most one output row (itself when unmatched, its closed copy when the
    values differ, nothing when unchanged), chosen in a single projection. The batch fingerprint is never NULL,
    so it tells matched from unmatched rows.
    """
    return _merge_open(*_history_and_open(target, spec), source, spec)


def _merge_open(history: DataFrame, open_rows: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    t = open_rows.withColumn(_FP, spec.fingerprint()).alias("t")
    s = _keyed_source(source, spec).where(F.col(spec.key).isNotNull()).alias("s")
    joined = t.join(s, t[spec.key] == s[spec.key], "left")
    matched = s[_SFP].isNotNull()
    carried = F.struct(*[t[c].alias(c) for c in spec.columns], F.lit("carried").alias("__kind"))
    expired = F.struct(
        t[spec.key].alias(spec.key),
        *[t[c].alias(c) for c in spec.tracked],
        t[spec.start].alias(spec.start),
        s[spec.effective].alias(spec.end),
        F.lit(spec.closed_flag).alias(spec.flag),
        F.lit("expired").alias("__kind"),
    )
    kept = (
        joined.select(F.when(~matched, carried).when(_differs(t, s, spec), expired).alias("__r"))
        .where(F.col("__r").isNotNull())
        .select("__r.*")
    )
    passed = history.select(*spec.columns, F.lit("carried").alias("__kind"))
    fresh = new_versions(source, spec).withColumn("__kind", F.lit("new"))
    return passed.unionByName(kept).unionByName(fresh)


def merge_parts(
    target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()
) -> dict[str, DataFrame]:
    """Carried, expired and new rows of a merge, as separate frames."""
    rows = merge_rows(target, source, spec)
    return {k: rows.where(F.col("__kind") == k).drop("__kind") for k in ("carried", "expired", "new")}


def merge(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Next state of the dimension: carried + expired + new, as a multiset.

    A re-sent unchanged row replaces its open version (its start date moves to the
    update date); use :func:`merge_keep_unchanged` to keep the old version instead.
    """
    return merge_rows(target, source, spec).drop("__kind")


def observed_merge(
    target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()
) -> tuple[DataFrame, dict[str, Observation]]:
    """The merge with row counts observed per stage while it runs.

    Counts are filled in by the first action on the returned frame (such as its write),
    so stages are never run a second time just to be counted.
    """
    obs = {name: Observation(name) for name in ("history", "open", "rows")}
    history, open_rows = _history_and_open(target, spec)
    history = history.observe(obs["history"], F.count(F.lit(1)).alias("n"))
    open_rows = open_rows.observe(obs["open"], F.count(F.lit(1)).alias("n"))
    rows = _merge_open(history, open_rows, source, spec).observe(
        obs["rows"],
        *[F.count_if(F.col("__kind") == k).alias(k) for k in ("carried", "expired", "new")],
        F.count(F.lit(1)).alias("final"),
    )
    return rows.drop("__kind"), obs


def stage_counts(obs: dict[str, Observation]) -> dict[str, int]:
    """Row counts per stage from a finished :func:`observed_merge`."""
    rows = obs["rows"].get
    # Every row of the batch opens a version.
    counts = {"target": int(obs["history"].get["n"] + obs["open"].get["n"]), "source": int(rows["new"])}
    counts.update({k: int(rows[k]) for k in ("carried", "expired", "new", "final")})
    counts["changed"] = counts["expired"]
    return counts


def merge_partial_images(target: DataFrame, images: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Merge images that hold the key, ``spec.effective`` and only some tracked columns, where a NULL means unknown.

    An open version is closed and copied with the image's values if one of them is not NULL and differs
    from its own. A key without an open version gets one. ``images`` has one row per key. Merging the same images again
    changes nothing. Dates keep the type of ``target``.
    """
    known = [c for c in spec.tracked if c in images.columns]
    date = target.schema[spec.start].dataType
    sent = images.select(spec.key, F.struct(F.col(spec.effective).cast(date).alias("since"), *known).alias("__image"))
    # History and rows without a key match nothing and pass by the join.
    matchable = F.coalesce(spec.is_open() & F.col(spec.key).isNotNull(), F.lit(False))
    open_rows = target.where(matchable).join(sent, spec.key, "left")
    image = F.col("__image")
    differs = F.exists(F.array(*[image[c].isNotNull() & ~image[c].eqNullSafe(F.col(c)) for c in known]), lambda x: x)

    def version(values: dict[str, Column], since: Column, until: Column, flag: str) -> Column:
        columns = values | {spec.start: since.cast(date), spec.end: until.cast(date), spec.flag: F.lit(flag)}
        return F.struct(F.col(spec.key), *[columns[c].alias(c) for c in spec.columns[1:]])

    own = {c: F.col(c) for c in spec.tracked}
    updated = own | {c: F.coalesce(image[c], F.col(c)) for c in known}
    forever = F.lit(spec.open_end)
    closed = version(own, F.col(spec.start), image["since"], spec.closed_flag)
    opened = version(updated, image["since"], forever, spec.open_flag)
    same = F.struct(*[F.col(c) for c in spec.columns])
    kept = open_rows.select(F.inline(F.when(F.coalesce(differs, F.lit(False)), F.array(closed, opened)).otherwise(F.array(same))))
    first = {c: image[c] if c in known else F.lit(None).cast(target.schema[c].dataType) for c in spec.tracked}
    fresh = sent.join(target.where(matchable).select(spec.key).distinct(), spec.key, "left_anti").where(F.col(spec.key).isNotNull())
    fresh = fresh.select(F.inline(F.array(version(first, image["since"], forever, spec.open_flag))))
    return target.where(~matchable).select(*spec.columns).unionByName(kept).unionByName(fresh)


def merge_keep_unchanged(target: DataFrame, source: DataFrame, spec: DimensionSpec = DimensionSpec()) -> DataFrame:
    """Textbook type 2 merge: an open version stays when its key is absent from the batch
    or some batch row of its key has the same values; batch rows identical to an open
    version of their key open nothing. Expired copies are as in :func:`merge`."""
    t_all = _open_target(target, spec)
    s_all = _keyed_source(source, spec)
    # NULL keys never match: open rows with one always stay and batch rows with one
    # always open a version, without passing through (and crowding) the joins.
    t_open = t_all.where(F.col(spec.key).isNotNull())
    s = s_all.where(F.col(spec.key).isNotNull())
    keys = s.select(spec.key).distinct()
    same = s.select(spec.key, F.col(_SFP).alias(_FP)).distinct()
    stays = (
        t_open.join(keys, spec.key, "left_anti")
        .unionByName(t_open.join(same, [spec.key, _FP], "left_semi"))
        .unionByName(t_all.where(F.col(spec.key).isNull()))
    )
    closed = target.where(~F.coalesce(spec.is_open(), F.lit(False))).select(*spec.columns)
    open_fps = t_open.select(spec.key, F.col(_FP).alias(_SFP)).distinct()
    fresh = s.join(open_fps, [spec.key, _SFP], "left_anti").unionByName(s_all.where(F.col(spec.key).isNull()))
    return (
        closed.unionByName(stays.select(*spec.columns))
        .unionByName(expired_versions(target, source, spec))
        .unionByName(new_versions(fresh, spec))
    )
