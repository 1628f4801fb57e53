"""Ordered per-entity computations that stay balanced when one entity is huge.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one task, so a
single hot key (an unreadable plate, a marketplace account) can hold a third of the
data in one sort. These operators split each entity's sequence into buckets of its
leading order column, compute within ``(entity, bucket)`` partitions, and pass what
crosses a bucket border (the last value, a running total) through a small per-bucket
summary. The summary has one row per entity and bucket and is merged back as a
pseudo-row that sorts first in its bucket, so the large side is shuffled only once.
Where the input is costly to read, ``read_once`` takes the first and last rows of the
buckets instead of a summary.

The bucket expression must not decrease along the order (NULLs first), e.g. a
truncated time or a prefix of ISO date text.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.workspace import ensure_checkpoint_dir

_BUCKET = "__seq_bucket"
_CARRY = "__seq_carry"
_FIRST = "__seq_first"
_LAST = "__seq_last"
# Only the busiest entities are split, so the list of them stays small. Any other has less than one in so many of all rows.
_BUSIEST = 10_000
# Rows without a time are dealt over so many buckets before every real one.
_UNTIMED_BUCKETS = 64


def _time_bucket(df: DataFrame, time_col: str, unit: str) -> Column:
    """Whole ``unit`` steps since 1970 in the column's own type: monotone in time and
    independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast(df.schema[time_col].dataType)
    return F.timestamp_diff(unit.upper(), epoch, F.col(time_col))


def _sort_keys(order: list[str]) -> list[Column]:
    return [F.col(_CARRY).desc(), *[F.col(c).asc_nulls_first() for c in order]]


def previous_value(
    df: DataFrame,
    entity: list[str],
    order: list[str],
    value_col: str,
    out_col: str,
    bucket: Column,
    read_once: bool = False,
) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row just before in the entity's order.

    Rows are ordered by ``order`` ascending with NULLs first; NULL entity values form
    one entity; the first row of an entity gets NULL.

    The summary of the buckets takes a second reading of ``df``. With ``read_once`` there is none, but the rows come out in
    another order, which shows in results that depend on it, such as approximate quantiles.
    """
    if read_once:
        return _previous_across_ends(df, entity, order, value_col, out_col, bucket)
    base = df.withColumn(_BUCKET, bucket).withColumn(_CARRY, F.lit(False))
    if value_col == order[0]:
        # The last value is then simply the largest one: a hash aggregate suffices.
        last = F.max(value_col)
    else:
        last = F.max(F.struct(*[F.col(c) for c in order], F.col(value_col).alias("__v")))["__v"]
    last_per_bucket = base.groupBy(*entity, _BUCKET).agg(last.alias("__last"))
    by_bucket = Window.partitionBy(*entity).orderBy(F.col(_BUCKET).asc_nulls_first())
    carry = last_per_bucket.select(
        *entity,
        _BUCKET,
        F.lag("__last").over(by_bucket).alias(value_col),
        F.lit(True).alias(_CARRY),
    )
    merged = base.unionByName(carry, allowMissingColumns=True)
    ordered = Window.partitionBy(*entity, _BUCKET).orderBy(*_sort_keys(order))
    return (
        merged.withColumn(out_col, F.lag(value_col).over(ordered))
        .where(~F.col(_CARRY))
        .drop(_BUCKET, _CARRY)
    )


def _previous_across_ends(
    df: DataFrame, entity: list[str], order: list[str], value_col: str, out_col: str, bucket: Column
) -> DataFrame:
    """``previous_value`` from one reading of ``df``.

    A row that has another before it in its bucket needs nothing else. The first row of a bucket follows the last row of an
    earlier one, so only these two are brought together by entity. Both parts of the result
    need the same columns of the bucketed rows, so Spark reads and shuffles those once and uses them twice.
    """
    # The value breaks ties, so the last row of a bucket has the same value in every run.
    keys = [F.col(c).asc_nulls_first() for c in dict.fromkeys([*order, value_col])]
    in_bucket = Window.partitionBy(*entity, _BUCKET).orderBy(*keys)
    rows = df.withColumn(_BUCKET, bucket).withColumns(
        {
            out_col: F.lag(value_col).over(in_bucket),
            # Rows that tie for the first place all have rank 1, so each row lands in exactly one part.
            _FIRST: F.rank().over(in_bucket) == 1,
            _LAST: F.lead(F.lit(True)).over(in_bucket).isNull(),
        }
    )
    by_entity = Window.partitionBy(*entity).orderBy(F.col(_BUCKET).asc_nulls_first(), *keys)
    ends = rows.where(F.col(_FIRST) | F.col(_LAST)).withColumn(out_col, F.lag(value_col).over(by_entity))
    return rows.where(~F.col(_FIRST)).unionByName(ends.where(_FIRST)).drop(_BUCKET, _FIRST, _LAST)


def previous_in_sequence(
    df: DataFrame,
    entity: list[str],
    time_col: str,
    tie_col: str | list[str],
    out_col: str,
    bucket_unit: str = "hour",
    read_once: bool = False,
) -> DataFrame:
    """Add ``out_col`` = ``time_col`` of the previous row per entity, ordered by time
    (NULL first) then ``tie_col``; buckets are ``bucket_unit`` slices of time.

    Rows without a time follow only on each other, so their order changes nothing and they are spread by a hash.
    """
    ties = [tie_col] if isinstance(tie_col, str) else tie_col
    untimed = F.lit(-(1 << 60)) + F.pmod(F.xxhash64(*ties), F.lit(_UNTIMED_BUCKETS))
    bucket = F.coalesce(_time_bucket(df, time_col, bucket_unit), untimed)
    return previous_value(df, entity, [time_col, *ties], time_col, out_col, bucket, read_once)


def smallest_shortly_before(
    df: DataFrame,
    entity: list[str],
    time_col: str,
    tie_col: str,
    value_col: str,
    span: _dt.timedelta,
    out_col: str,
    slices: int = 4,
    busy_rows: int = 10_000,
) -> DataFrame:
    """Add ``out_col`` = smallest ``value_col`` among the rows of the same entity that come before in (time, tie)
    order, by at most ``span``; NULL if there are none. Rows without a time are left out.

    The rows of most entities fit in one group and are shuffled once. Only an entity with more than ``busy_rows`` rows is
    split: its time is cut into slices of ``span / slices``. A row's span covers its own slice so far, whole slices before it, and
    the end of one more. Whole slices are summed up in one row each; only the last one is read again, so
    a task holds two slices of one entity however busy it is. ``span`` must divide into ``slices`` of whole microseconds.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(df.schema[time_col].dataType)
    width, rest = divmod(span, _dt.timedelta(microseconds=slices))
    if rest:
        raise ValueError(f"{span} does not divide into {slices} slices of whole microseconds")
    dated = df.where(F.col(time_col).isNotNull())
    counts = dated.groupBy(*[F.col(c).alias(f"__busy_{c}") for c in entity]).agg(F.count(F.lit(1)).alias("__n"))
    most = [F.desc("__n"), *[F.asc(f"__busy_{c}") for c in entity]]
    busy = F.broadcast(counts.where(F.col("__n") > busy_rows).orderBy(*most).limit(_BUSIEST))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__busy_{c}")) for c in entity])
    timed = dated.join(busy, same, "left").select(
        *entity,
        F.struct(*df.columns).alias("__row"),
        F.timestamp_diff("MICROSECOND", epoch, F.col(time_col)).alias("__at"),
        F.col("__n").isNotNull().alias("__is_busy"),
    )
    slice_no = F.when(F.col("__is_busy"), F.floor(F.col("__at") / width)).otherwise(F.lit(0))
    timed = timed.withColumns({_BUCKET: slice_no, "__value": F.col(f"__row.{value_col}")})
    ahead = F.when(F.col("__is_busy"), F.array(F.lit(0), F.lit(slices))).otherwise(F.array(F.lit(0)))
    copies = timed.withColumn("__ahead", F.explode(ahead)).select(
        *entity,
        (F.col(_BUCKET) + F.col("__ahead")).alias(_BUCKET),
        "__at",
        "__value",
        F.when(F.col("__ahead") == 0, F.col("__row")).alias("__row"),
    )
    whole = (
        timed.where("__is_busy")
        .groupBy(*entity, _BUCKET)
        .agg(F.min("__value").alias("__value"))
        .withColumn("__at", (F.col(_BUCKET) + 1) * width - 1)
        .withColumn("__ahead", F.explode(F.sequence(F.lit(1), F.lit(slices - 1))))
        .select(*entity, (F.col(_BUCKET) + F.col("__ahead")).alias(_BUCKET), "__at", "__value")
    )
    merged = copies.unionByName(whole, allowMissingColumns=True)
    part = [*entity, _BUCKET]
    earlier = Window.partitionBy(*part).orderBy("__at").rangeBetween(-(span // _dt.timedelta(microseconds=1)), -1)
    same_time = Window.partitionBy(*part, "__at").orderBy(F.col(f"__row.{tie_col}").asc_nulls_first())
    before_tie = same_time.rowsBetween(Window.unboundedPreceding, -1)
    found = merged.withColumn("__earlier", F.min("__value").over(earlier)).withColumn("__tied", F.min("__value").over(before_tie))
    return found.where(F.col("__row").isNotNull()).select("__row.*", F.least("__earlier", "__tied").alias(out_col))


def running_total(
    df: DataFrame,
    entity: list[str],
    time_col: str,
    tie_col: str,
    value_col: str,
    out_col: str,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Add ``out_col`` = running sum of ``value_col`` per entity in (time, tie) order,
    including the current row. Rows with a NULL time come first."""
    base = df.withColumn(_BUCKET, _time_bucket(df, time_col, bucket_unit)).withColumn(_CARRY, F.lit(False))
    per_bucket = base.groupBy(*entity, _BUCKET).agg(F.sum(value_col).alias(value_col))
    before = (
        Window.partitionBy(*entity)
        .orderBy(F.col(_BUCKET).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(
        *entity,
        _BUCKET,
        F.coalesce(F.sum(value_col).over(before), F.lit(0)).cast("bigint").alias(value_col),
        F.lit(True).alias(_CARRY),
    )
    merged = base.unionByName(carry, allowMissingColumns=True)
    ordered = (
        Window.partitionBy(*entity, _BUCKET)
        .orderBy(*_sort_keys([time_col, tie_col]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        merged.withColumn(out_col, F.sum(value_col).over(ordered))
        .where(~F.col(_CARRY))
        .drop(_BUCKET, _CARRY)
    )


_ID_BITS = 33


def position_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out_col: str = "rnk",
    partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group in ``order``
    (the order must be total within a group, e.g. end with a unique column) and, if
    named, ``size_col`` = rows of the group. Without ``group_cols`` all rows are one group.

    A window partitioned by group sorts a whole group in one task. Here the rows are
    sorted globally instead: range partitioning spreads a large group over many tasks.
    Each row's place within its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits, row index in the lower bits, taken straight
    after the sort), and a summary with one row per (partition, group) adds the rows
    of the same group held by earlier partitions.

    Range partitioning samples its boundaries anew each time it runs, so the sorted rows
    and their ids are checkpointed once and both the places and the summary come from that copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = [F.col(g).asc_nulls_first() for g in group_cols]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        df.repartitionByRange(n, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint()
    )
    keyed = ids.withColumn("__pid", F.shiftright("__id", _ID_BITS)).withColumn(
        "__idx", F.col("__id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    )
    spans = keyed.groupBy("__pid", *group_cols).agg(F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first"))
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("__pid").alias("__spid"),
        *[F.col(g).alias(f"__s_{g}") for g in group_cols],
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        *([F.sum("__n").over(Window.partitionBy(*group_cols)).alias(size_col)] if size_col else []),
    )
    cond = F.col("__pid") == F.col("__spid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__s_{g}"))
    joined = keyed.join(spans, cond)
    position = F.col("__before") + F.col("__idx") - F.col("__first") + 1
    return joined.withColumn(out_col, position).drop(
        "__id", "__pid", "__idx", "__spid", "__first", "__before", *[f"__s_{g}" for g in group_cols]
    )
