"""Price events by class with a discount for quick repeats; typing and de-duplication of toll crossings.

``price_events`` works on any event log: ``EventColumns`` names its columns, and the defaults are those of toll
crossings. A crossing is charged by its vehicle class: free classes pay nothing, a crossing within
``repeat_window`` of the same vehicle's previous crossing pays the reduced toll, any
other pays the full toll. Classes match the tariff exactly; an unknown or NULL class is
charged NULL but still counts as a previous crossing. Discounts chain, and midnight
does not reset them: the gap always runs from the previous crossing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.times import parse_local_time
from keelson.operators.common import broadcast_if_small
from keelson.operators.sequences import previous_in_sequence, smallest_shortly_before

# Classes that always cross for free.
FREE_CLASSES = ("motorcycle",)
REPEAT_WINDOW = _dt.timedelta(hours=4)


@dataclass(frozen=True)
class EventColumns:
    """Columns of an event log: who, when, which class, and what orders events of one time; then the columns that
    pricing adds: the time of the previous event, the date, and the charge."""

    entity: str = "vehicle_no"
    time: str = "crossing_time"
    kind: str = "vehicle_type"
    ties: tuple[str, ...] = ("txn_id",)
    previous: str = "prev_crossing_time"
    date: str = "crossing_date"
    amount: str = "toll_amount"


CROSSINGS = EventColumns()


def _interval(delta: _dt.timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(delta.total_seconds()).cast("decimal(18,6)"))


def type_crossings(raw: DataFrame, time_col: str = "crossing_time") -> DataFrame:
    """Parse ``time_col`` text into TIMESTAMP_NTZ and flag text that does not parse.

    ``bad_time`` is true when the text is present but unreadable; copies are kept.
    """
    parsed = parse_local_time(F.col(time_col))
    return raw.withColumns(
        {time_col: parsed, "bad_time": F.col(time_col).isNotNull() & parsed.isNull()}
    )


def dedupe_crossings(typed: DataFrame, key: str = "txn_id", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy that arrived first, plus ``n_copies``.

    A single aggregation by key: the earliest copy is the minimum of a struct that starts
    with the arrival time, which is exact and deterministic.
    """
    rest = [c for c in typed.columns if c not in (key, arrival, "bad_time")]
    first = F.min(F.struct(F.col(arrival), *[F.col(c) for c in rest])).alias("__first")
    return typed.groupBy(key).agg(first, F.count(F.lit(1)).alias("n_copies")).select(
        key, *[F.col(f"__first.{c}").alias(c) for c in rest], F.col(f"__first.{arrival}").alias(arrival), "n_copies"
    )


def with_previous_crossing(
    crossings: DataFrame,
    vehicle: str = "vehicle_no",
    time_col: str = "crossing_time",
    tie_col: str = "txn_id",
    out_col: str = "prev_crossing_time",
    bucket_unit: str = "hour",
    read_once: bool = False,
) -> DataFrame:
    """Add the previous crossing time of the same vehicle (NULL plates form one vehicle)."""
    return previous_in_sequence(crossings, [vehicle], time_col, tie_col, out_col, bucket_unit, read_once)


def with_charges(
    events: DataFrame, tariff: DataFrame, charges: dict[str, Column], kind: str = "vehicle_type", free: tuple[str, ...] = ()
) -> DataFrame:
    """Add a charge for each entry of ``charges``: the repeat price of the event's class where its condition holds, else the full one.

    ``tariff`` holds class, full price and repeat price, in this order, beside any other columns. It is broadcast
    after its size is checked, so charging never shuffles the events. A class in ``free`` costs nothing; one that the tariff
    lacks is charged NULL. The prices stay in ``__full_price`` and ``__repeat_price``.
    """
    names = [F.col(f"`{c}`") for c in tariff.columns[:3]]
    prices = tariff.select(*[c.alias(n) for c, n in zip(names, ("__kind", "__full_price", "__repeat_price"), strict=True)])
    priced = events.join(broadcast_if_small(prices), F.col(kind) == F.col("__kind"), "left")
    unpriced = F.col("__kind").isNull()

    def amount(is_repeat: Column) -> Column:
        price = F.when(is_repeat, F.col("__repeat_price")).otherwise(F.col("__full_price"))
        charged = F.when(~unpriced, price)
        return F.when(F.col(kind).isin(*free), F.lit(0)).otherwise(charged) if free else charged

    return priced.withColumns({name: amount(is_repeat).cast("int") for name, is_repeat in charges.items()}).drop("__kind")


def charge_crossings(
    with_prev: DataFrame,
    tariff: DataFrame,
    repeat_window: _dt.timedelta = REPEAT_WINDOW,
    free_classes: tuple[str, ...] = FREE_CLASSES,
    keep_tariff: bool = False,
    columns: EventColumns = CROSSINGS,
) -> DataFrame:
    """Add the event's date, ``is_repeat`` and the charge to events that know their previous one."""
    is_repeat = F.coalesce(
        F.col(columns.previous).isNotNull()
        & (F.col(columns.time) <= F.col(columns.previous) + _interval(repeat_window)),
        F.lit(False),
    )
    dated = with_prev.withColumns({"is_repeat": is_repeat, columns.date: F.to_date(columns.time)})
    out = with_charges(dated, tariff, {columns.amount: F.col("is_repeat")}, columns.kind, free_classes)
    if keep_tariff:
        return out.withColumnsRenamed({"__full_price": "full_toll", "__repeat_price": "repeat_toll"})
    return out.drop("__full_price", "__repeat_price")


def price_events(
    events: DataFrame,
    tariff: DataFrame,
    columns: EventColumns = CROSSINGS,
    repeat_window: _dt.timedelta = REPEAT_WINDOW,
    free_classes: tuple[str, ...] = (),
    keep_tariff: bool = False,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Charge every event of a log, with the repeat price for one that follows within ``repeat_window`` on
    the previous event of the same entity. Events of one time are ordered by ``columns.ties``; NULL entities are one entity."""
    prev = previous_in_sequence(events, [columns.entity], columns.time, list(columns.ties), columns.previous, bucket_unit)
    return charge_crossings(prev, tariff, repeat_window, free_classes, keep_tariff, columns)


def daily_close_restatement(crossings: DataFrame, tariff: DataFrame, close_after: _dt.timedelta) -> DataFrame:
    """Each day's revenue as known when the day was closed, beside the final figure.

    A day closes ``close_after`` its end. What arrives later is unknown at the close, also as a previous crossing that
    makes another one a repeat. A crossing is a repeat if any crossing of its vehicle came within the repeat window before it;
    it was one at the close if the earliest arrival among those lies before the close. So one pass
    over the crossings gives both figures.
    """
    # With a column that only one of its steps needs, Spark would remove copies of crossings once for each step.
    needed = crossings.select("txn_id", "vehicle_no", "vehicle_type", "crossing_time", "received_at")
    known = smallest_shortly_before(needed, ["vehicle_no"], "crossing_time", "txn_id", "received_at", REPEAT_WINDOW, "__known")
    closes = F.to_date("crossing_time").cast("timestamp_ntz") + _interval(_dt.timedelta(days=1) + close_after)
    timed = known.withColumns({"crossing_date": F.to_date("crossing_time"), "__on_time": F.col("received_at") < closes})
    repeats = {"__final": F.col("__known").isNotNull(), "__closed": F.coalesce(F.col("__known") < closes, F.lit(False))}
    charged = with_charges(timed, tariff, repeats, free=FREE_CLASSES)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")

    return (
        charged.groupBy("crossing_date")
        .agg(
            total(F.when(F.col("__on_time"), F.col("__closed"))).alias("closed_total"),
            total(F.col("__final")).alias("final_total"),
            F.count_if(~F.col("__on_time")).alias("n_late"),
            F.count_if(F.col("__on_time") & ~F.col("__closed").eqNullSafe(F.col("__final"))).alias("n_repriced"),
        )
        .select("crossing_date", "closed_total", "final_total", (F.col("final_total") - F.col("closed_total")).alias("adjustment"), "n_late", "n_repriced")
    )


def daily_totals(charged: DataFrame, date_col: str = "crossing_date", amount: str = "toll_amount") -> DataFrame:
    """Total charge per day; a day whose charges are all NULL totals NULL."""
    return charged.groupBy(date_col).agg(F.sum(amount).cast("bigint").alias("total_toll"))


def priced_crossings(
    raw: DataFrame,
    tariff: DataFrame,
    repeat_window: _dt.timedelta = REPEAT_WINDOW,
    keep_tariff: bool = False,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Raw crossings to one charged row per transaction."""
    crossings = dedupe_crossings(type_crossings(raw))
    return price_events(crossings, tariff, CROSSINGS, repeat_window, FREE_CLASSES, keep_tariff, bucket_unit)
