"""Mix sources to target weights by repeating documents.

The words of every source are summed, a target is derived for each source, and every
document is emitted ``floor(rate)`` times plus once more with a probability equal to the
fraction of the rate. The draw is a hash of a seed and the document, so reruns agree.

Only DataFrame functions are used. The documents are never shuffled: what meets is one row
per source, and the documents find their source's rate in a broadcast once that table is
known to be small.

Defined cases: a null text has size 0; a null source is a source of its own, last in order; a
document without words is never taken; equal rows draw alike; an empty table gives an
empty result; other columns pass through whatever they are called.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import word_count
from keelson.operators.common import broadcast_if_small
from keelson.workspace import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_RATE = 2.0


def source_targets(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` (words), ``target`` (words wanted).

    Sources in code point order (null last) weigh ``weights``, repeating, and share
    ``budget`` times all words. A target stops at ``max_rate`` times its source's size;
    what is over goes to the others by weight. With sources in ascending order of
    cap / weight, the shared level is the highest of "what earlier caps leave, by the
    weights that remain", so one pass replaces the resharing rounds.
    The windows run over one row per source.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(F.col(text))).alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place)).withColumn(
        "cap", F.col("source_size") * max_rate
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn("level", (budget * F.sum("source_size").over(everything) - before) / remaining)
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def repetitions(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17, **targets
) -> DataFrame:
    """Every document with how often the mix takes it.

    Returns ``doc`` (the input row), ``size``, ``source_size``, ``target`` and ``copies``.
    ``targets`` goes to :func:`source_targets`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rates = source_targets(docs, text, source, **targets).checkpoint()
    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col(text)).alias("size"))
    joined = sized.join(broadcast_if_small(rates), F.col(f"doc.`{source}`").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = _draw(seed, F.col(f"doc.`{key}`"), F.col(f"doc.`{text}`")) < rate - F.floor(rate)
    copies = F.when(F.col("size") > 0, F.floor(rate) + extra.cast("long")).otherwise(F.lit(0))
    return joined.select("doc", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each input row as often as the mix takes it.

    ``options`` goes to :func:`repetitions`.
    """
    taken = repetitions(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
