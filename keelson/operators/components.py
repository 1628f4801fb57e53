"""Connected groups of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int | None = None) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node of its group) for every linked node.

    Each round hangs the larger neighbours of every node, and then the node itself, on the
    smallest node in reach, so long chains shrink quickly. Rounds go on until no link
    changes, and each is checkpointed. ``max_rounds`` is for callers that must bound the
    work: reaching it raises an error, since unfinished groups would be wrong.

    Links that hold a NULL or join a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to")))
        .distinct()
        .checkpoint()
    )
    seen = _state(pairs)
    rounds = 0
    while True:
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = both.where(F.col("to") > F.col("node")).join(lowest, "node")
        hung = larger.select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        lowest = hung.groupBy("node").agg(F.min("to").alias("low"))
        others = hung.join(lowest, "node").where(F.col("to") != F.col("low"))
        pairs = (
            others.select(F.col("to").alias("node"), F.col("low").alias("to"))
            .unionByName(lowest.select("node", F.col("low").alias("to")))
            .distinct()
            .checkpoint()
        )
        state = _state(pairs)
        if state == seen:
            break
        seen = state
        rounds += 1
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"groups still change after {max_rounds} rounds")
    roots = pairs.select(F.col("to").alias("node")).distinct()
    return pairs.select("node", F.col("to").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(pairs: DataFrame) -> tuple:
    """A fingerprint of a set of links: two equal sets give the same one."""
    link = F.xxhash64("node", "to")
    return tuple(pairs.agg(F.count("*"), F.sum(link.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(link))).first())
