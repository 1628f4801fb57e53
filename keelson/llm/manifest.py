"""A Merkle manifest: one digest that fixes a whole dataset, and short proofs for single rows.

Every row is a leaf, the SHA-256 of its fields. The leaves of a group, in a fixed order, are hashed three
at a time, level by level, until one digest is left; the groups' digests are joined into the root in the
same way. The manifest stores the result by content: each inner digest with the digests of its children.

A proof is found from the root downwards. The digits of a leaf's rank, written to base three, say which child to
follow; the children not taken are the proof. Reversed, they lead from the leaf back to the root.

Seven levels form a page of at most 2187 nodes, so a task hashes or follows one page at a time, the number of
passes grows with the logarithm of the rows to base 2187, and a group that holds most rows is spread over all tasks.

Defined cases: a null field differs from an empty one; null groups come first, as a group of their own; a group of one
row is its leaf, and so is the root of a single row; repeated rows are leaves of their own; an empty table has no root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.sequences import position_in_groups
from keelson.workspace import ensure_checkpoint_dir, list_folders

FAN_OUT = 3
PAGE_LEVELS = 7
_PAGE = FAN_OUT**PAGE_LEVELS

_STEPS = "array<struct<before: string, after: string>>"
_STEP_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_RECORDS = pa.schema(
    [
        ("tree", pa.string()),
        ("page", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.string()),
        ("children", pa.list_(pa.string())),
        ("is_top", pa.bool_()),
    ]
)


def row_digest(*fields: str | Column) -> Column:
    """The leaf of a row: SHA-256 over its fields, each as byte count, ``:`` and value, or ``-`` for a null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by the ``steps`` of a proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def _hash_page(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    tree, page = (k.as_py() for k in key)
    nodes = nodes.sort_by("position")
    digests, left = nodes["digest"].to_pylist(), nodes["size"][0].as_py()
    records: list[tuple[str, list[str]]] = []
    for _ in range(PAGE_LEVELS):
        if left == 1:
            break
        runs = [digests[at : at + FAN_OUT] for at in range(0, len(digests), FAN_OUT)]
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(digests, runs, strict=True)
        left = -(-left // FAN_OUT)
    n = len(records)
    found, children = zip(*records, strict=True)
    columns = [[tree] * n, [page] * n, [left] * n, found, children, [False] * (n - 1) + [True]]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORDS, strict=True)], schema=_RECORDS)


def _follow(key: tuple[pa.Scalar, ...], wanted: pa.Table, records: pa.Table) -> pa.Table:
    page = key[1].as_py()
    children: dict[str, list[str]] = {}
    top, above, subroot = None, [], None
    for record in records.to_pylist():
        if record["digest"] is None:
            above, subroot = record["steps"], record["subroot"]
            continue
        children[record["digest"]] = record["children"]
        if record["is_top"]:
            top = record["digest"]
    ranks = [position - page * _PAGE for position in wanted["position"].to_pylist()]
    size, height = wanted["size"][0].as_py() if len(ranks) else 1, 0
    while height < PAGE_LEVELS and FAN_OUT**height < size:
        height += 1
    nodes = {0: (top, above)}
    for level in reversed(range(height)):
        below = {}
        for node in {rank // FAN_OUT**level for rank in ranks}:
            parent, steps = nodes[node // FAN_OUT]
            run, digit = children[parent], node % FAN_OUT
            step = {"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])}
            below[node] = run[digit], [step, *steps]
        nodes = below
    found = wanted.append_column("steps", pa.array([nodes[rank][1] for rank in ranks], _STEP_TYPE))
    return found.append_column("subroot", pa.array([subroot] * len(ranks), pa.string()))


def _page(position: str = "position") -> Column:
    return F.floor(F.col(position) / _PAGE)


def _write_forest(spark: SparkSession, nodes: DataFrame, path: str) -> DataFrame:
    """Write the records above ``nodes`` (tree, position, size, digest), a folder for each level of
    pages; returns the top of every tree."""
    tops = nodes.where("size = 1").select("tree", "digest")
    level = 0
    while not (nodes := nodes.where("size > 1")).isEmpty():
        folder = f"{path}/pages-{level:02d}"
        pages = nodes.withColumn("page", _page()).groupBy("tree", "page")
        schema = "tree string, page long, size long, digest string, children array<string>, is_top boolean"
        pages.applyInArrow(_hash_page, schema).write.parquet(folder)
        nodes = spark.read.parquet(folder).where("is_top").select("tree", F.col("page").alias("position"), "size", "digest")
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        level += 1
    return tops


def _paths(spark: SparkSession, wanted: DataFrame, path: str, above: DataFrame) -> DataFrame:
    """Add to each wanted node (tree, position, size) its ``steps`` to the root and its ``subroot``; ``above`` has those of
    each tree's top."""
    levels = [name for name in list_folders(spark, path) if name.startswith("pages-")]
    asked = [wanted]
    for _ in levels[1:]:
        upper = asked[-1].select("tree", _page().alias("position"), F.ceil(F.col("size") / _PAGE).alias("size"))
        asked.append(upper.distinct())
    above = above.select("tree", F.lit(0).cast("long").alias("page"), "steps", "subroot")
    if not levels:
        return wanted.join(above.drop("page"), "tree")
    for name, nodes in zip(reversed(levels), reversed(asked), strict=True):
        records = spark.read.parquet(f"{path}/{name}").drop("size").unionByName(above, allowMissingColumns=True)
        nodes = nodes.withColumn("page", _page())
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", steps {_STEPS}, subroot string"
        found = nodes.groupBy("tree", "page").cogroup(records.groupBy("tree", "page")).applyInArrow(_follow, schema)
        above = found.select("tree", F.col("position").alias("page"), "steps", "subroot")
    return found.drop("page")


def write_manifest(spark: SparkSession, leaves: DataFrame, path: str, group: str = "source", order: tuple[str, ...] = ("doc_id",)) -> None:
    """Write the manifest of ``leaves`` to the new folder ``path``.

    ``leaves`` has a column ``leaf`` (see :func:`row_digest`); its rows are grouped by ``group`` and ordered by ``order``, nulls
    first, then by leaf. All its columns are kept beside the place of each leaf, in ``path/leaves``.
    """
    ensure_checkpoint_dir(spark)
    given = leaves.select(F.struct("*").alias("row")).checkpoint()  # sorting reads the rows more than once
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"row.{group}")), F.lit(""))
    by = [F.col(f"row.{c}").asc_nulls_first() for c in (*order, "leaf")]
    placed = position_in_groups(given.withColumn("tree", tree), ["tree"], by, "position", size_col="size")
    placed.withColumn("position", F.col("position") - 1).write.parquet(f"{path}/leaves")
    nodes = spark.read.parquet(f"{path}/leaves").select("tree", "position", "size", F.col("row.leaf").alias("digest"))
    tops = _write_forest(spark, nodes, f"{path}/groups")
    roots = position_in_groups(tops, [], [F.col("tree")], "position", size_col="size")
    roots.withColumn("position", F.col("position") - 1).write.parquet(f"{path}/tops")
    tops = spark.read.parquet(f"{path}/tops").withColumn("tree", F.lit("root"))
    _write_forest(spark, tops, f"{path}/root").write.parquet(f"{path}/root-digest")


def prove(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """Proofs for leaves of the manifest at ``path``, by default for all.

    ``wanted`` holds rows of ``path/leaves``. Adds ``steps`` from the leaf to the root, each with the digests ``before`` and ``after``
    the node that goes with them; ``subroot``, the digest of its group; and ``root``.
    """
    wanted = spark.read.parquet(f"{path}/leaves") if wanted is None else wanted
    tops = spark.read.parquet(f"{path}/tops")
    named = tops.select(F.lit("root").alias("tree"), "position", "size", F.struct("tree", "digest").alias("top"))
    root = spark.read.parquet(f"{path}/root-digest")
    start = root.select("tree", F.array().cast(_STEPS).alias("steps"), F.lit(None).cast("string").alias("subroot"))
    above = _paths(spark, named, f"{path}/root", start).select("top.tree", "steps", F.col("top.digest").alias("subroot"))
    digest = root.first()
    return _paths(spark, wanted, f"{path}/groups", above).withColumn("root", F.lit(digest and digest["digest"]).cast("string"))
