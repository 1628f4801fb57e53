"""Find documents whose sets of word n-grams are nearly equal, exactly and at any size.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold
``t``. The join works on distinct sets, so exact copies cost one set however many there are.

1. *Marks.* Every set has two marks, each made from two n-grams that its hashes pick. Near copies mostly
   agree in one of them, and sets that do are candidates without further test.
2. *Shared n-grams.* Any other set can link only if at least ``t`` of it also occurs in other sets.
   Each task sends every n-gram it holds once to the task that owns the n-gram's bucket; if
   several sets of the task have it, nobody needs to be told which. So a very common n-gram
   costs one entry per task, not one per document. A task reports a set only if others share most of
   what it holds of it, since elsewhere the set can but fall behind. Most sets end here.
3. *Clusters.* With n-grams in one global order, rarest first, linked sets share one of
   their first ``n - ceil(t * n) + 1``. Connecting sets with such a common n-gram gives clusters
   that no link leaves.
4. *Prefix tree.* The sets of a cluster, most common n-grams first, form a trie. One walk
   serves all sets of the cluster as probes: their overlaps with a path are counted once for all
   sets below it, and a probe leaves a subtree when the n-grams that remain cannot
   bring the overlap up to what the threshold asks. A cluster with too many n-grams for one
   task is split into blocks, and each pair of blocks is a task.

Only as many links are kept as are needed to connect each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import partitions, release_memory, slices
from keelson.llm.words import Words, hash_ngrams, hash_words, mix
from keelson.operators.common import broadcast_if_small
from keelson.operators.components import connected_components
from keelson.workspace import ensure_checkpoint_dir

WORDS = 5
THRESHOLD = Fraction(4, 5)
# n-grams of one cluster that a task compares at once.
BLOCK_NGRAMS = 1_000_000
# A task reports a set if others share more than this part of the threshold of what it holds of the set.
_REPORTED = Fraction(3, 4)

_BATCH_BYTES = 4 << 20
_SEVERAL = np.uint32(0xFFFFFFFF)
_PROBE_CELLS = 64 << 20
# Counts that a task gathers before it adds them up by set and passes them on.
_HELD_COUNTS = 2 << 20

Counts = tuple[np.ndarray, np.ndarray]


def _distinct_sets(texts: pa.Array, n: int) -> tuple[Words, np.ndarray]:
    """The sorted distinct n-grams of every text, and a signature of each set."""
    ngrams = hash_ngrams(hash_words(texts), n)
    owners = np.repeat(np.arange(len(texts)), np.diff(ngrams.bounds))
    order = np.argsort(ngrams.hashes)
    order = order[np.argsort(owners[order], kind="stable")]
    values, owners = ngrams.hashes[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return Words(values, bounds), mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _marks(sets: Words) -> np.ndarray:
    """Two marks of 32 bits for every set, side by side in one number.

    Each comes from the smallest and the largest of one kind of hash, so sets with a similarity of s
    agree in a given mark with a chance of about s * s, and sets that share little hardly ever do.
    """
    filled = np.diff(sets.bounds) > 0
    marks = np.zeros((len(filled), 2), np.uint32)
    starts = sets.bounds[:-1][filled]
    if len(starts):
        for place, values in enumerate((sets.hashes, mix(sets.hashes))):
            ends = mix(np.minimum.reduceat(values, starts)) ^ np.maximum.reduceat(values, starts)
            marks[filled, place] = mix(ends) >> np.uint64(32)
    return marks.view(np.int64)[:, 0]


def _alike(marks: np.ndarray) -> np.ndarray:
    """Which of these sets have a mark that another one has too."""
    alike = np.zeros(len(marks), bool)
    for half in np.ascontiguousarray(marks).view(np.uint32).reshape(-1, 2).T:
        _, place, count = np.unique(half, return_inverse=True, return_counts=True)
        alike |= count[place] > 1
    return alike


def ngram_sets(docs: DataFrame, key: str, text: str, n: int = WORDS) -> DataFrame:
    """``key``, ``size``, ``signature`` and ``marks`` of the n-gram set of every document.

    Documents with equal sets have equal signatures and marks. An empty set has a null signature.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, size long, signature long, marks long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            sets, signatures = _distinct_sets(batch["text"], n)
            sizes = np.diff(sets.bounds)
            signature = pa.array(signatures, mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes), signature, pa.array(_marks(sets))],
                names=["key", "size", "signature", "marks"],
            )

    return rows.mapInArrow(describe, schema)


def _shared_excess(docs: DataFrame, text: str, n: int, least: Fraction) -> DataFrame:
    """``marks`` and ``excess``: by how much the n-grams that other sets have too exceed the share ``least`` of a set.

    The excess of s shared n-grams among m is ``s - least * m``, times the denominator of ``least``. Each task
    works it out for the n-grams it owns and returns it only if positive, so the sum over a set's rows may be too
    high, never too low.

    Sets are told apart by their marks. Those that agree in one are candidates anyway, so a task that
    sees two of them returns nothing for either; otherwise each near copy would cost a row in every task.
    Exact copies in different tasks add up, and only half of each hash is sent; both only raise the sum.
    """
    count = partitions(docs.sparkSession)
    buckets = 4 * count

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            sets, signatures = _distinct_sets(batch["text"], n)
            marks = _marks(sets)
            _, first = np.unique(signatures, return_index=True)
            filled = first[np.diff(sets.bounds)[first] > 0]
            alike = np.zeros(len(batch), bool)
            alike[filled] = _alike(marks[filled])
            owners = np.repeat(np.arange(len(batch), dtype=np.uint32), np.diff(sets.bounds))
            once = np.isin(np.arange(len(batch)), first)[owners]
            values, owners = sets.hashes[once], owners[once]
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            new = np.ones(len(values), bool)
            new[1:] = values[1:] != values[:-1]
            starts = np.flatnonzero(new)
            several = np.diff(np.append(starts, len(values))) > 1
            here = np.bincount(owners[np.repeat(several, np.diff(np.append(starts, len(values))))], minlength=len(batch))
            here[alike] = 0
            values, owners = values[starts], owners[starts]
            owners = np.where(several | alike[owners], _SEVERAL, owners)
            # Buckets are ranges of hashes, so sorted values cut into one run for each.
            edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
            out = []
            for bucket in range(buckets):
                part = slice(cuts[bucket], cuts[bucket + 1])
                who, place = np.unique(owners[part], return_inverse=True)
                named = who[who != _SEVERAL]
                if len(place):
                    width = np.uint16 if len(who) < 1 << 16 else np.uint32
                    out.append((bucket, values[part].astype(np.uint32).tobytes(), marks[named].tobytes(), place.astype(width).tobytes()))
            told = np.flatnonzero(here)
            out.append((-1, here[told].astype(np.uint32).tobytes(), marks[told].tobytes(), b""))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                names=["bucket", "ngrams", "sets", "places"],
            )

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(by_bucket(batches))

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        current = None
        for batch in batches:
            for bucket, *parts in zip(batch["bucket"].to_pylist(), batch["ngrams"], batch["sets"], batch["places"], strict=True):
                ngrams, sets, places = (part.as_buffer() for part in parts)  # views, so a batch is not held twice
                values, sets = np.frombuffer(ngrams, np.uint32), np.frombuffer(sets, np.int64)
                if bucket < 0:
                    yield sets, values.astype(np.int64) * (least.denominator - least.numerator)
                    continue
                if bucket != current and held:
                    yield _excess_in(held, least)
                    held = []
                current = bucket
                places = np.frombuffer(places, np.uint16 if places.size == 2 * len(values) else np.uint32)
                several = places >= len(sets)
                held.append((values, np.append(sets, 0)[places], several))
        if held:
            yield _excess_in(held, least)
        held = []
        release_memory()

    sent = docs.select(F.col(text).alias("text")).mapInArrow(
        send, "bucket int, ngrams binary, sets binary, places binary"
    )
    # What tasks have counted themselves needs no meeting place.
    spread = F.when(F.col("bucket") < 0, F.crc32("sets")).otherwise(F.col("bucket"))
    return (
        sent.repartitionById(count, F.pmod(spread, F.lit(count)).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(count_shared, "marks long, excess long")
    )


def _summed(counts: Iterator[Counts]) -> Iterator[pa.RecordBatch]:
    """Add up a task's excess for each set over its buckets, and return what matters."""
    held: list[Counts] = []
    size = 0
    for sets, excess in counts:
        held.append((sets, excess))
        size += len(sets)
        if size >= _HELD_COUNTS:
            yield _added(held)
            held, size = [], 0
    if held:
        yield _added(held)


def _added(held: list[Counts]) -> pa.RecordBatch:
    sets, place = np.unique(np.concatenate([sets for sets, _ in held]), return_inverse=True)
    excess = np.zeros(len(sets), np.int64)
    np.add.at(excess, place, np.concatenate([excess for _, excess in held]))
    sets, excess = sets[excess > 0], excess[excess > 0]
    alone = ~_alike(sets)
    return pa.RecordBatch.from_arrays([pa.array(sets[alone]), pa.array(excess[alone])], names=["marks", "excess"])


def _excess_in(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], least: Fraction) -> Counts:
    """For each set of a bucket, the excess of the n-grams that another set has as well."""
    values, sets, several = (np.concatenate(c) for c in zip(*held, strict=True))
    order = np.argsort(values, kind="stable")
    values, sets, several = values[order], sets[order], several[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    shared = (np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts)) | np.logical_or.reduceat(several, starts)
    shared = np.repeat(shared, np.diff(np.append(starts, len(values))))[~several]
    sets, place, held_here = np.unique(sets[~several], return_inverse=True, return_counts=True)
    shared_here = np.bincount(place[shared], minlength=len(sets))
    return sets, least.denominator * shared_here - least.numerator * held_here


def _alike_sets(sets: DataFrame) -> DataFrame:
    """``signature`` of every set that has a mark in common with another set."""
    first, second = F.shiftrightunsigned("marks", 32), F.col("marks").bitwiseAND(F.lit(0xFFFFFFFF))
    marks = sets.select("signature", F.explode(F.array(first, -1 - second)).alias("mark"))
    common = marks.groupBy("mark").agg(F.min("signature").alias("low"), F.max("signature").alias("high"))
    return marks.join(common.where("low != high"), "mark", "left_semi").select("signature").distinct()


def _candidate_sets(docs: DataFrame, described: DataFrame, key: str, text: str, n: int, threshold: Fraction) -> DataFrame:
    """``signature``, ``size`` and ``ngrams`` of every set that is like another or that enough other sets share."""
    distinct = described.where("signature is not null").groupBy("signature").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("marks").alias("marks")
    )
    alike = _alike_sets(distinct).withColumn("alike", F.lit(True))
    least = threshold * _REPORTED
    needed = (threshold - least) * least.denominator
    enough = F.col("excess") * needed.denominator >= F.col("size") * needed.numerator
    shared = _shared_excess(docs, text, n, least).groupBy("marks").agg(F.sum("excess").alias("excess"))
    tested = distinct.join(shared, "marks", "left").join(alike, "signature", "left")
    wanted = tested.where(F.col("key").isNotNull() & (F.col("alike") | enough)).select("key", "signature").checkpoint()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(wanted), "key")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            sets, signatures = _distinct_sets(batch["text"], n)
            # Rows that repeat a key may hold another text.
            right = np.flatnonzero(signatures == batch["signature"].to_numpy())
            ngrams = [sets.hashes[sets.bounds[i] : sets.bounds[i + 1]].tobytes() for i in right]
            sizes = np.diff(sets.bounds)[right]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signatures[right]), pa.array(sizes), pa.array(ngrams, pa.binary())],
                names=["signature", "size", "ngrams"],
            )

    return rows.mapInArrow(collect, "signature long, size long, ngrams binary").dropDuplicates(["signature"])


def _clusters(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """``node`` and ``component`` of sets that share one of their rarest n-grams."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for signature, ngrams in zip(batch["signature"].to_pylist(), batch["ngrams"], strict=True):
                values = np.frombuffer(ngrams.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), signature)), pa.array(values)], names=["signature", "ngram"]
                )

    entries = sets.select("signature", "ngrams").mapInArrow(expand, "signature long, ngram long")
    entries = entries.repartition("ngram")  # one shuffle for the counts and the join
    common = entries.groupBy("ngram").agg(F.count("*").alias("n"), F.min("signature").alias("first")).where("n > 1")
    # A set's rarest n-grams are those that no other candidate has; only the rest can connect.
    shared = entries.join(common, "ngram").groupBy("signature").agg(
        F.sort_array(F.collect_list(F.struct("n", "ngram", "first"))).alias("shared")
    )
    size = F.col("size")
    needed = F.ceil(size * threshold.numerator / F.lit(threshold.denominator))
    usable = size - needed + 1 - (size - F.size("shared"))
    links = shared.join(sets.select("signature", "size"), "signature").where(usable > 0).select(
        "signature", F.explode(F.slice("shared", F.lit(1), usable.cast("int"))).alias("entry")
    )
    hubs = links.groupBy(F.col("entry.ngram").alias("ngram")).agg(F.min("signature").alias("hub"))
    stars = links.select("signature", F.col("entry.ngram").alias("ngram")).join(hubs, "ngram")
    return connected_components(stars.select("signature", "hub").distinct(), "signature", "hub")


def link_sets(sets: list[np.ndarray], threshold: Fraction = THRESHOLD) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets, found by walking a prefix tree.

    ``sets`` are arrays of distinct n-grams. The result has fewer pairs than there are sets.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ids = ranks[ids]
    ids = ids[np.lexsort((ids, owners))]
    ends = np.cumsum(sizes)
    paths = [ids[e - s : e] for s, e in zip(sizes, ends, strict=True)]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
    paths = [paths[i] for i in order]
    shared = [0] + [_common_length(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    groups = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    probes_at_once = max(1, _PROBE_CELLS // len(counts))
    for begin in range(0, len(sets), probes_at_once):
        probes = np.arange(begin, min(begin + probes_at_once, len(sets)))
        held = np.zeros((len(counts), len(probes)), bool)
        for column, probe in enumerate(probes):
            held[ids[ends[probe] - sizes[probe] : ends[probe]], column] = True
        _walk(paths, shared, order, sizes, probes, held, threshold, groups, links)
    return links


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def _walk(paths, shared, order, sizes, probes, held, threshold, groups, links) -> None:
    """Walk the trie of sorted ``paths`` once for all ``probes``.

    A node is a run of paths that agree up to ``depth``; ``overlap`` counts what each probe
    still in play has of that common part. With o of d path n-grams held, a path of s
    n-grams can reach an overlap of at most o + s - d with any probe.
    """
    up, down = threshold.numerator, threshold.denominator
    stack = [(0, len(paths), 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        low, high, depth, active, overlap = stack.pop()
        end = min(shared[low + 1 : high]) if high - low > 1 else len(paths[low])
        if end > depth:
            rows = held[paths[low][depth:end]]
            overlap = overlap + (rows if len(active) == rows.shape[1] else rows[:, active]).sum(axis=0)
        lengths = sizes[order[low:high]]
        probe_sizes = sizes[probes[active]]
        longest, shortest = lengths.max(), lengths.min()
        possible = (down * longest >= up * probe_sizes + (up + down) * (end - overlap)) & (
            down * probe_sizes >= up * shortest
        )
        active, overlap, probe_sizes = active[possible], overlap[possible], probe_sizes[possible]
        if not len(active):
            continue
        if high - low == 1:
            target = order[low]
            similar = probes[active[(up + down) * overlap >= up * (probe_sizes + lengths[0])]]
            for group in np.unique(groups[similar]):
                if group != groups[target]:
                    links.append((int(target), int(similar[groups[similar] == group][0])))
                    groups[groups == group] = groups[target]
            continue
        cuts = [low, *(i for i in range(low + 1, high) if shared[i] == end), high]
        stack += [(a, b, end, active, overlap) for a, b in zip(cuts, cuts[1:], strict=False)]


def _linked(sets: DataFrame, clusters: DataFrame, threshold: Fraction, block_ngrams: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of every cluster."""
    placed = sets.join(clusters, sets["signature"] == clusters["node"]).drop("node")
    blocks = placed.groupBy("component").agg(
        F.ceil(F.sum("size") / F.lit(block_ngrams)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("signature"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("one"), F.greatest(own, other).alias("two")),
    )
    tasks = placed.join(blocks, "component").select("component", F.explode(others).alias("pair"), "signature", "ngrams")

    def compare(group: pa.Table) -> pa.Table:
        signatures = group["signature"].to_numpy()
        links = link_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in group["ngrams"]], threshold)
        pairs = signatures[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return tasks.groupBy("component", "pair").applyInArrow(compare, "a long, b long")


def similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = WORDS,
    threshold: Fraction = THRESHOLD,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Groups of documents connected by n-gram sets with a similarity of ``threshold`` or more.

    Returns ``key``, ``size`` (of the document's set) and ``component``, the smallest key
    of the group.

    Defined cases: a text with fewer than ``n`` words has one n-gram, all its words; a text
    without words, or null, has none and links with nothing, not even another such text;
    a null key gets the smallest other key of its group, or null; rows that repeat a key
    are each grouped by their own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = ngram_sets(docs, key, text, n).checkpoint()
    sets = _candidate_sets(docs, described, key, text, n, threshold).checkpoint()
    links = _linked(sets, _clusters(sets, threshold), threshold, block_ngrams).checkpoint()
    groups = connected_components(links, "a", "b")
    joined = described.join(groups, described["signature"] == groups["node"], "left").select(
        "key", "size", F.coalesce("component", "signature").alias("group")
    )
    lowest = joined.where("group is not null").groupBy("group").agg(F.min("key").alias("component"))
    linked = joined.where("group is not null").join(lowest, "group").select("key", "size", "component")
    return linked.unionByName(joined.where("group is null").select("key", "size", F.col("key").alias("component")))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest key stays.

    Rows are told apart by key and text: a row goes only if its own text has a near copy, whatever other rows with its key have.
    Of texts under one key, or without a key, any one counts as the smallest; a key comes before none. Rows equal in both stay or go together.
    """

    def identity(rows: DataFrame) -> Column:
        return F.struct(rows[key].isNull().alias("unnamed"), rows[key].alias("key"), F.xxhash64(rows[text]).alias("text"))

    groups = similar_groups(docs.select(identity(docs).alias("row"), docs[text].alias("text")), "row", "text", **options)
    dropped = groups.where(F.col("key") != F.col("component")).select("key").distinct()
    return docs.join(dropped, identity(docs) == dropped["key"], "left_anti")
