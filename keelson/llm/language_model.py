"""Score texts with a word n-gram model that is learned from the corpus and kept in pieces.

The model is a bigram model that is smoothed with the word frequencies,

    p(w | h) = (c(h w) + m p(w)) / (c(h) + m),     p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1)),
    m = s c(h) for frequent contexts, s RARE_WEIGHT for all others,

over lower-cased words and one end per text. Its size grows with the corpus, so no task ever holds all of
it. The logarithm of a text's probability is a sum in which each term needs the counts of one word only:

    log p(w) + log(m / (c(w) + m)) + log(1 + c(h w) / (m p(w)))

(the second term is what ``w`` costs as the context of its successor). So every word, with the word before
it, is sent once to the task that owns the word. That task counts the training texts' words, builds
a two-level trie of its part - words, and the contexts of each - and scores all words it got. Each
level is an Elias-Fano sequence in a memory-mapped file with its probabilities in 16 bits; the contexts of
a word are searched from the pointer of its node.

Words that make up more than a ten-thousandth of the corpus, at most ten thousand, are spread over all tasks by
context, and their totals are counted before. They are also the only contexts for which ``m`` is not the same;
for the others it does not depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.elias_fano import SortedValues, mapped
from keelson.llm.rows import partitions, slices
from keelson.llm.words import Words, hash_words, mix
from keelson.workspace import ensure_checkpoint_dir

# Weight ``s`` of the word frequencies against what was seen after the same context.
SMOOTHING = 1.0
# The same for contexts that are not frequent, in tokens. Fitted on held-out text: within 1% of the best.
RARE_WEIGHT = 100.0

_FREQUENT = 10_000
_BATCH_BYTES = 4 << 20
_BEGIN, _END = np.uint64(0x5EED), np.uint64(0xE0F)


class Totals(NamedTuple):
    """Counts of the training texts: tokens, distinct tokens, texts, and the frequent words."""

    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def weight(self, counts: np.ndarray | int) -> np.ndarray:
        """``m / s`` for contexts with these counts."""
        return np.where(np.asarray(counts) * _FREQUENT > self.tokens, counts, RARE_WEIGHT)

    def weight_of(self, contexts: np.ndarray) -> np.ndarray:
        """``m / s`` for contexts that are given by the low half of their hash."""
        words = np.append(self.frequent, _BEGIN).astype(np.uint32)
        counts = np.append(self.frequent_counts, self.texts)
        order = np.argsort(words)
        at = np.minimum(np.searchsorted(words[order], contexts), len(words) - 1)
        return self.weight(np.where(words[order][at] == contexts, counts[order][at], 0))

    @property
    def log_mass(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a batch, the token before each, and the text each belongs to."""
    n = len(words.bounds) - 1
    ends = words.bounds[1:] + np.arange(n)
    tokens = np.empty(len(words.hashes) + n, np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends] = True
    tokens[is_end], tokens[~is_end] = _END, words.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate([[0], ends[:-1] + 1])] = _BEGIN
    return tokens, before, np.repeat(np.arange(n), np.diff(words.bounds) + 1)


def count_words(texts: DataFrame, text: str) -> Totals:
    """Count every token of the training texts; only the frequent words reach the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            tokens, _, _ = _with_ends(hash_words(batch["text"]))
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counts = (
        texts.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ).checkpoint()
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.where(F.col("n") * _FREQUENT > tokens).orderBy("word").toArrow()
    words = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    ends = counts.where(F.col("word") == int(_END)).select("n").first()
    return Totals(tokens, distinct, ends[0] if ends else 0, words[order], frequent["n"].to_numpy()[order])


class Trie:
    """Words, and for each the words seen before it, with quantised terms of the score."""

    def __init__(self, words: np.ndarray, before: np.ndarray, totals: Totals, smoothing: float, present: np.ndarray):
        """``words`` and ``before`` are training tokens; ``present`` are all words to be scored."""
        own, counts = np.unique(words, return_counts=True)
        frequent = np.isin(present, totals.frequent)
        own_all = np.union1d(own, present[frequent])
        count = np.zeros(len(own_all), np.int64)
        count[np.searchsorted(own_all, own)] = counts
        known = np.isin(own_all, totals.frequent)
        count[known] = totals.frequent_counts[np.searchsorted(totals.frequent, own_all[known])]
        log_p = np.log10(count + 0.5) - totals.log_mass
        as_context = np.where(own_all == _END, 0, _log_share(count, smoothing * totals.weight(count)))
        place = np.searchsorted(own_all, words).astype(np.uint64)
        pairs, seen = np.unique((place << np.uint64(32)) | (before & np.uint64(0xFFFFFFFF)), return_counts=True)
        after = (pairs >> np.uint64(32)).astype(np.int64)
        weight = smoothing * totals.weight_of(pairs.astype(np.uint32))
        gain = np.log10(1 + seen / (weight * 10 ** log_p[after]))
        self._offset = own_all[0] if len(own_all) else np.uint64(0)
        self._words = SortedValues(own_all - self._offset, 48)
        self._pairs = SortedValues(pairs, 32)
        self._word_scale, word_terms = _quantised(log_p + as_context)
        self._pair_scale, pair_terms = _quantised(gain)
        self._counts, self._word_terms, self._pair_terms = mapped(count, word_terms, pair_terms)
        self._unknown = np.log10(0.5) - totals.log_mass

    def terms(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every token its count in training and its terms of the score."""
        distinct, at = np.unique(words, return_inverse=True)
        node = np.where(distinct >= self._offset, self._words.find(distinct - self._offset), -1)[at]
        known = node >= 0
        count = np.zeros(len(words), np.int64)
        score = np.full(len(words), self._unknown)
        count[known] = self._counts[node[known]]
        score[known] = _restored(self._word_scale, self._word_terms[node[known]])
        inside = np.flatnonzero(known)
        pair = self._pairs.find((node[inside].astype(np.uint64) << np.uint64(32)) | (before[inside] & np.uint64(0xFFFFFFFF)))
        score[inside[pair >= 0]] += _restored(self._pair_scale, self._pair_terms[pair[pair >= 0]])
        return count, score


def _log_share(count: np.ndarray | int, weight: np.ndarray) -> np.ndarray:
    """The logarithm of the part that the word frequencies have after a context."""
    return np.log10(np.maximum(weight, 1e-300) / np.maximum(count + weight, 1e-300))


def _quantised(values: np.ndarray) -> tuple[tuple[float, float], np.ndarray]:
    low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
    step = (high - low) / 65535 or 1.0
    return (low, step), np.round((values - low) / step).astype(np.uint16)


def _restored(scale: tuple[float, float], codes: np.ndarray) -> np.ndarray:
    return scale[0] + codes * scale[1]


def score_texts(docs: DataFrame, key: str, text: str, held_out: Column, smoothing: float = SMOOTHING) -> DataFrame:
    """Score every text with a model of all texts for which ``held_out`` does not hold.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies alone) and ``score`` (by the model).

    Defined cases: a null or empty text is its end alone; a null key passes through; rows that repeat are each
    scored; without any training text all tokens are unknown; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = F.coalesce(held_out, F.lit(False))
    totals = count_words(docs.where(~held_out), text)
    buckets = partitions(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of batches: unique among tasks, and the same if a task runs again.
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", _BATCH_BYTES):
            tokens, before, places = _with_ends(hash_words(batch["text"]))
            held = batch["held_out"].to_numpy(zero_copy_only=False)
            spread = np.where(np.isin(tokens, totals.frequent), mix(tokens ^ mix(before)), tokens)
            bucket = ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            group = bucket * 2 + held[places]
            order = np.lexsort((tokens, group))
            tokens, before, places, group = tokens[order], before[order], places[order], group[order]
            width = np.uint16 if len(batch) <= 1 << 16 else np.uint32
            out = []
            for part in np.split(np.arange(len(tokens)), np.flatnonzero(np.diff(group)) + 1) if len(tokens) else []:
                cut = slice(part[0], part[-1] + 1)
                words, times = np.unique(tokens[cut], return_counts=True)
                packed = [words, times.astype(np.uint32), before[cut].astype(np.uint32), places[cut].astype(width)]
                out.append((int(group[part[0]]) // 2, bool(group[part[0]] % 2), *(x.tobytes() for x in packed)))
            columns = [list(c) for c in zip(*out, strict=True)]
            n = len(out)
            types = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
            arrays = [pa.array([*c, e], t) for c, e, t in zip(columns, [-1, None, *[b""] * 4], types, strict=True)]
            keys = pa.ListArray.from_arrays([0] * (n + 1) + [len(batch)], batch["key"])
            sizes = np.bincount(places, minlength=len(batch)).astype(np.int64)
            about = [None] * n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * (n + 1)),
                    *arrays,
                    keys,
                    pa.array([*about, held.tolist()], pa.list_(pa.bool_())),
                    pa.array([*about, sizes.tolist()], pa.list_(pa.int64())),
                ],
                names=["batch", "bucket", "held_out", "words", "times", "before", "places", "keys", "held", "sizes"],
            )
            number += 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["batch", "places", "known", "base", "score", "keys", "held", "sizes"]
        held: list[dict] = []

        def scored() -> Iterator[pa.RecordBatch]:
            words = [np.repeat(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["times"], np.uint32)) for r in held]
            before = [np.frombuffer(r["before"], np.uint32).astype(np.uint64) for r in held]
            training = [i for i, r in enumerate(held) if not r["held_out"]]
            none = np.empty(0, np.uint64)
            trie = Trie(
                np.concatenate([none, *(words[i] for i in training)]),
                np.concatenate([none, *(before[i] for i in training)]),
                totals,
                smoothing,
                np.unique(np.concatenate([np.frombuffer(r["words"], np.uint64) for r in held])),
            )
            for r, own, context in zip(held, words, before, strict=True):
                count, terms = trie.terms(own, context)
                places = np.frombuffer(r["places"], np.uint16 if len(r["places"]) == 2 * len(own) else np.uint32)
                which, at = np.unique(places, return_inverse=True)
                sums = [np.bincount(at, count > 0).astype(np.uint32), np.bincount(at, np.log10(count + 0.5)), np.bincount(at, terms)]
                packed = [x.tobytes() for x in (which.astype(np.uint32), sums[0], sums[1], sums[2].astype(np.float32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["batch"]]), *(pa.array([x]) for x in packed), *(pa.nulls(1, t) for t in about_types)], names=names
                )

        about_types: list[pa.DataType] = []
        current = None
        for batch in batches:
            about_types = [batch.schema.field(c).type for c in ("keys", "held", "sizes")]
            for i in range(len(batch)):
                bucket = batch["bucket"][i].as_py()
                if bucket < 0:
                    one = batch.slice(i, 1)
                    empty = pa.array([b""])
                    yield pa.RecordBatch.from_arrays(
                        [one["batch"], empty, empty, empty, empty, one["keys"], one["held"], one["sizes"]], names=names
                    )
                    continue
                if bucket != current and held:
                    yield from scored()
                    held.clear()
                current = bucket
                held.append({c: batch[c][i].as_py() for c in ("batch", "held_out", "words", "times", "before", "places")})
        if held:
            yield from scored()

    first = float(_log_share(totals.texts, smoothing * totals.weight(totals.texts)))

    def combine(group: pa.Table) -> pa.Table:
        # One row tells of the batch's texts; the others hold sums over some of them.
        row = next(i for i, sizes in enumerate(group["sizes"]) if sizes.is_valid)
        sizes = group["sizes"][row].values.to_numpy()
        sums = np.zeros((3, len(sizes)))
        for places, *parts in zip(*(group[c].to_pylist() for c in ("places", "known", "base", "score")), strict=True):
            at = np.frombuffer(places, np.uint32)
            for total, part, kind in zip(sums, parts, (np.uint32, np.float64, np.float32), strict=True):
                total[at] += np.frombuffer(part, kind)
        return pa.table(
            {
                "key": group["keys"][row].values,
                "held_out": group["held"][row].values,
                "n_tokens": sizes,
                "n_known": sums[0].astype(np.int64),
                "train_tokens": np.full(len(sizes), totals.tokens),
                "base_score": sums[1] - sizes * totals.log_mass,
                "score": sums[2] + first,
            }
        )

    about = f"keys array<{key_type}>, held array<boolean>, sizes array<long>"
    sent = rows.mapInArrow(
        send,
        f"batch long, bucket int, held_out boolean, words binary, times binary, before binary, places binary, {about}",
    )
    # One bucket for each task; what only tells of a batch goes anywhere.
    meeting = F.when(F.col("bucket") < 0, F.xxhash64("batch")).otherwise(F.col("bucket"))
    return (
        sent.repartitionById(buckets, F.pmod(meeting, F.lit(buckets)).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(score, f"batch long, places binary, known binary, base binary, score binary, {about}")
        .groupBy("batch")
        .applyInArrow(
            combine,
            f"key {key_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
