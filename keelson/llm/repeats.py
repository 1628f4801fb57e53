"""Find passages that repeat the same words over and over, and collapse them.

A run is a stretch of words in which words ``period`` apart are the same, for the smallest such
period, and which no neighbouring word extends. Only runs of at least four periods and six
words count.

The search works on the suffix array of many texts at once, with its inverse and the lengths of
common prefixes. Suffixes that share exactly ``d`` words form an interval of that array. If two of them start ``d`` words
apart, the second follows on the first: a square, whose next word breaks the period. For every
interval the suffixes on its smaller side look up where the suffixes ``d`` words away stand, so each text costs
n log n steps and no tree is built. Every run ends in one such square; turning
it word by word to the left as long as the period holds gives the whole run.

Each word of a run occurs in it at least four times. So only stretches of words that frequent
go into the suffix array, which loses no run and leaves out most of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.llm.rows import text_slices
from keelson.llm.words import Words, hash_words, mix

MIN_WORDS = 6
MIN_PERIODS = 4

_BATCH_BYTES = 4 << 20
_PAIRS = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass(frozen=True)
class Stretches:
    """Words that may lie in runs: their places among all words, their stretches, and numbers that are
    equal for equal words of one stretch."""

    places: np.ndarray
    stretch: np.ndarray
    symbols: np.ndarray


def frequent_stretches(words: Words) -> Stretches:
    """Stretches of at least six words that each occur at least four times in their stretch."""
    places = np.arange(len(words.hashes))
    stretch = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    while True:
        keys = mix(words.hashes[places] ^ mix(stretch))
        _, symbols, counts = np.unique(keys, return_inverse=True, return_counts=True)
        frequent = counts[symbols] >= MIN_PERIODS
        kept, owner = places[frequent], stretch[frequent]
        begins = np.append(True, (np.diff(kept) != 1) | (np.diff(owner) != 0))[: len(kept)]
        stretch_of = np.cumsum(begins) - 1
        long = np.bincount(stretch_of)[stretch_of] >= MIN_WORDS if len(kept) else frequent[:0]
        # Shorter stretches make words rarer; go on while that still removes a good part.
        if long.sum() > 0.9 * len(places):
            return Stretches(places, stretch, symbols)
        places, stretch = kept[long], stretch_of[long]
        if not len(places):
            return Stretches(places, stretch, places)


@dataclass(frozen=True)
class SuffixArray:
    """``order`` lists suffixes in sorted order, ``place`` is its inverse, and ``ranks[k]`` is equal where
    the next ``2**k`` symbols are."""

    order: np.ndarray
    place: np.ndarray
    ranks: list[np.ndarray]

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            same = self.ranks[k][a] == self.ranks[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
        return a - start

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``, where ``a`` lies before ``b``."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            same = (a >= 1 << k) & (rank[np.maximum(a - (1 << k), 0)] == rank[np.maximum(b - (1 << k), 0)])
            a[same] -= 1 << k
            b[same] -= 1 << k
        return start - a


def sort_suffixes(found: Stretches) -> SuffixArray:
    """Sort the suffixes of all stretches by doubling the length compared; ties alone are sorted again."""
    n = len(found.symbols)
    ends = np.searchsorted(found.stretch, found.stretch, side="right")
    order = np.argsort(found.symbols, kind="stable")
    tied, keys, step = np.arange(n), found.symbols[order], 1
    rank = np.full(n + 1, -1)
    ranks = []
    while True:
        heads = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(heads, np.arange(len(tied)), 0))]
        ranks.append(rank.astype(np.int32))
        tied = tied[~(heads & np.append(heads[1:], True))]
        if not len(tied):
            return SuffixArray(order, rank[:-1], ranks)
        at = order[tied]
        beyond = at + step
        # Two suffixes that are equal so far never end at the same word, so one 0 per tie is enough.
        keys = rank[at] * (n + 1) + np.where(beyond < ends[at], rank[np.minimum(beyond, n)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        order[tied], keys, step = at[by_key], keys[by_key], 2 * step


def _reach(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For the border before each place, where the suffixes that share its depth begin and end."""
    begin, end, waiting = [0] * len(depths), [len(depths)] * len(depths), []
    for m, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] > depth:
            end[waiting.pop()] = m
        if waiting:
            begin[m] = waiting[-1]
        waiting.append(m)
    return np.array(begin), np.array(end)


def _squares(suffixes: SuffixArray, longest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of all squares that the next word breaks, up to the ``longest`` period at each place."""
    order, place = suffixes.order, suffixes.place
    n = len(order)
    depths = np.append(-1, suffixes.common_prefix(order[:-1], order[1:]))
    begin, end = _reach(depths.tolist())
    borders = np.flatnonzero((depths > 0) & (depths <= longest[order]))
    left = borders - begin[borders] <= end[borders] - borders
    first = np.where(left, begin[borders], borders)
    sizes = np.where(left, borders, end[borders]) - first
    # The other side, where the partner of a suffix must stand.
    low, high = np.where(left, borders, begin[borders]), np.where(left, end[borders], borders)
    total = np.cumsum(sizes)
    at = 0
    while at < len(borders):
        to = max(at + 1, int(np.searchsorted(total, total[at] - sizes[at] + _PAIRS)))
        size = sizes[at:to]
        which = np.repeat(np.arange(at, to), size)
        i = order[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which]]
        depth = depths[borders[which]]
        for start, partner in ((i, i + depth), (i - depth, i - depth)):
            inside = (partner >= 0) & (partner < n)
            stands = place[np.where(inside, partner, 0)]
            square = inside & (stands >= low[which]) & (stands < high[which])
            yield start[square], depth[square]
        at = to


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, in order of first word, then period.

    Words are counted over all texts; no run reaches from one text into the next.
    """
    found = frequent_stretches(words)
    if not len(found.places):
        return found.places, found.places, found.places
    suffixes = sort_suffixes(found)
    longest = np.bincount(found.stretch)[found.stretch] // MIN_PERIODS
    squares = list(_squares(suffixes, longest))
    start, period = (np.concatenate(x) for x in zip(*squares, strict=True)) if squares else (found.places[:0],) * 2
    end = start + 2 * period
    start = start - suffixes.common_suffix(start, start + period)
    runs = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[runs], end[runs], period[runs]
    # A run is also found with multiples of its period: the smallest counts.
    by_run = np.lexsort((period, end, start))
    start, end, period = start[by_run], end[by_run], period[by_run]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, length, period = found.places[start[smallest]], (end - start)[smallest], period[smallest]
    by_start = np.lexsort((period, start))
    return start[by_start], length[by_start], period[by_start]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words = hash_words(texts, fold_case=False)
    start, length, period = find_runs(words)
    # Count for each word the runs that repeat it: those that began at least a period before.
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    of_text = np.searchsorted(start, words.bounds)
    text_of = np.searchsorted(words.bounds, start, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - words.bounds[text_of], length, period)], fields=list(_RUN)
    )
    collapsed = []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        parts = (text or b"").split()  # bytes split at ASCII white space alone
        if of_text[i] < of_text[i + 1]:
            parts = compress(parts, kept[words.bounds[i] : words.bounds[i + 1]].tolist())
        collapsed.append(b" ".join(parts))
    lists = pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), runs)
    return lists, pa.array(collapsed, pa.binary()).view(pa.string())


def collapse_runs() -> Callable[[Column], Column]:
    """A column function that gives a text's ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` lists start (counted in words from 0), length and period, by start, then period. A word goes if
    any run holds it after that run's first period; the words that stay are joined by one blank. Words are what ASCII white
    space separates, and differ by case. A null or blank text has no runs and collapses to an
    empty text. Texts are never cut, however long; each is looked at alone, so copies give equal results.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(part) for part in text_slices(texts, _BATCH_BYTES)] or [_collapse(texts)]
        runs, collapsed = (pa.concat_arrays(x) for x in zip(*parts, strict=True))
        return pa.StructArray.from_arrays([runs, collapsed], names=["runs", "collapsed"])

    return collapse
