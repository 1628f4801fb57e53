"""Vectorised word and word n-gram hashes for Arrow batches of text.

A word is a maximal run of bytes other than ASCII white space, by default with A-Z lower-cased. A
whole batch is hashed with a few numpy passes over its text buffer, so no Python object is
made per word. Hashes are 64-bit and depend on nothing but the word, so every task and every
run agrees on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\v\f\r"
_BLOCK_BYTES = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of SplitMix64: a bijection that scatters close values."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64) + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(_SPACES)] = 0
    return codes


_CODES = {fold_case: _byte_codes(fold_case) for fold_case in (True, False)}
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))


@dataclass(frozen=True)
class Words:
    """Word hashes of a batch; those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts in them, and the words' bounds by text.

    A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    return data, starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash the word that begins at each start. ``fold_case`` takes A-Z as a-z."""
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    places = mix(np.arange((ends - starts).max(initial=0), dtype=np.uint64)) | np.uint64(1)
    at = 0
    while at < len(starts):  # in blocks, since every byte takes several numbers
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK_BYTES)))
        first = starts[at:to] - starts[at]
        with np.errstate(over="ignore"):
            terms = _CODES[fold_case][data[starts[at] : ends[to - 1]]]
            terms *= places[np.arange(len(terms)) - np.repeat(first, ends[at:to] - starts[at:to])]
            hashes[at:to] = mix(np.add.reduceat(terms, first))
        at = to
    return hashes


def hash_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Hash every word of every text."""
    data, starts, bounds = split_words(texts)
    return Words(hash_spans(data, starts, fold_case), bounds)


def hash_ngrams(words: Words, n: int) -> Words:
    """Hash the ``n`` consecutive words at every position of every text.

    A text with fewer than ``n`` words, but at least one, has one n-gram: all its words.
    """
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    ends = np.repeat(words.bounds[1:], sizes)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words.hashes, np.zeros(n, np.uint64))
    with np.errstate(over="ignore"):
        for k in range(n):
            total += np.where(at + k < ends, padded[at + k] * factors[k], np.uint64(k))
    return Words(mix(total), bounds)
