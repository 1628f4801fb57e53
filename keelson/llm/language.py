"""Identify the language of texts by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters,
words padded with a blank). A text is compared with every profile by the out-of-place
distance: how far each of the text's own most frequent n-grams lies from its place in the profile,
or the longest possible way if the profile lacks it. Case, digits and punctuation do not count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import slices

UNDETERMINED = "und"
PROFILE_LENGTH = 400
# About so many distinct texts of each language are read to learn its profile.
TRAINING_DOCS = 5_000

_MAX_N = 3
_BITS = 21  # of a code point
_BATCH_BYTES = 4 << 20
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def _ngrams(text: str | None) -> np.ndarray:
    """Every n-gram of ``text`` as a number; none if it has no letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.where(_is_letter(codes), codes, 0)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    found = [codes[codes > 0]]
    joined = codes
    for n in range(2, _MAX_N + 1):
        joined = (joined[:-1] << _BITS) | codes[n - 1 :]
        found.append(joined)
    return np.concatenate(found)


def _ranked(ngrams: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, ties to the smaller number."""
    values, counts = np.unique(ngrams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class Profiles:
    """Places of n-grams in the profiles: one row per language, one column per n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    places: np.ndarray
    length: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        own = _ranked(_ngrams(text), self.length)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        places = np.where(self.ngrams[at] == own, self.places[:, at], -1)
        away = np.where(places >= 0, np.abs(places - np.arange(len(own))), self.length).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.length * len(own)))


def learn_profiles(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    length: int = PROFILE_LENGTH,
    max_docs: int = TRAINING_DOCS,
) -> Profiles:
    """Learn a profile for every value of ``language``.

    Each language is learned from its distinct texts; beyond ``max_docs`` of them, from a sample of about
    that many, chosen by a hash of the text. Rows without a language or a text teach nothing.
    What reaches the Spark driver is ``length`` n-grams for each language.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    sizes = rows.groupBy("language").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts"))
    part = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    sampled = rows.join(F.broadcast(sizes), "language").where(part * F.col("texts") < max_docs)
    rows = sampled.select("language", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            for name, texts in batch.to_pandas().groupby("language")["text"]:
                values, counts = np.unique(np.concatenate([_ngrams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(values), pa.string()), pa.array(values), pa.array(counts)],
                    names=["language", "ngram", "n"],
                )

    counts = rows.mapInArrow(count, "language string, ngram long, n long").groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("language").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("place", F.row_number().over(by_count) - 1).where(F.col("place") < length)
    found = top.select("language", "ngram", "place").toPandas()
    languages = sorted(found["language"].unique())
    ngrams = np.unique(found["ngram"].to_numpy(np.int64))
    places = np.full((len(languages), len(ngrams)), -1)
    rows_at = np.searchsorted(np.array(languages, object), found["language"]) if len(found) else []
    places[rows_at, np.searchsorted(ngrams, found["ngram"])] = found["place"]
    return Profiles(languages, ngrams, places, length)


def language_of(profiles: Profiles) -> Callable[[Column], Column]:
    """A column function that gives a text's ``language`` and ``score`` (0 to 1).

    A text that is null or has no letters is :data:`UNDETERMINED` with score 0.
    """

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.closest(text) for text in texts], columns=["language", "score"])

    return identify
