"""Weights of the language model's contexts."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm.language_model import Totals


def test_rare_contexts_weigh_the_same_in_any_corpus():
    none = np.empty(0, np.uint64)
    small, large = (Totals(n, 1000, 10, none, none.astype(np.int64)) for n in (50_000_000, 5_000_000_000))
    assert small.weight(1000) == large.weight(1000)
    # A word that always follows its context, seen 1,000 times, is nearly certain.
    assert 1000 / (1000 + large.weight(1000)) == pytest.approx(1, abs=0.1)
    assert large.weight_of(np.array([7], np.uint32)).tolist() == [large.weight(1000)]
