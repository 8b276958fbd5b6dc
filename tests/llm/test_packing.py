"""Packed arrays and the look-up of hashes, on which the language model's tables rest."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm.language_model import Hashes, _grouped
from cohortlens.llm.tables import packed, unpacked


@pytest.mark.parametrize("values", [np.zeros(0, np.int64), np.arange(-3, 9), np.array([0.5, np.inf], np.float32), np.array([True, False]),
                                    np.arange(12).reshape(3, 4)[:, 1]])
def test_packed_arrays_come_back(values):
    back = unpacked(packed(values))
    assert back.dtype == values.dtype and back.tolist() == values.tolist()


def test_pairs_of_words_take_little_room():
    """A pair of frequent words and its count took 24 bytes as a row."""
    words = np.random.default_rng(1).integers(0, 1 << 18, (2, 100_000))
    assert len(packed(np.sort(words[0]))) + len(packed(words[1])) + len(packed(np.ones(100_000, np.int64))) < 5 * 100_000


@pytest.mark.parametrize("high", [1, 3, 1 << 20])
def test_equal_hashes_are_grouped_even_if_others_end_alike(high):
    """The first bits alone tell many of these hashes apart."""
    random = np.random.default_rng(high)
    keys = random.integers(0, high, 5000).astype(np.uint64) << np.uint64(60 if high < 8 else 40) | random.integers(0, 40, 5000).astype(np.uint64)
    order, start = _grouped(keys)
    assert sorted(order.tolist()) == list(range(5000))
    values, counts = np.unique(keys, return_counts=True)
    assert dict(zip(keys[order[start]].tolist(), np.diff(start, append=5000).tolist(), strict=True)) == dict(zip(values.tolist(), counts.tolist(), strict=True))
    assert len(start) == len(values)
    assert [len(x) for x in _grouped(keys[:0])] == [0, 0]


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_hashes_are_found(size):
    values = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
    wanted = np.concatenate([values, values + np.uint64(1), np.array([0, 1, 2**64 - 1], np.uint64)])
    at = {v: i for i, v in enumerate(values.tolist())}
    assert Hashes(values).find(wanted).tolist() == [at.get(v, -1) for v in wanted.tolist()]
