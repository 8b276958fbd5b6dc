"""The seating of the language model against a plain Gibbs sampler that moves one customer at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.llm import language_model
from cohortlens.llm.language_model import STRENGTH, _ways, seat


def plain_tables(customers: int, others: int, chance: float, discount: float, sweeps: int) -> list[int]:
    """Numbers of tables of one dish beside ``others`` tables, after each sweep over its customers."""
    rng = random.Random(customers)
    sizes, seen = [customers], []
    for sweep in range(sweeps):
        for _ in range(customers):
            at = rng.choices(range(len(sizes)), sizes)[0]
            sizes[at] -= 1
            sizes = [s for s in sizes if s]
            opened = (STRENGTH + discount * (others + len(sizes))) * chance
            at = rng.choices(range(len(sizes) + 1), [*(s - discount for s in sizes), opened])[0]
            sizes = [*sizes, 0] if at == len(sizes) else sizes
            sizes[at] += 1
        if sweep >= sweeps // 10:
            seen.append(len(sizes))
    return seen


@pytest.mark.parametrize(("customers", "others", "chance", "discount"), [(2, 0, 0.3, 0.5), (5, 10, 0.2, 0.8), (12, 40, 0.05, 0.6), (30, 3, 0.5, 0.3)])
def test_tables_are_distributed_as_in_a_plain_sampler(customers, others, chance, discount):
    many = 40_000
    tables = np.full(many, 2.0)
    drawn = seat(np.full(many, customers), tables, others + tables, np.full(many, chance), discount, _ways(discount), np.random.default_rng(1))
    plain = np.bincount(plain_tables(customers, others, chance, discount, 12_000), minlength=customers + 1)
    exact = np.bincount(drawn.astype(int), minlength=customers + 1)
    assert drawn.min() >= 1 and drawn.max() <= customers
    assert np.abs(plain / plain.sum() - exact / exact.sum()).max() < 0.03


@pytest.mark.parametrize(("others", "chance"), [(20, 0.1), (400, 0.2), (3000, 0.3), (0, 0.001)])
def test_limit_of_large_parties_matches_exact_draws(monkeypatch, others, chance):
    size, many = 400, 4000
    drawn = []
    for exact in (400, 50):
        monkeypatch.setattr(language_model, "EXACT", exact)
        drawn.append(seat(np.full(many, size), np.ones(many), np.full(many, others + 1.0), np.full(many, chance), 0.7, _ways(0.7), np.random.default_rng(2)))
    assert abs(drawn[1].mean() / drawn[0].mean() - 1) < 0.05
    assert abs(drawn[1].std() - drawn[0].std()) < 0.15 * drawn[0].std() + 0.1


def test_empty_and_single_parties():
    drawn = seat(np.array([0, 1]), np.zeros(2), np.ones(2), np.full(2, 0.5), 0.5, _ways(0.5), np.random.default_rng(3))
    assert drawn.tolist() == [0, 1]
