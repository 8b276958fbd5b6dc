"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)] + ["Ä", "é!", "naïve", "x-1"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty, blank and very long texts, repeated rows, columns with awkward names."""
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(1, 60)), (3, None), (4, ""), (5, " \t\n"), (None, prose(2, 30)), (None, None),
            (6, "one"), (7, "One"), (8, prose(3, 40_000)), (9, "a" * 200_000), (10, "tab\tseparated  words \x0b here and there")]
    clash = "row bigint, node int, link int, shard int, slot int, part int, place int, count int, score double, label int, source string"
    return spark.createDataFrame([(*r, *[1] * 8, 0.5, 0, None) for r in rows], f"doc_id bigint, text string, {clash}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
