"""Helpers for the corpus tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A made-up vocabulary."""
    rng = random.Random(1)
    return ["".join(rng.choice("bdfklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(400)]


@pytest.fixture(scope="session")
def prose(words):
    """Made-up texts: a function of a seed and a number of words."""
    def write(seed: int, size: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(words) for _ in range(size))
    return write
