"""Small made-up corpora for the operators' tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def sentences():
    """A function giving ``n`` made-up words, from a small vocabulary so that runs repeat."""
    rng = random.Random(5)

    def make(n: int, vocabulary: int = 400) -> str:
        return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", ",", ".\n"]) for _ in range(n))

    return make
