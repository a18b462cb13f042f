"""Small tables for the text operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def prose():
    """Made-up sentences from a small vocabulary, the same ones for the same seed."""

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(words))

    return make
