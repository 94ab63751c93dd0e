"""What the toxicity model learns from few documents and of rare words."""

from __future__ import annotations

import random

import pytest

from flightmart.llm.toxicity import fit_toxicity
from tests.llm.conftest import prose


def with_word(seed: int, word: str) -> str:
    """Invented prose with ``word`` somewhere in it."""
    words = prose(seed, 60).split()
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


# The insults are made up for the tests.
@pytest.mark.parametrize("common, rare", [(36, 0), (600, 8)])
def test_learns_insults_of_few_documents(common, rare):
    insults = ["zorvaq", "blixxod", "gwumpf"]
    toxic = [with_word(i, insults[i % 3]) for i in range(common)] + [with_word(5_000 + i, "yjhebbu") for i in range(rare)]
    clean = [prose(10_000 + i, 60) for i in range(2 * common)]
    model = fit_toxicity([(t, 1) for t in toxic] + [(t, 0) for t in clean])
    unseen = range(20_000, 20_060)
    for word in insults + ["yjhebbu"] * (rare > 0):
        assert (model.scores([with_word(i, word) for i in unseen]) >= 0.5).mean() >= 0.95
    assert (model.scores([prose(i, 60) for i in unseen]) >= 0.5).mean() <= 0.05
