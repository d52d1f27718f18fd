"""Small document tables for the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, component string, __found string"


@pytest.fixture(scope="session")
def prose():
    """A function (seed, words) -> text of made up words."""

    def write(seed: int, words: int, syllables: str = "ba ke lo mi nu ra si to ve zu") -> str:
        rng = random.Random(seed)
        parts = syllables.split()
        return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table, with two columns whose names may clash.

    Rows are (doc_id, text) or (doc_id, text, lang, source).
    """

    def make(rows):
        full = [(*r, *(["en", "s0"] if len(r) == 2 else []), "kept", "kept") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
