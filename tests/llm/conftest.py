from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "an be co du el fi go ha in jo ka le mo na or pe qu ra su ti".split()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def prose():
    """Made-up prose: prose(n) has n words, ends of sentences and a few accents."""
    rng = random.Random(5)

    def make(n: int) -> str:
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
        words = [w + rng.choice(["", "", "", ".", ",", "é"]) for w in words]
        return "".join(w + rng.choice([" "] * 12 + ["\n"]) for w in words).strip()

    return make


@pytest.fixture()
def docs_of(spark):
    """A table of documents from (doc_id, text), with a column whose name operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, items string").repartition(3)

    return make
