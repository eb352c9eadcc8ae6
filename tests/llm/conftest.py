"""Small made-up tables with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, blanks and one very long text."""
    rng = random.Random(5)
    base, passage = prose(rng, 300), prose(rng, 120)
    near = []
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        near.append(" ".join(words))
    shared = [f"{prose(rng, 60)} {passage} {prose(rng, 30)}" for _ in range(6)]
    short = ["one two three", "One  TWO three", "one two three four five six", "ä ö ü", "x", " ", " \n\t ", "", None, None]
    return [*near, base, base, base, *shared, *short, "ab " * 700, "x" * 900, prose(rng, 30_000), *(prose(rng, 80) for _ in range(30))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    langs, sources = ["en", "de", None, "xx"], ["web", "web", "web", "books", None, ""]
    rows = [(i, t, langs[i % 4], sources[i % 6], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
