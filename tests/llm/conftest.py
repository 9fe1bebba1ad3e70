"""Small invented documents, odd rows included, for all operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi xo zu".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented for the tests: copies, near copies, shared lines, and empty, blank, null and long texts."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \t\n", "one", "Two words", "é ü 漢字 😀", "x" * 20_000, "<|endoftext|> tail", "12 345"]
    shared = [sentence(rng, 12) for _ in range(3)]
    for _ in range(12):
        base = [sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 6))]
        out += ["\n".join(base), "\n".join(base), "\n".join(base).upper(), "  " + "\n".join([*base, rng.choice(shared)])]
        words = " ".join(base).split(" ")
        for _ in range(4):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            out.append(" ".join(near))
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(k, text, [None, "b", "a", "c"][k % 4], ["xx", None][k % 2], k, "n") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, name string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
